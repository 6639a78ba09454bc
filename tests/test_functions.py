"""Test the column expressions for PII, dates, text and money."""

import hmac
from datetime import UTC, date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ledger_lake.functions import dates, money, text
from ledger_lake.functions.pii import SecretKey, mask
from ledger_lake.operators.protect import protect_columns
from tests.bank import SECRET, collect_multiset, expected_multiset, row


def evaluate_expression(bank, expression, values, data_type="string") -> dict:
    df = bank.frame(f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_multiset(
            df.select("value", expression(F.col("value")).alias("result"))
        ).keys()
    )


def test_mask_preserves_length_and_two_characters_at_each_end(bank):
    expected = {
        None: None,
        "": "",
        "7": "*",
        "Oak": "***",
        "Mill": "****",
        "Mills": "Mi*ls",
        "😀é ab😀": "😀é**b😀",
    }
    assert evaluate_expression(bank, mask, expected) == expected


# Fake keys that are shorter than, equal to and longer than the SHA-256 block size.
@pytest.mark.parametrize("secret", ["k", "b" * 64, "clé" * 30])
def test_hash_is_hmac_sha256(spark, bank, secret):
    names = ["", "Ada", "ada", "Zoë", "😀", "x" * 200]
    expected = {
        name: hmac.digest(secret.encode(), name.encode(), "sha256").hex()
        for name in names
    }
    assert evaluate_expression(
        bank, SecretKey(spark, secret).hash, [*names, None]
    ) == expected | {None: None}


def test_query_plans_do_not_leak_secret_key(bank, key, capsys):
    protected_df = protect_columns(
        bank.customers(row("1")), {"first_name": "hash"}, key
    )
    protected_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        protected_df.explain(mode)
    output = (capsys.readouterr().out + repr(key)).lower()
    assert "sha2" in output
    for pad in (0x00, 0x36, 0x5C):
        key_material = bytes(byte ^ pad for byte in SECRET.encode())
        assert (
            key_material.hex() not in output
            and key_material.decode().lower() not in output
        )


@pytest.mark.parametrize("secret", [None, ""])
def test_rejects_missing_secret_key(spark, secret):
    with pytest.raises(ValueError, match="secret key is required"):
        SecretKey(spark, secret)


def test_protect_columns_rejects_invalid_policy_or_missing_key(bank, key):
    customers_df = bank.customers(row("1"))
    with pytest.raises(ValueError, match="unknown columns: surname"):
        protect_columns(customers_df, {"surname": "hash"}, key)
    with pytest.raises(ValueError, match="shred"):
        protect_columns(customers_df, {"address": "shred"}, key)
    with pytest.raises(ValueError, match="secret key is required"):
        protect_columns(customers_df, {"address": "mask"}, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_iso_dates(bank, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    malformed = [
        "2025-02-29",
        "2025-3-1",
        " 2025-03-01",
        "2025-03-01\n",
        "2025",
        "",
        None,
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(malformed)
    assert evaluate_expression(bank, dates.parse_day, expected) == expected


def test_utc_day_ignores_session_time_zone(bank, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    expected = {
        datetime(2025, 3, 1, 23, 59, tzinfo=UTC): date(2025, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC): date(1969, 12, 31),
    }
    assert evaluate_expression(bank, dates.utc_day, expected, "timestamp") == expected


def test_get_run_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        dates.get_run_date(datetime(2025, 11, 9))


def test_trimming_removes_spaces_only(bank):
    expected = {" 7 ": "7", "  ": None, "7\t": "7\t", " 7": " 7"}
    assert evaluate_expression(bank, text.trim_to_null, expected) == expected


def test_money_arithmetic_preserves_decimal_scale(bank):
    amount = Decimal("12345.0000000000000000000001")
    result_df = bank.frame(
        f"a {money.MONEY_TYPE}, b {money.MONEY_TYPE}", [(amount, "2E-22")]
    ).select(
        money.add("a", "b").alias("sum"),
        money.subtract("a", "b").alias("difference"),
        money.multiply(F.col("a"), 10).alias("product"),
    )
    expected = (
        Decimal("12345.0000000000000000000003"),
        Decimal("12344.9999999999999999999999"),
        Decimal("123450.000000000000000000001"),
    )
    assert collect_multiset(result_df) == expected_multiset(expected)


def test_money_arithmetic_is_exact_up_to_max_precision(bank):
    amounts = [
        "-1234567890123.1234567890123456789012",
        f"-4{'9' * 15}.{'9' * 22}",
        "-1E-22",
    ]
    df = bank.frame(
        f"a {money.MONEY_TYPE}, b {money.MONEY_TYPE}",
        [(amount, "3E-22") for amount in amounts],
    )
    result_df = df.groupBy("a", "b").agg(
        money.add("a", "b").alias("sum"),
        money.subtract("b", "a").alias("difference"),
        money.multiply(F.col("a"), 2).alias("product"),
        money.abs_amount("a").alias("size"),
        money.money_out("a").alias("out"),
    )
    with localcontext(prec=50):
        b = Decimal("3E-22")
        expected = [(a, b, a + b, b - a, 2 * a, -a, -a) for a in map(Decimal, amounts)]
    assert collect_multiset(result_df) == expected_multiset(*expected)
