"""Test the cleansing rules and the job that writes the cleansed layer."""

import hmac
from datetime import date

from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import INT_TRANSACTIONS
from tests.bank import (
    NOW,
    SECRET,
    TODAY,
    collect_multiset,
    data_files,
    expected_multiset,
    march_timestamp,
    row,
)


def test_customer_fields_are_trimmed_hashed_and_masked(bank, key):
    staged_df = bank.customers(
        row(
            " 7 ",
            first_name=" Ada ",
            last_name=None,
            address=" 12 Mill ",
            zip="02555-0001",
        ),
        row("  "),
        row(None),
    )
    customers_df = cleanse.cleanse_customers(staged_df, NOW, key)
    expected_hash = hmac.digest(SECRET.encode(), b"Ada", "sha256").hex()
    actual = collect_multiset(
        customers_df, "customer_id", "first_name", "last_name", "address", "zip_code"
    )
    assert actual == expected_multiset(
        ("7", expected_hash, None, "12***ll", "025550001")
    )


def test_deduplication_orders_by_load_time_then_file_then_raw_values(bank):
    staged_df = bank.customers(
        row("1", march_timestamp(3), source_file="a.csv", city="later load"),
        row("1", march_timestamp(2), source_file="z.csv", city="zzz"),
        row("2", source_file="b.csv", city="greater file"),
        row("2", source_file="a.csv", city="zzz"),
        row("3", first_name="", city="greater name"),
        row("3", first_name=None, city="zzz"),
    )
    cities = collect_multiset(cleanse.cleanse_customers_unprotected(staged_df), "city")
    assert cities == expected_multiset("later load", "greater file", "greater name")


def test_later_invalid_row_does_not_drop_valid_account(bank):
    staged_df = bank.accounts(
        row(" 1", account_type=" LOAN ", balance=-5),
        row("1", march_timestamp(3), opening_date="2025-13-01"),
        row("2", account_type="Credit"),
        row("3", customer_id=" "),
        row("4", balance=None),
        row("5", account_type=None),
    )
    accounts_df = cleanse.cleanse_accounts(staged_df, NOW)
    assert collect_multiset(
        accounts_df, "account_id", "account_type", "balance"
    ) == expected_multiset(("1", "loan", -5))
    assert collect_multiset(
        cleanse.cleanse_accounts(staged_df, NOW, ["credit"]), "account_id"
    ) == expected_multiset("2")


def test_missing_values_use_defaults_instead_of_earlier_values(bank):
    staged_df = bank.transactions(
        row("T1"),
        row(
            "T1 ",
            march_timestamp(3),
            amount=None,
            transaction_date="1/3/25",
            account_id=" ",
        ),
        row("T2", transaction_type="FÉE "),
    )
    assert collect_multiset(
        cleanse.cleanse_transactions(staged_df, NOW)
    ) == expected_multiset(
        ("T1", None, "purchase", 0, TODAY, NOW),
        ("T2", "001", "fée ", -5, date(2025, 3, 1), NOW),
    )
