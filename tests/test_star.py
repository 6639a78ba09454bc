"""Tests for loading, validating and publishing the star schema."""

import hashlib
from dataclasses import replace

import pytest

from ledger_lake.errors import OutputValidationError
from ledger_lake.extract import Extract
from ledger_lake.plans import cleanse, load, queries
from ledger_lake.plans.star import StarSchema, build_account_links
from ledger_lake.sources.catalog import (
    DIM_ACCOUNTS,
    DIM_DATE,
    FACT_TRANSACTIONS,
    STAR_TABLES,
)
from tests.bank import NOW, collect_multiset, expected_multiset, row


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def cleansed(bank, key):
    accounts = bank.accounts(
        row("001"), row("002", customer_id="unknown"), row("003", account_type="credit")
    )
    transactions = bank.transactions(
        row("T1"),
        row("T2", account_id="002"),
        row("T3", account_id="003"),
        row("T4", account_id=None, transaction_type=None),
    )
    return (
        cleanse.cleanse_customers(bank.customers(row("1"), row("2")), NOW, key),
        cleanse.cleanse_accounts(accounts, NOW),
        cleanse.cleanse_transactions(transactions, NOW),
    )


def test_fact_has_one_row_per_transaction_with_matched_dimension_keys(
    lake, cleansed, either_size
):
    load.write_star(lake, *cleansed, NOW)
    star = StarSchema.read(lake)
    keys = (
        "fact_transaction_id",
        "dim_account_id",
        "dim_customer_id",
        "dim_transaction_type_id",
    )
    assert collect_multiset(star.fact_transactions, *keys) == expected_multiset(
        (sha("T1"), sha("001"), sha("1"), sha("purchase")),
        (sha("T2"), sha("002"), None, sha("purchase")),
        (sha("T3"), None, None, sha("purchase")),
        (sha("T4"), None, None, None),
    )
    assert "address" not in star.dim_customers.columns
    assert collect_multiset(load.validate_star(lake)) == expected_multiset(
        ("dim_customers", 2, 1, 1, -5),
        ("dim_accounts", 2, 2, 2, -10),
        ("dim_date", 1, 1, 4, -20),
        ("dim_transaction_type", 1, 1, 3, -15),
        ("fact_transactions", 4, 4, 1, -5),
    )


def test_fact_load_fails_on_join_fan_out(lake, cleansed):
    customers, accounts, transactions = cleansed
    with pytest.raises(OutputValidationError, match="6 rows for 4 transactions"):
        load.write_fact(
            lake,
            transactions,
            build_account_links(accounts.union(accounts), customers),
            NOW,
        )


def test_fact_plan_has_no_python_udfs_cross_joins_or_description(
    spark, data_root, no_broadcast, capsys
):
    Extract(spark, str(data_root / "sf0.001")).star.fact_transactions.explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    for forbidden in ("Python", "Cartesian", "NestedLoop", "description"):
        assert forbidden not in plan
