"""Tests for table merges, repairs, backfills and compaction."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from ledger_lake.maintenance import backfill, merge, repair
from ledger_lake.maintenance.compaction import compact
from ledger_lake.plans import cleanse, load, star
from ledger_lake.sources import catalog
from ledger_lake.sources.catalog import (
    FACT_TRANSACTIONS,
    TRANSACTIONS,
    TableSpec,
)
from tests.bank import (
    NOW,
    collect_multiset,
    data_files,
    expected_multiset,
    march_timestamp,
    row,
    find_tables_containing,
)


@pytest.fixture
def write_parties(bank, lake, key):
    """Provide a function that writes the account and customer dimensions from staged rows.

    The function returns the resulting account links.
    """

    def write_dimensions(accounts=(row("001"),), customers=(row("1"),)):
        accounts = cleanse.cleanse_accounts(bank.accounts(*accounts), NOW)
        customers = cleanse.cleanse_customers(bank.customers(*customers), NOW, key)
        lake.table(catalog.DIM_ACCOUNTS).overwrite(star.account_dimension(accounts))
        lake.table(catalog.DIM_CUSTOMERS).overwrite(star.customer_dimension(customers))
        return load.read_account_links(lake)

    return write_dimensions


def test_out_of_order_customer_merges_match_full_rebuild(bank, lake, key):
    # Rows from the same load share a timestamp and source file, so raw names are the tiebreaker.
    rows = [
        row("1", first_name="Bea"),
        row("1", first_name="Cleo"),
        row("1", first_name="Ada"),
        row("1", march_timestamp(1), first_name="Zoe"),
    ]
    table = lake.table(catalog.INT_CUSTOMERS)
    merge.initialise_customers(lake, bank.customers(rows[0]), NOW, key)
    applied_counts = [
        merge.merge_customers(lake, bank.customers(record), NOW, key)
        for record in rows[1:]
    ]
    assert applied_counts == [1, 0, 0]
    assert merge.merge_customers(lake, bank.customers(*rows), NOW, key) == 0
    assert collect_multiset(table.read()) == collect_multiset(
        cleanse.cleanse_customers(bank.customers(*rows), NOW, key)
    )
    assert table.as_stored().spec.columns == catalog.INT_CUSTOMERS.columns
    assert find_tables_containing(lake.root, "Cleo", "Mill") == {
        "staging/customer_versions"
    }


def test_account_merge_ignores_invalid_and_replayed_rows(bank, lake):
    table = lake.table(catalog.INT_ACCOUNTS)
    merge.initialise_accounts(lake, bank.accounts(row("1"), row("2")), NOW)
    batch = bank.accounts(
        row("1", march_timestamp(3), balance=None),
        row("2", march_timestamp(3), balance=7),
        row("3"),
    )
    assert merge.merge_accounts(lake, batch, NOW) == 2
    files_before = data_files(table.path)
    assert merge.merge_accounts(lake, batch, NOW) == 0
    assert data_files(table.path) == files_before
    assert collect_multiset(table.read(), "account_id", "balance") == expected_multiset(
        ("1", 100), ("2", 7), ("3", 100)
    )


@pytest.mark.usefixtures("either_size")
def test_date_correction_moves_row_and_rewrites_only_affected_partitions(
    bank, lake, write_parties
):
    links = write_parties()
    fact = lake.table(FACT_TRANSACTIONS)
    initial_batch = bank.transactions(
        row("T1"), row("T2", transaction_date="2025-03-02")
    )
    merge.start_fact(lake, initial_batch, links, NOW)
    unaffected_files = data_files(fact.path)["transaction_date=2025-03-02"]

    corrected = row(
        "T1", march_timestamp(5), transaction_date="2025-03-03", transaction_type="Fee"
    )
    batch = bank.transactions(corrected, row("T2", march_timestamp(1), amount=99))
    assert merge.merge_fact(lake, batch, links, NOW) == ["2025-03-01", "2025-03-03"]
    assert merge.merge_fact(lake, batch, links, NOW) == []

    assert collect_multiset(
        fact.read(), "transaction_id", "dim_date_id", "amount"
    ) == expected_multiset(("T1", "20250303", -5), ("T2", "20250302", -5))
    assert not Path(fact.path, "transaction_date=2025-03-01").exists()
    assert data_files(fact.path)["transaction_date=2025-03-02"] == unaffected_files
    load.validate_star(lake)


@pytest.mark.usefixtures("either_size")
def test_repair_fills_only_null_keys_and_is_idempotent(bank, lake, write_parties):
    staged = bank.transactions(
        *(row(f"T{n}", account_id=f"00{n}") for n in range(1, 6))
    )
    transactions = cleanse.cleanse_transactions(staged, NOW)
    merge.start_fact(
        lake, staged, write_parties([row("001"), row("002", customer_id="2")]), NOW
    )
    fact = lake.table(merge.VERSIONED_FACT)
    before = collect_multiset(fact.read(), "transaction_id", "version.source_file")
    existing_keys = collect_multiset(
        fact.read().dropna(subset="dim_customer_id"),
        "transaction_id",
        "dim_customer_id",
    )

    reassigned_accounts = [
        row(account_id, customer_id="2") for account_id in ("001", "002", "003")
    ]
    write_parties(
        [*reassigned_accounts, row("004", customer_id="unknown")], [row("1"), row("2")]
    )
    repairs = repair.repair_missing_keys(lake, transactions, NOW)
    assert collect_multiset(repairs, "transaction_id", "repaired") == expected_multiset(
        ("T2", "customer"), ("T3", "both"), ("T4", "account")
    )
    assert repair.repair_missing_keys(lake, transactions, NOW).isEmpty()
    assert (
        collect_multiset(fact.read(), "transaction_id", "version.source_file") == before
    )
    assert (
        collect_multiset(fact.read(), "transaction_id", "dim_customer_id")
        > existing_keys
    )
    assert fact.read().dropna(subset="dim_customer_id").count() == 3


def test_backfill_overwrites_only_partitions_in_date_range(bank, lake, write_parties):
    credit_account = row("001", account_type="credit")
    rows = [row(f"T{day}", transaction_date=f"2025-03-0{day}") for day in (1, 2, 3)]
    transactions = bank.cleansed_transactions(*rows)
    fact = lake.table(FACT_TRANSACTIONS)
    load.write_fact(lake, transactions, write_parties([credit_account]), NOW)
    unaffected_files = data_files(fact.path)["transaction_date=2025-03-03"]

    period = date(2025, 3, 1), date(2025, 3, 2)
    for _ in range(2):
        backfill.backfill_fact(
            lake, bank.accounts(credit_account), transactions, ["credit"], *period, NOW
        )
        link_status = fact.read().selectExpr(
            "transaction_id", "dim_account_id IS NOT NULL"
        )
        assert collect_multiset(link_status) == expected_multiset(
            ("T1", True), ("T2", True), ("T3", False)
        )
    assert data_files(fact.path)["transaction_date=2025-03-03"] == unaffected_files


def test_compaction_handles_nested_and_null_partitions(bank, lake):
    staging = lake.log(TRANSACTIONS.staging)
    df = bank.transactions(row("T1"), row("T2", transaction_date="garbled")).selectExpr(
        "*", "'first' AS load", "try_cast(transaction_date AS date) AS transaction_day"
    )
    for _ in range(2):
        staging.append(df)
    assert compact(staging) == ["first/2025-03-01", "first/__HIVE_DEFAULT_PARTITION__"]
    assert list(map(len, data_files(staging.path).values())) == [1, 1]
    assert collect_multiset(staging.read(), "transaction_id") == {"T1": 2, "T2": 2}


def test_compaction_merges_small_files_and_skips_compact_partitions(bank, lake):
    base_spec = TableSpec("marts", "appended", {"id": "int", "day": "int"}, ("day",))
    table = lake.table(base_spec.with_columns(note="string"))
    schema = "id int, day int, note string"
    table.append(bank.frame(schema, [(0, 1, "a"), (0, 2, "b")]))
    for _ in range(2):
        table.append(bank.frame(schema, [(1, 1, "c")]))
    rows_before = collect_multiset(table.read())
    files_before = data_files(table.path)

    assert compact(lake.table(base_spec), target_bytes=100) == []
    assert compact(lake.table(base_spec)) == ["1"]
    files_after = data_files(table.path)
    assert (
        len(files_after["day=1"]) == 1 and files_after["day=2"] == files_before["day=2"]
    )
    assert collect_multiset(table.read()) == rows_before


def test_compaction_is_noop_for_empty_table(lake):
    fact = lake.table(FACT_TRANSACTIONS)
    fact.overwrite(fact.read_or_empty())
    assert compact(fact) == []
