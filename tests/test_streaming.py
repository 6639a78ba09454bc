"""Tests for the streaming jobs, covering incremental loads and micro-batch replay."""

import itertools
from datetime import date
from pathlib import Path

import pytest
from ledger_lake.sources import catalog
from ledger_lake.streaming import alerts, totals, upserts
from ledger_lake.streaming.runner import batch_load_name
from ledger_lake.streaming.state import IndexedLog, serial_zone
from ledger_lake.streaming.waiting import PendingTransactionBuffer
from tests.bank import NOW, collect_multiset, expected_multiset

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def run_and_replay(lake, job) -> None:
    """Run a job, then rerun it as if it had crashed just before its last checkpoint commit."""
    job()
    last_commit = max(Path(lake.root).glob("control/progress/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    job()
    assert last_commit.exists()


def test_late_file_does_not_overwrite_rows_from_later_filename(lake, landing):
    for spec in (catalog.DIM_ACCOUNTS, catalog.DIM_CUSTOMERS):
        lake.table(spec).overwrite(lake.table(spec).read_or_empty())
    landing.put("transactions_2.csv", "T1,001,2025-03-01,Fee,2")
    upserts.upsert_files_into_fact(lake, landing.path, NOW)
    landing.put(
        "transactions_1.csv", "T1,001,2025-03-01,Fee,9", "T2,001,2025-03-02,Refund,1"
    )
    run_and_replay(
        lake, lambda: upserts.upsert_files_into_fact(lake, landing.path, NOW)
    )

    fact = lake.table(catalog.FACT_TRANSACTIONS).read()
    assert collect_multiset(fact, "transaction_id", "amount") == expected_multiset(
        ("T1", 2), ("T2", 1)
    )
    assert collect_multiset(
        lake.table(catalog.DIM_DATE).read(), "date"
    ) == expected_multiset(FIRST, SECOND)
    types = lake.table(catalog.DIM_TRANSACTION_TYPE).read()
    assert collect_multiset(types, "transaction_type") == expected_multiset(
        "fee", "refund"
    )


def test_state_lookup_prunes_batches_by_key(bank, lake):
    log = IndexedLog(lake, "seen", serial_zone("id"), id="string")
    for batch_id in range(6):
        log.write(
            batch_id,
            bank.frame("id string", [(f"T{batch_id}{n:03}",) for n in range(50)]),
        )
    keys = bank.frame("id string", [("T1007",), ("T3999",), ("T4049",), ("T6000",)])
    assert log.batches_holding(6, keys) == [batch_load_name(1), batch_load_name(4)]
    assert collect_multiset(log.recall(6, keys)) == expected_multiset("T1007", "T4049")
    assert log.recall(1, keys).isEmpty()
