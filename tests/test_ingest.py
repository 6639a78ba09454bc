"""Test exactly-once ingestion of CSV files into staging. The malformed lines are fake test data."""

import os
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from ledger_lake.plans import drills, marks
from ledger_lake.plans.quarantine import MALFORMED_LINES, quarantine_malformed_lines
from ledger_lake.quality.headers import header_drift
from ledger_lake.sources.catalog import ACCOUNTS, STAGING
from ledger_lake.sources.landing import read_lines, split_files
from tests.bank import NOW, collect_multiset, data_files, expected_multiset


def test_watermarks_skip_earlier_files_and_advance_only_after_append(
    bank, lake, landing
):
    initial_watermarks = {"stg_accounts": "accounts_2.csv"}
    marks.import_watermarks(
        lake,
        bank.frame("table_name string, last_file string", initial_watermarks.items()),
    )
    for file_number in (1, 2, 3):
        landing.put(f"accounts_{file_number}.csv", str(file_number))
    landing.put("accounts_4.csv")
    with pytest.raises(drills.DrillStop):
        marks.ingest_after_watermarks(
            drills.with_injected_failures(lake, [STAGING]), landing.path, NOW
        )
    assert marks.read_watermarks(lake) == initial_watermarks

    report_df = marks.ingest_after_watermarks(lake, landing.path, NOW)
    assert collect_multiset(
        report_df, "file_name", "taken", "rows_appended"
    ) == expected_multiset(
        ("accounts_1.csv", False, 0),
        ("accounts_2.csv", False, 0),
        ("accounts_3.csv", True, 1),
        ("accounts_4.csv", True, 0),
    )
    rerun_report_df = marks.ingest_after_watermarks(lake, landing.path, NOW)
    assert collect_multiset(rerun_report_df, "taken", "new_mark") == {
        (False, "accounts_4.csv"): 4
    }
    assert collect_multiset(lake.staged(ACCOUNTS), "account_id") == expected_multiset(
        "3"
    )


def test_watermark_retry_also_ingests_newly_arrived_files(lake, landing):
    landing.put("accounts_1.csv", "1")
    with pytest.raises(drills.DrillStop):
        marks.ingest_after_watermarks(
            drills.with_injected_failures(lake, [STAGING]), landing.path, NOW
        )
    landing.put("accounts_2.csv", "2")
    marks.ingest_after_watermarks(lake, landing.path, NOW, (ACCOUNTS,))
    assert collect_multiset(lake.staged(ACCOUNTS), "account_id") == expected_multiset(
        "1", "2"
    )


def test_source_file_filter_prunes_non_matching_files(spark, landing):
    earlier_file = landing.put("accounts_1.csv", "1")
    landing.put("accounts_2.csv", "2")
    lines_df = read_lines(spark.read, landing.path, [ACCOUNTS])
    earlier_file.unlink()
    with split_files(lines_df.filter(F.col("source_file") > earlier_file.name)) as csv:
        assert collect_multiset(csv.rows(ACCOUNTS), "account_id") == expected_multiset(
            "2"
        )


def test_header_drift_reports_renamed_moved_and_missing_columns(spark, landing):
    landing.put("accounts_1.csv", "1")
    landing.put(
        "accounts_2.csv",
        "1",
        "",
        "2",
        header='"Account_ID", owner,balance,opening_date',
    )
    assert collect_multiset(
        header_drift(spark, landing.path).drop("feed", "source_file")
    ) == expected_multiset(
        (2, "customer_id", "owner", "renamed", 2),
        (3, "account_type", "balance", "moved", 2),
        (5, "balance", None, "missing", 2),
    )


def test_malformed_lines_are_quarantined_once_with_first_failure_reason(lake, landing):
    valid_lines = ['1,"a,b",loan,any text,5', "2,1,loan,2020-01-01,"]
    landing.put(
        "accounts_1.csv",
        *valid_lines,
        "3,1,loan",
        "4,1,loan,x,N/A",
        "5,1,loan,x,N/A,more",
    )
    landing.put("customers_1.csv", "1,a,b,1984,c,d,e,f")
    for _ in range(2):
        quarantine_malformed_lines(lake, landing.path)
    assert collect_multiset(
        lake.log(MALFORMED_LINES).read(), "line", "reason"
    ) == expected_multiset(
        ("3,1,loan", "field_count"),
        ("4,1,loan,x,N/A", "bad_number"),
        ("5,1,loan,x,N/A,more", "field_count"),
        ("1,a,b,1984,c,d,e,f", "bad_date"),
    )
