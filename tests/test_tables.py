"""Tests for table storage and scratch space."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ledger_lake.errors import IncompleteTableError
from ledger_lake.operators.upsert import put_in_buckets
from ledger_lake.quality.profile import inspect_table
from ledger_lake.sources import files
from ledger_lake.sources.catalog import INT_TRANSACTIONS, TableSpec
from ledger_lake.sources.scratch import (
    Scratch,
    materialize,
    get_checkpoint_dir,
    temporary_results,
)
from tests.bank import collect_multiset, data_files, expected_multiset

SCHEMA_DDL = "id int, day date"
DAY_PARTITIONED_SPEC = TableSpec(
    "marts", "by_day", {"id": "int", "day": "date"}, ("day",)
)
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def test_overwrite_replaces_rows_and_schema_even_in_dynamic_mode(bank, lake, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lake.save(
        "marts", "by_day", bank.frame("old string, day date", [("x", FIRST)]), ("day",)
    )
    assert (
        lake.table(DAY_PARTITIONED_SPEC).overwrite(
            bank.frame(SCHEMA_DDL, [(2, SECOND)])
        )
        == 1
    )
    assert collect_multiset(lake.open("marts", "by_day")) == expected_multiset(
        (2, SECOND)
    )


def test_read_raises_on_missing_or_incomplete_table(bank, lake):
    table = lake.table(DAY_PARTITIONED_SPEC)
    with pytest.raises(IncompleteTableError):
        table.read()
    table.overwrite(bank.frame(SCHEMA_DDL, [(1, FIRST)]))
    Path(table.path, "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        table.read()


def test_overwrite_rejects_schema_mismatch(bank, lake):
    with pytest.raises(TypeError, match="by_day takes"):
        lake.table(DAY_PARTITIONED_SPEC).overwrite(
            bank.frame("id string, day date", [])
        )


def test_replace_partitions_drops_emptied_partitions_and_preserves_others(bank, lake):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.overwrite(bank.frame(SCHEMA_DDL, [(1, FIRST), (2, SECOND), (3, THIRD)]))
    before = data_files(table.path)
    table.replace_partitions(
        bank.frame(SCHEMA_DDL, [(9, SECOND)]), [str(FIRST), str(SECOND)]
    )
    assert collect_multiset(table.read()) == expected_multiset((9, SECOND), (3, THIRD))
    assert not Path(table.path, f"day={FIRST}").exists()
    assert data_files(table.path)[f"day={THIRD}"] == before[f"day={THIRD}"]


def test_upsert_preserves_original_bucket_count(bank, lake):
    spec = TableSpec("marts", "dealt", {"id": "int", "day": "date"}, bucket_by="id")
    df = bank.frame(SCHEMA_DDL, [(i, FIRST) for i in range(30)])
    replace(lake, buckets=3).table(spec).overwrite(df)
    table = lake.table(spec)
    updates = bank.frame(SCHEMA_DDL, [(7, SECOND)])
    before = data_files(table.path)

    put_in_buckets(table, updates, table.partitions_of(updates))
    after = data_files(table.path)
    assert (
        len(after) == 3
        and sum(after[bucket_dir] != before[bucket_dir] for bucket_dir in before) == 1
    )
    assert collect_multiset(table.read()) == collect_multiset(
        df.filter("id != 7").union(updates)
    )


def test_inspect_table_profiles_and_previews_arbitrary_table(bank, lake):
    long_text = "x" * 500
    df = bank.frame(
        "id int, note string", [(None, long_text)] * 3 + [(1, long_text)] * 9
    )
    lake.save("marts", "notes", df)
    column_stats, preview = inspect_table(lake, "marts", "notes")
    assert collect_multiset(column_stats) == expected_multiset(
        ("notes", "id", 1, "int", 12, 3), ("notes", "note", 2, "string", 12, 0)
    )
    assert collect_multiset(preview, "note") == {long_text: 10}


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner_path = inner.keep(spark.range(1)).inputFiles()[0]
        assert get_checkpoint_dir(spark).removeprefix("file:") in inner_path
        assert not files.exists(spark, inner_path)
        assert outer_df.count() == 3


def test_materialized_results_are_retained_unless_temporary(spark):
    with temporary_results(spark):
        temp_path = materialize(spark.range(1)).inputFiles()[0]
    retained_path = materialize(spark.range(1)).inputFiles()[0]
    assert files.exists(spark, retained_path) and not files.exists(spark, temp_path)
