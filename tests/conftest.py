"""Shared fixtures: a session-scoped SparkSession and a per-test lake and landing folder."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.session import build_session
from ledger_lake.sources.catalog import FEEDS
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.tables import Table
from tests.bank import (
    SECRET,
    BankDataFactory,
    LandingFolder,
    collect_multiset,
    staged_table,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledger-lake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The test run is too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the extracts sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def bank(spark) -> BankDataFactory:
    return BankDataFactory(spark)


@pytest.fixture(scope="session")
def key(spark) -> SecretKey:
    return SecretKey(spark, SECRET)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the staged rows given per feed and return its :func:`collect_multiset`."""

    def run_query(query, *columns: str, **rows_by_feed) -> Counter:
        for feed in FEEDS:
            table = staged_table(feed, rows_by_feed.get(feed.name, ()))
            pq.write_table(table, tmp_path / f"{feed.staging.name}.parquet")
        return collect_multiset(query(spark, str(tmp_path)), *columns)

    return run_query


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small tables", "large tables"])
def either_size(request):
    """Run a test twice: with and without automatic broadcast joins."""
    if request.param == "large tables":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def break_write(monkeypatch):
    """Inject a task failure into the next write of each named table, after the write starts."""
    pending_failures = set()
    original_write = Table._write

    def failing_write(table, df, *args, **kwargs):
        if table.spec.name in pending_failures:
            pending_failures.remove(table.spec.name)
            df = df.filter(F.assert_true(F.rand() < 0, "made-up outage").isNull())
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", failing_write)
    yield lambda *table_names: pending_failures.update(table_names)
    assert not pending_failures
