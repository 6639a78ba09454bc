"""Entry points that run the daily job's stages and individual table builds on an extract."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.extract import LAST_QUARTER_START, RUN_TIME, Extract
from ledger_lake.functions.money import total
from ledger_lake.maintenance.refresh import merge_new_loads
from ledger_lake.operators.frames import union_all
from ledger_lake.plans import drills, load, marks, star
from ledger_lake.plans.quarantine import MALFORMED_LINES, quarantine_malformed_lines
from ledger_lake.sources import catalog
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
    TableSpec,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch

MID_OCTOBER_RUN = datetime(2025, 10, 15, tzinfo=UTC)
LAST_RUN_WITHOUT_CHANNEL = datetime(2025, 10, 26, tzinfo=UTC)


def ingest_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from the extract's watermarks, and report ingested and skipped files."""
    extract = Extract(spark, data_dir)
    marks.import_watermarks(extract.lake, extract.table("ingest_marks"))
    return marks.ingest_after_watermarks(
        extract.lake, extract.landing_archive().deliver(), RUN_TIME
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension."""
    extract = Extract(spark, data_dir)
    return _write(
        extract, catalog.DIM_CUSTOMERS, star.customer_dimension(extract.customers)
    )


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account dimension."""
    extract = Extract(spark, data_dir)
    return _write(
        extract, catalog.DIM_ACCOUNTS, star.account_dimension(extract.accounts)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension."""
    extract = Extract(spark, data_dir)
    return _write(
        extract, catalog.DIM_DATE, star.build_date_dimension(extract.transactions)
    )


def dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the transaction type dimension."""
    extract = Extract(spark, data_dir)
    return _write(
        extract,
        catalog.DIM_TRANSACTION_TYPE,
        star.build_type_dimension(extract.transactions),
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table, with null foreign keys for unknown accounts or customers."""
    extract = Extract(spark, data_dir)
    load.write_fact(extract.lake, extract.stored_transactions, extract.links, RUN_TIME)
    return extract.written(catalog.FACT_TRANSACTIONS)


def _write(extract: Extract, spec: TableSpec, df: DataFrame) -> DataFrame:
    extract.lake.table(spec).overwrite(df)
    return extract.written(spec)
