"""Queries that run the history jobs on an extract."""

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import (
    LAST_QUARTER_START,
    RUN_TIME,
    YEAR_END,
    YEAR_START,
    Extract,
)
from ledger_lake.history.accounts import (
    month_end_snapshots,
    owners_as_of,
    ownership_history,
)
from ledger_lake.history.customers import residence_history
from ledger_lake.history.restatements import restate_months
from ledger_lake.sources.catalog import ACCOUNTS, CURATED, CUSTOMERS, TRANSACTIONS


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 history of customer addresses."""
    extract = Extract(spark, data_dir)
    history = residence_history(extract.staged(CUSTOMERS))
    return extract.lake.save(CURATED, "customer_history", history)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 history of account owners and types."""
    extract = Extract(spark, data_dir)
    history = ownership_history(extract.staged(ACCOUNTS))
    return extract.lake.save(CURATED, "account_history", history)


def account_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the year's month-end snapshots of each account's owner, type and balance."""
    extract = Extract(spark, data_dir)
    snapshots = month_end_snapshots(extract.staged(ACCOUNTS), YEAR_START, YEAR_END)
    return extract.lake.save(CURATED, "account_snapshots", snapshots, ("month_start",))


def fact_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's owner and type as of the transaction date."""
    extract = Extract(spark, data_dir)
    return owners_as_of(extract.joinable_transactions, extract.staged(ACCOUNTS))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the last quarter's late-arriving and corrected records changed monthly totals."""
    return restate_months(
        Extract(spark, data_dir).staged(TRANSACTIONS), LAST_QUARTER_START, RUN_TIME
    )
