"""Queries that run the approximate aggregations on an extract."""

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.estimates import distinct, distribution
from ledger_lake.extract import Extract
from ledger_lake.operators.frames import union_all
from ledger_lake.sources.catalog import MARTS, TRANSACTIONS


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the staging tables."""
    tables = Extract(spark, data_dir).staging_tables()
    return union_all(
        distinct.estimate_column_cardinality(name, df) for name, df in tables.items()
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers per day from persisted daily sketches."""
    extract = Extract(spark, data_dir)
    sketches = distinct.daily_customer_sketches(extract.star.fact_transactions)
    saved_sketches = extract.lake.save(MARTS, "daily_customer_sketches", sketches)
    return distinct.rolling_active_customers(saved_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of absolute transaction amounts by month and type."""
    return distribution.amount_quantiles(Extract(spark, data_dir).transactions)


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent accounts in the transaction feed, with estimated row counts."""
    return distribution.find_frequent_accounts(
        Extract(spark, data_dir).staged(TRANSACTIONS)
    )
