"""Queries that run each monitoring job on an extract."""

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import Extract
from ledger_lake.monitoring import patterns, transfers


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day transaction counts and outflows per account."""
    return patterns.compute_rolling_activity(Extract(spark, data_dir).transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is an outlier for their account and type."""
    return patterns.detect_amount_outliers(Extract(spark, data_dir).transactions)


def split_deposit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least three deposits just under the reporting limit within a week."""
    extract = Extract(spark, data_dir)
    return patterns.detect_structuring(extract.transactions, extract.accounts)


def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose outflow roughly matches a large inflow within three days."""
    return patterns.detect_pass_through_activity(Extract(spark, data_dir).transactions)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly subscriptions and bills for each account."""
    return patterns.detect_recurring_payments(
        Extract(spark, data_dir).described_transactions
    )


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the two legs of each transfer match."""
    return transfers.reconcile_transfers(
        Extract(spark, data_dir).described_transactions
    )


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts in the transfer graph."""
    return transfers.find_account_networks(
        Extract(spark, data_dir).described_transactions
    )


def transfer_account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the transfer graph."""
    return transfers.rank_accounts(Extract(spark, data_dir).described_transactions)


def fraud_funds_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable from confirmed fraud by following transfers forward in time."""
    extract = Extract(spark, data_dir)
    return transfers.trace_fraud(
        extract.described_transactions, extract.table("fraud_reviews")
    )
