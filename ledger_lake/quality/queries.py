"""Entry points that run each data quality audit on an extract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.extract import RUN_DATE, Extract
from ledger_lake.operators.frames import union_all
from ledger_lake.quality import consistency, deliveries, duplicates, losses
from ledger_lake.quality.headers import header_drift
from ledger_lake.quality.profile import profile
from ledger_lake.quality.sampling import monetary_unit_sample
from ledger_lake.session import run_concurrently
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    FEEDS,
    LINEAGE_COLUMNS,
    QUARANTINE,
    TRANSACTIONS,
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and null count of every column in the three staging tables."""
    tables = Extract(spark, data_dir).staging_tables()
    return union_all(profile(name, df) for name, df in tables.items())


def account_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the account rows that fail validation, with rejection reasons."""
    extract = Extract(spark, data_dir)
    rejected = losses.rejected_accounts(extract.staged(ACCOUNTS))
    return extract.lake.save(QUARANTINE, "rejected_accounts", rejected)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that were staged more than once, for all three feeds."""
    extract = Extract(spark, data_dir)
    audits = (
        partial(duplicates.repeated_keys, extract.staged(feed), feed) for feed in FEEDS
    )
    return union_all(run_concurrently(spark, audits))


def transaction_defaults_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a defaulted date or amount, and the values of earlier deliveries."""
    return losses.find_defaulted_transactions(
        Extract(spark, data_dir).staged(TRANSACTIONS)
    )


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with no matching customer, and the reason for each."""
    extract = Extract(spark, data_dir)
    return losses.find_orphaned_transactions(
        extract.joinable_transactions,
        extract.staged(ACCOUNTS),
        extract.accounts,
        extract.customers,
    )


def cleansed_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight consistency checks on the cleansed layer."""
    extract = Extract(spark, data_dir)
    return consistency.check_cleansed(
        extract.customers, extract.accounts, extract.joinable_transactions, RUN_DATE
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between staging and the fact table, per transaction file."""
    return losses.reconcile_files(Extract(spark, data_dir).staged(TRANSACTIONS))


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit staged files for duplicate loads, late or out-of-order arrival and sequence gaps."""
    tables = Extract(spark, data_dir).staging_tables().items()
    lineage = (
        df.select(F.lit(name).alias("table_name"), *LINEAGE_COLUMNS)
        for name, df in tables
    )
    return deliveries.audit_files(union_all(lineage))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing files whose header differs from the declared fields, with their row counts."""
    return header_drift(spark, Extract(spark, data_dir).landing_archive().deliver())


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of transaction arrival lag in days."""
    return deliveries.compute_arrival_lags(
        Extract(spark, data_dir).staged(TRANSACTIONS)
    )


def transaction_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of the transaction type distribution from the overall baseline."""
    return deliveries.compute_type_drift(Extract(spark, data_dir).staged(TRANSACTIONS))


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that were posted more than once under different ids."""
    return duplicates.find_duplicate_postings(
        Extract(spark, data_dir).described_transactions
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monetary unit sample of transactions, with a sampling interval of 25,000."""
    return monetary_unit_sample(Extract(spark, data_dir).transactions)
