"""Entry points that run each streaming job against an extract.

The extract is replayed in two batches. The job stops after each batch and restarts from its
checkpoint for the next.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import RUN_TIME, Extract
from ledger_lake.plans.cleanse import without_description
from ledger_lake.sources.catalog import ACCOUNTS, FACT_TRANSACTIONS, TRANSACTIONS, Feed
from ledger_lake.sources.replay import replay
from ledger_lake.streaming import alerts, totals, upserts
from ledger_lake.streaming.waiting import PendingTransactionBuffer

FIRST_LANDING_RUN = datetime(2025, 10, 20, tzinfo=UTC)


def stream_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landing transaction files as they arrive and return the resulting fact table."""
    extract = Extract(spark, data_dir)
    archive, _ = extract.lake.write_all(
        [extract.landing_archive, extract.write_dimensions]
    )
    for arrived_before in (FIRST_LANDING_RUN, None):
        upserts.upsert_files_into_fact(
            extract.lake, archive.deliver(arrived_before), RUN_TIME
        )
    return (
        extract.lake.table(FACT_TRANSACTIONS)
        .read_or_empty()
        .drop("processed_timestamp")
    )


def stream_int_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed transactions and their delivery counts after the last batch."""
    extract = Extract(spark, data_dir)
    for streams in _replay(extract, TRANSACTIONS):
        upserts.upsert_transactions(extract.lake, *streams, RUN_TIME)
    transactions = extract.lake.table(upserts.LIVE_TRANSACTIONS).read_or_empty()
    return transactions.drop("processed_timestamp", "version", "last_batch")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals after the last batch."""
    extract = Extract(spark, data_dir)
    for streams in _replay(extract, TRANSACTIONS):
        totals.maintain_daily_totals(extract.lake, *streams, RUN_TIME)
    return extract.lake.table(totals.DAILY_TOTALS).read_or_empty()


def stream_account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current balance after the last batch."""
    extract = Extract(spark, data_dir)
    for streams in _replay(extract, ACCOUNTS, TRANSACTIONS):
        totals.maintain_account_positions(extract.lake, *streams, RUN_TIME)
    return extract.lake.table(totals.POSITIONS).read_or_empty().drop("next_due")


def stream_account_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every transaction that arrived before its account."""
    extract = Extract(spark, data_dir)
    buffer = PendingTransactionBuffer(extract.lake)
    for streams in _replay(extract, ACCOUNTS, TRANSACTIONS):
        buffer.run(*streams)
    buffer.close()
    return buffer.outcomes()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction feed's row and defect counts per seven-day sliding window."""
    extract = Extract(spark, data_dir)
    for streams in _replay(extract, TRANSACTIONS):
        alerts.watch_feed_health(extract.lake, *streams)
    return extract.lake.table(alerts.FEED_HEALTH).read_or_empty()


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for accounts that reach four distinct debits in one day."""
    extract = Extract(spark, data_dir)
    detector = alerts.DebitBurstDetector(extract.lake)
    for streams in _replay(extract, TRANSACTIONS):
        detector.run(*streams)
    return detector.alerts()


def _replay(extract: Extract, *feeds: Feed) -> Iterator[list[DataFrame]]:
    return replay([without_description(extract.staged(feed)) for feed in feeds])
