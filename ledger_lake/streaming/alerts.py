"""Streaming jobs that monitor transaction feed health and detect debit bursts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import parse_day
from ledger_lake.functions.text import trim_to_null
from ledger_lake.operators.dedup import top_n_per_group
from ledger_lake.operators.frames import union_all
from ledger_lake.sources.catalog import MARTS, TableSpec
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import run_available_now
from ledger_lake.streaming.state import BatchLog, IndexedLog

# Maps each data quality metric to an expression that is null when a row fails the check.
_DEFECTS = {
    "missing_ids": partial(trim_to_null, "transaction_id"),
    "missing_accounts": partial(trim_to_null, "account_id"),
    "bad_dates": partial(parse_day, "transaction_date"),
    "null_types": partial(F.col, "transaction_type"),
    "null_amounts": partial(F.col, "amount"),
}
_HEALTH_COUNTS = ("row_count", *_DEFECTS)
FEED_HEALTH = TableSpec(
    MARTS,
    "feed_health",
    {"window_start": "timestamp"} | dict.fromkeys(_HEALTH_COUNTS, "bigint"),
)

_ACCOUNT_DAY = {"account_id": "string", "transaction_date": "date"}


def watch_feed_health(lake: Lake, staged_df: DataFrame, window_days: int = 7) -> None:
    """Maintain row and defect counts over ingestion-time windows that slide by one UTC day.

    The stream aggregates into daily tumbling windows, which limits its state to one row per day.
    The sliding windows are rolled up from those daily counts.
    """
    daily_counts = staged_df.groupBy(
        F.window("ingestion_timestamp", "1 day").alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(build_expr().isNull()).alias(name)
            for name, build_expr in _DEFECTS.items()
        ),
    )

    def write_window_counts(daily_df: DataFrame, _batch_id: int) -> None:
        windows = daily_df.groupBy(
            F.window("day.start", f"{window_days} days", "1 day")
        ).agg(*(F.sum(name).alias(name) for name in _HEALTH_COUNTS))
        lake.table(FEED_HEALTH).overwrite(
            windows.withColumn("window_start", F.col("window.start"))
        )

    run_available_now(
        daily_counts,
        lake,
        FEED_HEALTH.name,
        write_window_counts,
        output_mode="complete",
    )


class DebitBurstDetector:
    """Emits one alert when an account reaches ``threshold`` distinct debits with the same date.

    The stream must be in ingestion order, and a load must not span batches. State holds only the
    first ``threshold`` debits per account and date.
    """

    def __init__(self, lake: Lake, threshold: int = 4):
        self._lake = lake
        self._threshold = threshold
        self._first_debits = IndexedLog(
            lake,
            "first_debits",
            F.col("transaction_date"),
            **_ACCOUNT_DAY,
            transaction_id="string",
            seen_at="timestamp",
            place="int",
        )
        self._alerts = BatchLog(
            lake,
            MARTS,
            "debit_burst_alerts",
            **_ACCOUNT_DAY,
            trigger_transaction_id="string",
            alerted_at="timestamp",
        )

    def run(self, staged_df: DataFrame) -> None:
        """Process all available transactions and write any resulting alerts."""
        debits = staged_df.filter(F.col("amount") < 0).select(
            trim_to_null("account_id").alias("account_id"),
            parse_day("transaction_date").alias("transaction_date"),
            trim_to_null("transaction_id").alias("transaction_id"),
            F.col("ingestion_timestamp").alias("seen_at"),
        )
        run_available_now(
            debits.dropna(),
            self._lake,
            "debit_bursts",
            self._count,
            [self._first_debits.table],
        )

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def _count(self, debits: DataFrame, batch_id: int) -> None:
        group_cols = list(_ACCOUNT_DAY)
        order_cols = ["is_new", "seen_at", "transaction_id"]
        with Scratch(self._lake.spark) as scratch:
            batch_keys = debits.select(*group_cols).distinct()
            existing_debits = self._first_debits.recall(
                batch_id, scratch.keep(batch_keys)
            )
            deduplicated = (
                union_all([debits, existing_debits])
                .groupBy(*group_cols, "transaction_id")
                .agg(
                    F.min("seen_at").alias("seen_at"),
                    F.max("place").isNull().alias("is_new"),
                )
            )
            first_debits = top_n_per_group(
                deduplicated, group_cols, order_cols, self._threshold, "place"
            )
            new_debits = self._first_debits.write(
                batch_id, first_debits.filter("is_new")
            )
        triggering_debits = new_debits.filter(F.col("place") == self._threshold)
        column_mapping = {
            "transaction_id": "trigger_transaction_id",
            "seen_at": "alerted_at",
        }
        self._alerts.write(
            batch_id, triggering_debits.withColumnsRenamed(column_mapping)
        )
