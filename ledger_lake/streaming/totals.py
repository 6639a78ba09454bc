"""Incremental daily totals and account positions, where corrections replace the original records."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.dates import get_run_date, utc_day
from ledger_lake.functions.money import MONEY_TYPE, add, negate, total
from ledger_lake.maintenance.merge import ACCOUNT_VERSION, versioned_accounts
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.upsert import VERSION
from ledger_lake.plans.cleanse import without_description
from ledger_lake.sources.catalog import CONTROL, MARTS, TableSpec
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import run_available_now, side, union_streams
from ledger_lake.streaming.state import BatchLog, TransactionChanges

DAILY_TOTALS = TableSpec(
    MARTS,
    "live_daily_totals",
    {
        "transaction_date": "date",
        "transactions": "bigint",
        "money_in": MONEY_TYPE,
        "money_out": MONEY_TYPE,
    },
)
POSITIONS = TableSpec(
    MARTS,
    "live_account_positions",
    {
        "account_id": "string",
        "reported_balance": MONEY_TYPE,
        "reported_on": "date",
        "transactions_since": "bigint",
        "current_balance": MONEY_TYPE,
        "next_due": "date",
    },
    bucket_by="account_id",
)

# Per-account state: one null-date row for the latest balance snapshot, plus one row of transaction
# totals per day since. A newer snapshot evicts earlier days, so the state does not grow over time.
_OPEN_DAYS = TableSpec(
    CONTROL,
    f"{POSITIONS.name}_days",
    {
        "account_id": "string",
        "transaction_date": "date",
        "count": "bigint",
        "net": MONEY_TYPE,
        VERSION: ACCOUNT_VERSION,
        "last_batch": "bigint",
    },
    bucket_by="account_id",
)


def maintain_daily_totals(lake: Lake, staged_df: DataFrame, run_time: datetime) -> None:
    """Update the daily totals after each batch, dropping dates with no remaining transactions."""
    changelog = TransactionChanges(lake, DAILY_TOTALS.name)
    snapshots = BatchLog(
        lake, CONTROL, f"{DAILY_TOTALS.name}_standings", **DAILY_TOTALS.columns
    )
    date_col, *measure_cols = DAILY_TOTALS.columns

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_day = changelog.record(batch_id, batch_df, run_time).groupBy(date_col)
        delta = by_day.agg(
            F.sum("sign").alias("transactions"),
            total(F.when(F.col("amount") > 0, _signed_amount())).alias("money_in"),
            negate(total(F.when(F.col("amount") < 0, _signed_amount()))).alias(
                "money_out"
            ),
        )
        by_day = delta.unionByName(snapshots.of_batch(batch_id - 1)).groupBy(date_col)
        totals = by_day.agg(*(F.sum(name).alias(name) for name in measure_cols))
        totals = snapshots.write(batch_id, totals.filter(F.col("transactions") > 0))
        lake.table(DAILY_TOTALS).overwrite(totals)

    run_available_now(
        without_description(staged_df),
        lake,
        DAILY_TOTALS.name,
        process_batch,
        [changelog.table],
    )


def maintain_account_positions(
    lake: Lake,
    staged_accounts: DataFrame,
    staged_transactions: DataFrame,
    run_time: datetime,
) -> None:
    """Maintain each account's latest reported balance plus transactions since, up to the run date.

    Each batch rewrites the buckets of the accounts in either stream. Transactions are aggregated
    even if their account has not arrived, so either stream may be ahead. ``next_due`` is the earliest
    future transaction date; a run on or after it applies those transactions even with no new batch.
    """
    state_table = lake.table(_OPEN_DAYS)
    positions_table = replace(
        lake.table(POSITIONS), buckets=state_table.stored_buckets()
    )
    changelog = TransactionChanges(lake, POSITIONS.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots = versioned_accounts(side(batch_df, "account"), run_time).select(
            "account_id", VERSION
        )
        with Scratch(lake.spark) as scratch:
            snapshots, changes = lake.write_all(
                [
                    partial(scratch.keep, snapshots),
                    partial(
                        changelog.record,
                        batch_id,
                        side(batch_df, "transaction"),
                        run_time,
                    ),
                ]
            )
            by_day = changes.dropna(subset="account_id").groupBy(
                "account_id", "transaction_date"
            )
            delta = by_day.agg(
                F.sum("sign").alias("count"), F.sum(_signed_amount()).alias("net")
            )
            updates = union_all([snapshots, delta]).withColumn(
                "last_batch", F.lit(None).cast("bigint")
            )
            if batch_id == 0:
                state_table.overwrite(_merge_batch(updates, batch_id))
                positions_table.overwrite(
                    _compute_positions(state_table.read(), run_time)
                )
            elif buckets := state_table.partitions_of(updates):
                merged = _merge_batch(
                    updates.unionByName(state_table.read(buckets)), batch_id
                )
                state_table.replace_partitions(merged, buckets)
                refresh_positions(buckets)

    def refresh_positions(buckets: list[str]) -> None:
        positions_table.replace_partitions(
            _compute_positions(state_table.read(buckets), run_time), ()
        )

    transactions = without_description(staged_transactions)
    combined_stream = union_streams(account=staged_accounts, transaction=transactions)
    run_available_now(
        combined_stream, lake, POSITIONS.name, process_batch, [changelog.table]
    )
    stale_positions = positions_table.read_or_empty().filter(
        F.col("next_due") <= get_run_date(run_time)
    )
    if stale_buckets := positions_table.partitions_of(stale_positions):
        refresh_positions(stale_buckets)


def _merge_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Merge incoming rows (null ``last_batch``) into each account's state, unless already applied."""
    account_window = Window.partitionBy("account_id")
    already_merged = F.coalesce(
        F.max("last_batch").over(account_window) >= batch_id, F.lit(False)
    )
    reported_on = F.max(utc_day(f"{VERSION}.ingestion_timestamp")).over(account_window)
    is_obsolete = (F.col("transaction_date") < reported_on) | (F.col("count") == 0)
    return (
        df.withColumn("is_repeat", F.isnull("last_batch") & already_merged)
        .filter(~F.col("is_repeat"))
        .groupBy("account_id", "transaction_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("count", "net")),
            F.max(VERSION).alias(VERSION),
        )
        .withColumn("is_open", ~F.coalesce(is_obsolete, F.lit(False)))
        .filter("is_open")
        .withColumn("last_batch", F.lit(batch_id).cast("bigint"))
    )


def _compute_positions(state_df: DataFrame, run_time: datetime) -> DataFrame:
    is_due = F.col("transaction_date") <= get_run_date(run_time)
    return (
        state_df.groupBy("account_id")
        .agg(
            F.max(f"{VERSION}.balance").alias("reported_balance"),
            F.max(utc_day(f"{VERSION}.ingestion_timestamp")).alias("reported_on"),
            F.zeroifnull(F.sum(F.when(is_due, F.col("count")))).alias(
                "transactions_since"
            ),
            total(F.when(is_due, F.col("net"))).alias("net"),
            F.min(F.when(~is_due, F.col("transaction_date"))).alias("next_due"),
        )
        .dropna(subset="reported_on")
        .withColumn("current_balance", add("reported_balance", "net"))
    )


def _signed_amount() -> Column:
    return F.when(F.col("sign") > 0, F.col("amount")).otherwise(negate("amount"))
