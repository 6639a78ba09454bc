"""Streaming upserts into the cleansed transactions table and the fact table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.maintenance import merge
from ledger_lake.operators.dedup import reduce_duplicates, group_by_hashed_key
from ledger_lake.operators.upsert import VERSION, replace_rows, find_existing_rows
from ledger_lake.plans import cleanse
from ledger_lake.plans.load import read_account_links
from ledger_lake.sources.catalog import INT_TRANSACTIONS, TRANSACTIONS
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.landing import create_stream_reader, read_lines, split_files
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import DEFAULT_BATCH_BYTES, run_available_now

LIVE_TRANSACTIONS = INT_TRANSACTIONS.with_columns(
    version=merge.TRANSACTION_VERSION, deliveries="bigint", last_batch="bigint"
)


def upsert_files_into_fact(
    lake: Lake,
    landing_dir: str,
    run_time: datetime,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Upsert new transaction files directly into the fact table, using the stored dimension keys.

    This job owns the fact table: its first batch overwrites it. Rows with the same ID are
    deduplicated by file name rather than ingestion time, so file arrival order does not matter.
    """

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        write_fact = merge.merge_fact if batch_id else merge.start_fact
        with split_files(lines) as csv:
            transactions = cleanse.without_description(csv.rows(TRANSACTIONS))
            staged_df = transactions.withColumn(
                "ingestion_timestamp", F.lit(None).cast("timestamp")
            )
            write_fact(lake, staged_df, read_account_links(lake), run_time)

    lines = read_lines(
        create_stream_reader(lake.spark, batch_bytes), landing_dir, [TRANSACTIONS]
    )
    run_available_now(lines, lake, "files_to_fact", merge_batch)


def upsert_transactions(lake: Lake, staged_df: DataFrame, run_time: datetime) -> None:
    """Upsert a stream of staged rows into ``int_transactions``, counting deliveries per ID."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            write = prepare_transactions(lake, run_time, batch_df, batch_id, scratch)
            write()

    run_available_now(
        cleanse.without_description(staged_df), lake, "live_transactions", merge_batch
    )


def prepare_transactions(
    lake: Lake, run_time: datetime, batch_df: DataFrame, batch_id: int, scratch: Scratch
) -> Callable[[], object]:
    """Compute a batch's changes to ``int_transactions`` and return a callable that writes them.

    A single stream owns the table: its first batch overwrites it. Each row stores the last batch
    included in its ``deliveries`` count, so a replayed batch is not double-counted.
    """
    table = lake.table(LIVE_TRANSACTIONS)

    def build_cleansed_rows(deduplicated: DataFrame) -> DataFrame:
        return deduplicated.select("*", f"{VERSION}.*").select(
            *cleanse.transaction_columns(run_time),
            cleanse.processed_at(run_time),
            F.lit(batch_id).cast("bigint").alias("last_batch"),
            *deduplicated.columns,
        )

    def aggregate_deliveries(versions: DataFrame) -> DataFrame:
        agg_exprs = F.max(VERSION).alias(VERSION), F.count("*").alias("deliveries")
        return (
            group_by_hashed_key(versions, ["record_id"]).agg(*agg_exprs).drop("_hash")
        )

    versions = cleanse.filter_with_record_id(batch_df, TRANSACTIONS).select(
        "record_id", merge.delivery_version(batch_df, TRANSACTIONS)
    )
    incoming = reduce_duplicates(
        versions,
        ["record_id"],
        aggregate_deliveries,
        deliveries=F.lit(1).cast("bigint"),
    )
    if batch_id == 0:
        return partial(table.overwrite, build_cleansed_rows(incoming))
    existing, incoming = lake.write_all([table.read, partial(scratch.keep, incoming)])
    ids = incoming.select(F.col("record_id").alias(TRANSACTIONS.key))
    updates = build_cleansed_rows(
        _merge_with_existing(
            incoming, find_existing_rows(table, existing, ids), batch_id
        )
    )
    old_and_new_dates = F.array_append(
        F.coalesce("was_on", F.array()), F.col("transaction_date")
    )
    affected_dates_expr = F.array_distinct(
        F.flatten(F.collect_set(old_and_new_dates.cast("array<string>")))
    )
    updates, affected_dates = scratch.keep_and_measure(updates, affected_dates_expr)
    replaced_keys = updates.select(
        TRANSACTIONS.key, F.explode("was_on").alias("transaction_date")
    )
    return partial(
        replace_rows, table, existing, replaced_keys, updates, affected_dates
    )


def _merge_with_existing(
    incoming: DataFrame, existing: DataFrame, batch_id: int
) -> DataFrame:
    """Return each incoming ID's latest version, total delivery count and existing partition dates."""
    # A run interrupted while moving a row may have left it in two date partitions.
    existing_by_id = (
        existing.withColumnRenamed("transaction_id", "record_id")
        .groupBy("record_id")
        .agg(
            F.max(F.struct("last_batch", "deliveries", VERSION)).alias("known"),
            F.collect_set("transaction_date").alias("was_on"),
        )
    )
    new_deliveries = F.when(F.col("known.last_batch") >= batch_id, 0).otherwise(
        F.col("deliveries")
    )
    return incoming.join(existing_by_id, "record_id", "left").select(
        "record_id",
        F.greatest(VERSION, f"known.{VERSION}").alias(VERSION),
        (F.zeroifnull("known.deliveries") + new_deliveries).alias("deliveries"),
        "was_on",
    )
