"""Queries that run the merge, repair, backfill, recall and purge jobs on an extract.

The merge queries initialise the tables from data ingested before the last quarter, then apply
that quarter's deliveries in two batches.
"""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.extract import LAST_QUARTER_START, RUN_TIME, Extract
from ledger_lake.maintenance import backfill, merge, recall, repair, retention
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import filter_by_keys
from ledger_lake.operators.upsert import VERSION, classify_changes
from ledger_lake.plans import cleanse
from ledger_lake.plans.load import write_fact, write_star
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CLEANSED_TABLES,
    CUSTOMERS,
    FACT_TRANSACTIONS,
    FEEDS,
    INT_ACCOUNTS,
    INT_CUSTOMERS,
    TRANSACTIONS,
)
from ledger_lake.sources.scratch import materialize

MID_QUARTER = datetime(2025, 8, 16, tzinfo=UTC)
BACKFILL_DAYS = (date(2025, 1, 1), date(2025, 3, 31))
BACKFILL_TYPES = (*cleanse.ALLOWED_ACCOUNT_TYPES, "credit")
# Matches the file names for 10 to 16 March 2025, a week in which the feeds were faulty.
RECALLED_FILES = "_2025031[0-6]_"


def int_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged customer table with each row's change type relative to the baseline."""
    current = Extract(spark, data_dir)
    prior = Extract(spark, data_dir, before=LAST_QUARTER_START)
    merge.initialise_customers(
        current.lake, prior.staged(CUSTOMERS), RUN_TIME, current.key
    )
    baseline_df = materialize(current.written(INT_CUSTOMERS))
    for batch in _last_quarter_batches(current.staged(CUSTOMERS)):
        merge.merge_customers(current.lake, batch, RUN_TIME, current.key)
    return classify_changes(
        baseline_df, current.written(INT_CUSTOMERS), "customer_id"
    ).drop("previous")


def int_accounts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged account table with each row's change type and baseline balance."""
    current = Extract(spark, data_dir)
    prior = Extract(spark, data_dir, before=LAST_QUARTER_START)
    merge.initialise_accounts(current.lake, prior.staged(ACCOUNTS), RUN_TIME)
    baseline_df = materialize(current.written(INT_ACCOUNTS))
    for batch in _last_quarter_batches(current.staged(ACCOUNTS)):
        merge.merge_accounts(current.lake, batch, RUN_TIME)
    changes = classify_changes(baseline_df, current.written(INT_ACCOUNTS), "account_id")
    return changes.withColumn("previous_balance", F.col("previous.balance")).drop(
        "previous"
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged fact table with each row labelled inserted, moved, updated or unchanged."""
    current = Extract(spark, data_dir)
    prior = Extract(spark, data_dir, before=LAST_QUARTER_START)
    links = current.write_dimensions()
    merge.start_fact(current.lake, prior.staged(TRANSACTIONS), links, RUN_TIME)
    batches = _last_quarter_batches(current.staged(TRANSACTIONS))
    # Only rows whose id appears in a batch can change, so snapshot and compare only those.
    incoming_ids = union_all(batches).select(
        F.trim("transaction_id").alias("transaction_id")
    )
    fact_df = current.written(FACT_TRANSACTIONS)
    baseline_df = materialize(filter_by_keys(fact_df, incoming_ids.distinct()))
    for batch in batches:
        merge.merge_fact(current.lake, batch, links, RUN_TIME)

    final_df = current.lake.table(merge.VERSIONED_FACT).read()
    was_merged = F.col(VERSION).ingestion_timestamp >= LAST_QUARTER_START
    merged_df, unchanged_df = (
        final_df.filter(pred).select(*fact_df.columns)
        for pred in (was_merged, ~was_merged)
    )
    changes = classify_changes(
        baseline_df, merged_df, "transaction_id", ["transaction_date"]
    )
    return changes.drop("previous").union(
        unchanged_df.withColumn("change", F.lit("unchanged"))
    )


def fact_late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows repaired by the last quarter's late-arriving accounts and customers."""
    current = Extract(spark, data_dir)
    prior = Extract(spark, data_dir, before=LAST_QUARTER_START)
    write_fact(current.lake, current.stored_transactions, prior.links, RUN_TIME)
    current.write_dimensions()
    return repair.repair_missing_keys(
        current.lake, current.stored_transactions, RUN_TIME
    )


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after backfilling credit accounts for Q1 2025 only."""
    extract = Extract(spark, data_dir)
    write_fact(
        extract.lake, extract.stored_transactions, extract.write_dimensions(), RUN_TIME
    )
    backfill.backfill_fact(
        extract.lake,
        extract.staged(ACCOUNTS),
        extract.stored_transactions,
        BACKFILL_TYPES,
        *BACKFILL_DAYS,
        RUN_TIME,
    )
    return extract.written(FACT_TRANSACTIONS).select(
        "transaction_id",
        "transaction_date",
        "dim_account_id",
        "dim_customer_id",
        "amount",
    )


def _last_quarter_batches(staged_df: DataFrame) -> list[DataFrame]:
    ingested_at = F.col("ingestion_timestamp")
    return [
        staged_df.filter(
            (ingested_at >= LAST_QUARTER_START) & (ingested_at < MID_QUARTER)
        ),
        staged_df.filter(ingested_at >= MID_QUARTER),
    ]
