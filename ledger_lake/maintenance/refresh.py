"""Incrementally refresh the cleansed layer and the star schema from new staging loads."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.maintenance import merge
from ledger_lake.operators.lookup import filter_by_keys
from ledger_lake.plans.cleanse import ALLOWED_ACCOUNT_TYPES, without_description
from ledger_lake.plans.load import validate_days, read_account_links
from ledger_lake.plans.star import account_dimension, customer_dimension
from ledger_lake.session import temporary_default
from ledger_lake.sources import catalog
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.replay import following
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import run_available_now, side, union_streams
from ledger_lake.streaming.upserts import prepare_transactions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def merge_new_loads(
    lake: Lake,
    run_time: datetime,
    key: SecretKey,
    allowed_types: Collection[str] = ALLOWED_ACCOUNT_TYPES,
) -> None:
    """Merge the rows staged since the last call into all eight cleansed and star schema tables.

    The first call does a full load from staging. Later calls read only new staged rows and write
    each table at most once, rewriting only the changed buckets and date partitions. Keys in those
    date partitions are validated. Unlike a full rebuild, this updates the current star schema in
    place, preserves a fact row's customer when account ownership changes, and does not recompute
    defaulted dates.
    """

    def run_initial_load(
        customers: DataFrame, accounts: DataFrame, transactions: DataFrame
    ) -> None:
        def write_customers() -> None:
            merge.initialise_customers(lake, customers, run_time, key)
            cleansed_df = lake.table(catalog.INT_CUSTOMERS).read()
            lake.table(catalog.DIM_CUSTOMERS).overwrite(customer_dimension(cleansed_df))

        def write_accounts() -> None:
            merge.initialise_accounts(lake, accounts, run_time, allowed_types)
            cleansed_df = lake.table(catalog.INT_ACCOUNTS).read()
            lake.table(catalog.DIM_ACCOUNTS).overwrite(account_dimension(cleansed_df))

        lake.write_all([write_customers, write_accounts])
        merge.start_fact(lake, transactions, read_account_links(lake), run_time)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        feed_dfs = customers, accounts, transactions = [
            side(batch, name) for name in feed_names
        ]

        def merge_accounts() -> DataFrame:
            """Merge the accounts and return existing transactions whose keys may be repairable."""
            account_ids = scratch.keep(
                find_affected_accounts(lake, customers, accounts)
            )
            run_merge = partial(
                merge.merge_accounts, lake, accounts, run_time, allowed_types
            )
            return lake.write_all(
                [partial(get_account_transactions, account_ids), run_merge]
            )[0]

        def get_account_transactions(account_ids: DataFrame) -> DataFrame:
            cleansed_df = lake.table(catalog.INT_TRANSACTIONS).read()
            return scratch.keep(
                filter_by_keys(cleansed_df["transaction_id", "account_id"], account_ids)
            )

        def write_fact() -> None:
            rewritten_days = fact_merge.write(
                read_account_links(lake), repair_candidates
            )
            validate_days(lake, {*fact_merge.named_days, *rewritten_days})

        with Scratch(lake.spark) as scratch:
            prepare = partial(
                prepare_transactions, lake, run_time, transactions, batch_id, scratch
            )
            if batch_id == 0:
                lake.write_all([prepare(), partial(run_initial_load, *feed_dfs)])
                return
            write_cleansed, fact_merge, repair_candidates, *_ = lake.write_all(
                [
                    prepare,
                    partial(merge.FactMerge, lake, transactions, run_time, scratch),
                    merge_accounts,
                    partial(merge.merge_customers, lake, customers, run_time, key),
                ]
            )
            lake.write_all([write_cleansed, write_fact])

    feed_names = [feed.name for feed in catalog.FEEDS]
    with (
        # Every step writes its output to a table, so its shuffle files can be deleted when it ends.
        temporary_default(lake.spark, _SHUFFLE_CLEANUP_CONF, "true"),
        following(lake, "merge_new_loads", *catalog.FEEDS) as streams,
    ):
        combined_stream = union_streams(
            **dict(zip(feed_names, map(without_description, streams)))
        )
        run_available_now(combined_stream, lake, "merge_new_loads", merge_batch)


def find_affected_accounts(
    lake: Lake, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the ids of the staged accounts and of accounts owned by the staged customers.

    Only these accounts can have newly resolvable foreign keys.
    """
    customer_ids = customers.select(F.trim("customer_id").alias("customer_id"))
    owned_accounts = (
        lake.table(catalog.DIM_ACCOUNTS)
        .read()
        .join(customer_ids.distinct(), "customer_id")
    )
    staged_account_ids = accounts.select(F.trim("account_id"))
    return owned_accounts.select("account_id").union(staged_account_ids).distinct()
