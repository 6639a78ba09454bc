"""Backfill existing fact table partitions after a change to the allowed account types."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.text import surrogate_key, trim_to_null
from ledger_lake.maintenance.merge import VERSIONED_FACT, initialise_accounts
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.operators.upsert import VERSION
from ledger_lake.plans import star
from ledger_lake.plans.load import read_account_links
from ledger_lake.sources.catalog import DIM_ACCOUNTS, INT_ACCOUNTS
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch


def backfill_fact(
    lake: Lake,
    staged_accounts: DataFrame,
    transactions: DataFrame,
    allowed_types: Collection[str],
    start_date: date,
    end_date: date,
    run_time: datetime,
) -> None:
    """Rebuild the account tables for ``allowed_types`` and recompute fact keys in a date range.

    The range is inclusive, and partitions outside it are not modified. The cleansed
    ``transactions`` supply the account ids. Fact rows retain their other data and their version,
    so incremental merges can resume afterwards. Those merges should use the same ``allowed_types``.
    """
    initialise_accounts(lake, staged_accounts, run_time, allowed_types)
    lake.table(DIM_ACCOUNTS).overwrite(
        star.account_dimension(lake.table(INT_ACCOUNTS).read())
    )

    fact_table = lake.table(VERSIONED_FACT)
    in_range = F.col("transaction_date").between(start_date, end_date)
    account_ids = transactions.filter(in_range).select("transaction_id", "account_id")
    # A merged row may be newer than the cleansed data, so take its account id from its version.
    account_id = F.when(F.isnull(VERSION), F.col("account_id"))
    account_id = account_id.otherwise(trim_to_null(f"{VERSION}.account_id"))
    # Hashed surrogate keys dominate the row size, so recompute them after the last shuffle.
    unkeyed_df = fact_table.read().drop(
        fact_table.spec.key, "dim_account_id", "dim_customer_id"
    )
    backfill_df = unkeyed_df.filter(in_range).join(
        account_ids, "transaction_id", "left"
    )
    with Scratch(lake.spark) as scratch:
        backfill_df = scratch.keep(backfill_df.withColumn("account_id", account_id))
        joined_df = star.by_day(
            lookup_join(backfill_df, read_account_links(lake), "account_id")
        )
        keyed_df = star.with_party_keys(joined_df).withColumns(
            {
                fact_table.spec.key: surrogate_key("transaction_id"),
                "processed_timestamp": F.lit(run_time),
            }
        )
        fact_table.replace_partitions(keyed_df, (), rebalance=False)
