"""Roll back previously loaded faulty source files from every layer.

Only records that appear in those files are reprocessed, and only their buckets and date partitions
are rewritten. Staging is updated last, so a retry before then finds the same records to reprocess.
"""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.maintenance import merge
from ledger_lake.maintenance.refresh import find_affected_accounts
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import filter_by_keys
from ledger_lake.operators.upsert import VERSION, put_in_buckets, replace_rows
from ledger_lake.plans import cleanse, star
from ledger_lake.plans.load import validate_star, read_account_links
from ledger_lake.sources import catalog
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
    TableSpec,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch
from ledger_lake.sources.tables import Table
from ledger_lake.streaming.upserts import LIVE_TRANSACTIONS

_KEY = TRANSACTIONS.key


def recall_files(
    lake: Lake,
    file_names: Collection[str],
    run_time: datetime,
    key: SecretKey,
    allowed_types: Collection[str] = cleanse.ALLOWED_ACCOUNT_TYPES,
) -> None:
    """Remove the given files' rows from staging, the cleansed tables and the current star schema.

    Each affected record reverts to its latest remaining delivery, or is deleted if it has none.
    Account and customer changes propagate to fact rows of any date. Fails if the result contains
    duplicate keys or orphaned foreign keys.
    """
    is_recalled = F.col("source_file").isin(list(file_names))
    staging_tables = lake.write_all(lake.log(feed.staging).as_stored for feed in FEEDS)
    staged_dfs = {feed.name: table.read() for feed, table in zip(FEEDS, staging_tables)}
    recalled_dfs = {name: df.filter(is_recalled) for name, df in staged_dfs.items()}
    affected_partitions = lake.write_all(
        map(
            partial,
            (table.partitions_of for table in staging_tables),
            recalled_dfs.values(),
        )
    )
    if not any(affected_partitions):
        return

    def get_remaining_deliveries(feed: Feed) -> tuple[DataFrame, DataFrame]:
        """Return the recalled record ids and their staged rows from non-recalled files."""
        ids = cleanse.filter_with_record_id(recalled_dfs[feed.name], feed).select(
            "record_id"
        )
        ids = scratch.keep(ids.distinct())
        retained_df = cleanse.filter_with_record_id(
            staged_dfs[feed.name].filter(~is_recalled), feed
        )
        return ids.toDF(feed.key), filter_by_keys(retained_df, ids)

    def replace_records(spec: TableSpec, rows: DataFrame, ids: DataFrame) -> None:
        if (table := lake.table(spec)).exists() and (
            buckets := table.partitions_of(ids)
        ):
            put_in_buckets(table, rows, buckets, replacing=ids)

    def reprocess_customers() -> None:
        ids, rows = get_remaining_deliveries(CUSTOMERS)
        cleansed_df = scratch.keep(cleanse.cleanse_customers(rows, run_time, key))
        replace_records(catalog.INT_CUSTOMERS, cleansed_df, ids)
        replace_records(
            catalog.DIM_CUSTOMERS, star.customer_dimension(cleansed_df), ids
        )
        replace_records(merge.CUSTOMER_VERSIONS, merge.customer_versions(rows), ids)

    def reprocess_accounts() -> None:
        ids, rows = get_remaining_deliveries(ACCOUNTS)
        cleansed_df = scratch.keep(
            merge.versioned_accounts(rows, run_time, allowed_types)
        )
        replace_records(merge.VERSIONED_ACCOUNTS, cleansed_df, ids)
        replace_records(catalog.DIM_ACCOUNTS, star.account_dimension(cleansed_df), ids)

    def reprocess_transactions() -> DataFrame:
        ids, rows = get_remaining_deliveries(TRANSACTIONS)
        rows = scratch.keep(cleanse.without_description(rows))
        delivery_counts = rows.groupBy("record_id").count().toDF(_KEY, "deliveries")
        cleansed_df = merge.versioned_transactions(rows, run_time).join(
            delivery_counts, _KEY
        )
        null_batch_id = F.lit(None).cast("bigint").alias("last_batch")
        cleansed_df = cleansed_df.select(
            "*", cleanse.processed_at(run_time), null_batch_id
        )
        _replace_transactions(lake.table(LIVE_TRANSACTIONS), ids, cleansed_df, scratch)
        return ids

    def delete_recalled_rows(
        table: Table, rows: DataFrame, partitions: list[str]
    ) -> None:
        # The retained rows keep their original file clustering, so no rebalance is needed.
        retained_df = rows.filter(table.in_partitions(partitions) & ~is_recalled)
        table.replace_partitions(retained_df, partitions, rebalance=False)

    with Scratch(lake.spark) as scratch:
        *_, ids = lake.write_all(
            [reprocess_customers, reprocess_accounts, reprocess_transactions]
        )
        account_ids = find_affected_accounts(
            lake, recalled_dfs[CUSTOMERS.name], recalled_dfs[ACCOUNTS.name]
        )
        _rebuild_fact_rows(lake, ids, scratch.keep(account_ids), run_time, scratch)
    validate_star(lake)
    lake.write_all(
        partial(delete_recalled_rows, table, df, partitions)
        for table, df, partitions in zip(
            staging_tables, staged_dfs.values(), affected_partitions
        )
        if partitions
    )


def _rebuild_fact_rows(
    lake: Lake,
    ids: DataFrame,
    account_ids: DataFrame,
    run_time: datetime,
    scratch: Scratch,
) -> None:
    """Rebuild fact rows for the given transactions and accounts, plus the date/type dimensions."""
    transactions = lake.table(LIVE_TRANSACTIONS).read()
    ids = scratch.keep(
        filter_by_keys(transactions, account_ids).select(_KEY).union(ids).distinct()
    )
    links = read_account_links(lake)
    rows = star.build_transaction_fact(
        filter_by_keys(transactions, ids), links, run_time, carry=[VERSION]
    )
    dimensions = merge.derive_transaction_dimensions(lake, transactions)
    lake.write_all(
        [
            partial(
                _replace_transactions,
                lake.table(merge.VERSIONED_FACT),
                ids,
                rows,
                scratch,
            ),
            *(partial(table.overwrite, members) for table, members in dimensions),
        ]
    )


def _replace_transactions(
    table: Table, ids: DataFrame, rows: DataFrame, scratch: Scratch
) -> None:
    existing_df = table.read()
    matched_df = filter_by_keys(existing_df.select(_KEY, *table.spec.partition_by), ids)
    changes = union_all(
        [
            rows.withColumn("outgoing", F.lit(False)),
            matched_df.withColumn("outgoing", F.lit(True)),
        ]
    )
    changes, days = scratch.keep_and_measure(changes, F.collect_set(table.partition()))
    deletes = changes.filter("outgoing").select(*matched_df.columns)
    replace_rows(table, existing_df, deletes, changes.filter("NOT outgoing"), days)
