"""Purge expired staged rows that no rebuild needs, to limit retention of outdated PII."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.errors import OutputValidationError
from ledger_lake.operators.frames import fingerprint, union_all
from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import ACCOUNTS, FEEDS, LOAD, Feed
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch, materialize


def purge_staging(
    lake: Lake,
    cut_off: datetime,
    allowed_types: Collection[str] = cleanse.ALLOWED_ACCOUNT_TYPES,
) -> DataFrame:
    """Delete rows staged before ``cut_off``, except the latest valid row for each record.

    Returns, per ``table_name`` and ``source_file``, the row counts before and after and the numbers
    purged as invalid or superseded. Only partitions with purged rows are rewritten, and a failed
    write leaves them unchanged. ``allowed_types`` must include every account type that a later
    backfill may need.
    """

    def build_validity_filter(feed: Feed) -> Column:
        return (
            cleanse.is_valid_account(allowed_types)
            if feed is ACCOUNTS
            else cleanse.has_id(feed)
        )

    tasks = (
        partial(_purge_feed, lake, feed, build_validity_filter(feed), cut_off)
        for feed in FEEDS
    )
    return union_all(lake.write_all(tasks))


def _purge_feed(
    lake: Lake, feed: Feed, is_valid: Column, cut_off: datetime
) -> DataFrame:
    table = lake.log(feed.staging).as_stored()
    is_expired = F.col("ingestion_timestamp") < cut_off

    def get_latest_valid(df: DataFrame) -> DataFrame:
        # Exact duplicates may span loads, so break ties by load to keep every scan deterministic.
        order_by = [*cleanse.delivery_order(df, feed), LOAD]
        valid_df = cleanse.filter_with_record_id(df.filter(is_valid), feed)
        return cleanse.deduplicate_records(
            valid_df, feed, ["record_id"], order_by
        ).drop("record_id")

    def aggregate_by_file(df: DataFrame, *aggs: Column) -> DataFrame:
        return df.groupBy("source_file", table.partition().alias("partition")).agg(
            *aggs
        )

    staged_df = table.read()
    retained_df = staged_df.filter(~is_expired).unionByName(
        get_latest_valid(staged_df).filter(is_expired)
    )
    invalid_count = F.count_if(is_expired & ~is_valid).alias("purged_unusable")
    count_dfs = [
        aggregate_by_file(staged_df, F.count("*").alias("rows_before"), invalid_count),
        aggregate_by_file(retained_df, F.count("*").alias("staying")),
    ]
    with Scratch(lake.spark) as scratch:
        counts, expected_fingerprint = lake.write_all(
            [
                partial(scratch.keep, union_all(count_dfs)),
                partial(fingerprint, get_latest_valid(staged_df)),
            ]
        )
        needs_purge = (F.sum("rows_before") > F.zeroifnull(F.sum("staying"))).alias(
            "loses_rows"
        )
        affected_df = counts.groupBy("partition").agg(needs_purge).filter("loses_rows")
        if partitions := [row.partition for row in affected_df.collect()]:
            table.replace_partitions(
                retained_df.filter(table.in_partitions(partitions)), partitions
            )

        post_purge_df = table.read()
        if fingerprint(get_latest_valid(post_purge_df)) != expected_fingerprint:
            raise OutputValidationError(
                f"cleansing no longer gives the same rows from {table.path}"
            )
        rows_before, rows_after, invalid_count = (
            F.zeroifnull(F.sum(name))
            for name in ("rows_before", "rows_after", "purged_unusable")
        )
        return materialize(
            union_all(
                [
                    counts,
                    aggregate_by_file(post_purge_df, F.count("*").alias("rows_after")),
                ]
            )
            .groupBy(F.lit(table.spec.name).alias("table_name"), "source_file")
            .agg(
                rows_before.alias("rows_before"),
                rows_after.alias("rows_after"),
                invalid_count.alias("purged_unusable"),
                (rows_before - rows_after - invalid_count).alias("purged_superseded"),
            )
        )
