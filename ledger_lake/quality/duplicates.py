"""Detection of duplicate records, with the same id or with different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.money import subtract
from ledger_lake.operators.dedup import group_by_hashed_key
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.plans.cleanse import filter_with_record_id
from ledger_lake.sources.catalog import LINEAGE_COLUMNS, Feed
from ledger_lake.sources.scratch import Scratch, materialize


def repeated_keys(staged: DataFrame, feed: Feed) -> DataFrame:
    """Find ids with multiple staged rows and report whether their payloads match or conflict.

    ``variants`` counts the distinct payloads. ``newest_is_tied`` means that the latest file has
    more than one of them, so deduplication fell back to the tie-break on raw values.
    """
    keyed = filter_with_record_id(staged, feed)
    # Most ids are unique, so counting ids first leaves few rows for the wide aggregations. These
    # rows may contain PII, so their scratch copy is deleted immediately after use.
    with Scratch(staged.sparkSession) as scratch:
        duplicate_ids = scratch.keep(
            keyed.groupBy("record_id").count().filter(F.col("count") > 1)
        )
        duplicates = lookup_join(
            keyed, duplicate_ids, "record_id", "left_semi", spread_by=staged.columns
        )
        return materialize(_compare_duplicates(scratch.keep(duplicates), feed))


def _compare_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    payload_columns = [name for name in feed.fields if name != feed.key]
    variant_stats = (
        df.groupBy("record_id", *payload_columns)
        .agg(F.max(F.struct(*LINEAGE_COLUMNS)).alias("last_sent"))
        .groupBy("record_id", "last_sent")
        .agg(F.count("*").alias("variants"))
        .groupBy("record_id")
        .agg(
            F.sum("variants").alias("variants"),
            (F.max_by("variants", "last_sent") > 1).alias("newest_is_tied"),
        )
    )
    duplicate_counts = df.groupBy("record_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    return duplicate_counts.join(variant_stats, "record_id").select(
        F.lit(feed.staging.name).alias("table_name"), "*"
    )


def find_duplicate_postings(transactions: DataFrame) -> DataFrame:
    """Find groups of transactions that are identical except for their ids.

    ``transactions`` must include ``description``. Rows with no account, a zero amount or a
    defaulted date are excluded to avoid false positives.
    """
    posting_keys = [
        "account_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "description",
    ]
    is_comparable = (
        F.col("account_id").isNotNull()
        & (F.col("amount") != 0)
        & ~F.col("date_defaulted")
    )
    return (
        group_by_hashed_key(transactions.filter(is_comparable), posting_keys)
        .agg(
            F.min("transaction_id").alias("first_transaction_id"),
            F.count("*").alias("postings"),
            F.sum("amount").alias("posted"),
        )
        .filter(F.col("postings") > 1)
        .withColumn("excess_amount", subtract("posted", "amount"))
        .select("first_transaction_id", *posting_keys, "postings", "excess_amount")
    )
