"""Explain how monthly totals have changed since an earlier report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import month_start
from ledger_lake.functions.money import subtract, total
from ledger_lake.operators.dedup import group_by_hashed_key
from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import TRANSACTIONS


def restate_months(
    staged_df: DataFrame, reported_at: datetime, run_time: datetime
) -> DataFrame:
    """Reconcile each month's total as known before ``reported_at`` with its current total.

    ``total_now = total_then + added + moved_in - moved_out + corrected``. A single shuffle finds
    both the reported version and the current version of each transaction.
    """
    staged_df = cleanse.without_description(staged_df)
    delivery = F.struct(*cleanse.delivery_order(staged_df, TRANSACTIONS))
    was_reported = F.col("ingestion_timestamp") < reported_at
    versions_df = group_by_hashed_key(
        cleanse.filter_with_record_id(staged_df, TRANSACTIONS), ["record_id"]
    ).agg(
        F.max(F.when(was_reported, delivery)).alias("then"),
        F.max(delivery).alias("now"),
    )

    def build_entry(side: str) -> Column:
        version = F.col(side)
        month = month_start(
            cleanse.parse_date_or_default(version.transaction_date, run_time)
        )
        values = F.struct(
            F.lit(side).alias("side"),
            month.alias("month_start"),
            version.amount.alias("amount"),
        )
        return F.when(version.isNotNull(), values).alias(side)

    entries_df = (
        versions_df.select(build_entry("then"), build_entry("now"))
        .withColumn("stayed", F.col("then.month_start") == F.col("now.month_start"))
        .select("stayed", F.inline(F.array_compact(F.array("then", "now"))))
    )

    def sum_amount_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("amount")))

    # ``stayed`` is null for transactions that were not in the earlier report.
    is_reported = F.col("side") == "then"
    is_current = F.col("side") == "now"
    same_month = F.col("stayed")
    return (
        entries_df.groupBy("month_start", "side", "stayed")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("month_start")
        .agg(
            sum_amount_if(is_reported).alias("total_then"),
            sum_amount_if(same_month.isNull()).alias("added"),
            sum_amount_if(is_current & ~same_month).alias("moved_in"),
            sum_amount_if(is_reported & ~same_month).alias("moved_out"),
            subtract(
                sum_amount_if(is_current & same_month),
                sum_amount_if(is_reported & same_month),
            ).alias("corrected"),
            sum_amount_if(is_current).alias("total_now"),
        )
    )
