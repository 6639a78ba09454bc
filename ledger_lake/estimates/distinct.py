"""Approximate distinct counts using HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.estimates.lanes import merge_bucket

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14

ACTIVITY_DAYS = (1, 7, 30)


def estimate_column_cardinality(table_name: str, df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    column_names = df.columns
    bucket_summaries = df.groupBy(merge_bucket()).agg(
        F.array(*(_cardinality_summary(name) for name in column_names)).alias("columns")
    )
    column_stats = []
    for index, name in enumerate(column_names):
        summary = F.col("columns")[index]
        non_null_count = F.zeroifnull(F.sum(summary.filled))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(summary.sketch))
        column_stats.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                non_null_count.alias("non_null_rows"),
                F.least(estimate, non_null_count).alias("distinct_estimate"),
            )
        )
    return bucket_summaries.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def daily_customer_sketches(fact: DataFrame) -> DataFrame:
    """Compute each day's transaction count and customer sketch, excluding null customers."""
    return (
        fact.filter(F.col("dim_customer_id").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("dim_customer_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_active_customers(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct customers in an inclusive date range by merging the daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("transaction_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def rolling_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVITY_DAYS
) -> DataFrame:
    """Estimate distinct customers over each trailing window, for every day that has a sketch."""
    days_ago = F.col("days_ago")

    def estimate_active_count(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(days_ago < days, F.col("sketch")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return (
        sketches.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("transaction_date", days_ago).alias("transaction_date"))
        .agg(
            F.sum(F.when(days_ago == 0, F.col("transactions"))).alias("transactions"),
            *map(estimate_active_count, window_days),
        )
        .filter(F.col("transactions").isNotNull())
    )


def _cardinality_summary(column_name: str) -> Column:
    # Hash values first, because HLL sketches support few data types and ignore empty strings.
    value = F.col(f"`{column_name}`")
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )
    return F.struct(F.count(value).alias("filled"), sketch.alias("sketch"))
