"""Approximate quantiles and heavy hitters for the transaction feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.estimates.lanes import merge_bucket
from ledger_lake.functions.dates import month_start
from ledger_lake.functions.text import trim_to_null
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

PERCENTILES = (50, 90, 99)

# The quantile sketch's relative rank error within a group is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

# A frequent-items sketch with m counters has an error below 3.5 / m of the row count. This many
# counters per possible heavy hitter keeps the error under one eighth of the requested share.
_COUNTERS_PER_ITEM = 32


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute transaction counts and approximate absolute-amount percentiles by month and type.

    The sketch uses doubles, so a second scan recovers the exact decimal amount for each estimate.
    """
    group_key = F.struct(
        month_start("transaction_date").alias("month_start"), "transaction_type"
    )
    amounts = materialize(
        transactions.select(group_key.alias("group"), F.abs("amount").alias("size"))
    )
    amounts = amounts.withColumn("rough", F.col("size").cast("double"))
    probabilities = [pct / 100 for pct in PERCENTILES]
    estimates = amounts.groupBy("group").agg(
        F.percentile_approx("rough", probabilities, _RANK_ACCURACY).alias("estimates")
    )
    decimal_percentiles = [
        F.min(F.when(F.col("rough") == F.col("estimates")[index], F.col("size"))).alias(
            f"p{pct}"
        )
        for index, pct in enumerate(PERCENTILES)
    ]
    return (
        lookup_join(amounts, materialize(estimates), "group")
        .groupBy("group.month_start", "group.transaction_type")
        .agg(F.count("*").alias("transactions"), *decimal_percentiles)
    )


def find_frequent_accounts(staged: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all accounts with at least ``min_share`` of the staged rows, and none below half that.

    Scans the data once and shuffles only sketches.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = F.lit(math.ceil(_COUNTERS_PER_ITEM / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("account_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_accounts = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    return (
        staged.select(trim_to_null("account_id").alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .groupBy(merge_bucket())
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Combining zero sketches fails, so group by a constant to return no rows for empty input.
        .groupBy(F.lit("all").alias("scope"))
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            F.inline(top_accounts).alias("account_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
