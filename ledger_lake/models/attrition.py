"""Predict which of a quarter's active customers will have no transactions in the next quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.models.classifier import predict_probabilities, fit_classifier
from ledger_lake.plans.star import StarSchema
from ledger_lake.sources.scratch import materialize

FEATURES = (
    "silence",
    "missed_days",
    "active_days",
    "active_months",
    "recent_days",
    "earlier_days",
)

_QUARTER_MONTHS = 3


def score_attrition(star: StarSchema, as_of: date) -> DataFrame:
    """Return an attrition ``score`` (0 to 1) per customer active in the quarter before ``as_of``.

    The model is trained on the snapshot from one quarter earlier, whose labels are now known.
    Transactions dated on or after ``as_of`` are excluded.
    """
    snapshots = materialize(_build_activity_snapshots(star.fact_transactions, as_of))
    model = fit_classifier(snapshots.filter(F.col("quarters_ago") == 1), FEATURES)
    scored = predict_probabilities(model, snapshots.filter(F.col("quarters_ago") == 0))
    return scored.join(star.dim_customers, "dim_customer_id").select(
        "customer_id", "last_transaction_date", F.col("probabilities")[1].alias("score")
    )


def _build_activity_snapshots(fact: DataFrame, as_of: date) -> DataFrame:
    """Build customer features and attrition labels for ``as_of`` and one quarter earlier."""
    txn_date = F.col("transaction_date")
    snapshot_date = F.col("seen_on")
    active_days = (
        fact.filter(F.col("dim_customer_id").isNotNull() & (txn_date < as_of))
        .select("dim_customer_id", txn_date)
        .distinct()
        .withColumn("quarters_ago", F.explode(F.lit([0, 1])))
        .withColumn(
            "seen_on",
            F.add_months(F.lit(as_of), -_QUARTER_MONTHS * F.col("quarters_ago")),
        )
    )

    def in_lookback(months: int) -> Column:
        return (txn_date >= F.add_months(snapshot_date, -months)) & (
            txn_date < snapshot_date
        )

    in_quarter = in_lookback(_QUARTER_MONTHS)
    in_half_year = in_lookback(2 * _QUARTER_MONTHS)
    last_txn_date = F.max(F.when(in_quarter, txn_date))
    inactive_days = F.datediff(snapshot_date, last_txn_date)
    observed_days = F.datediff(
        last_txn_date, F.add_months(snapshot_date, -2 * _QUARTER_MONTHS)
    )
    active_month_flags = (
        F.bool_or(in_lookback(month + 1) & ~in_lookback(month)).cast("int")
        for month in range(2 * _QUARTER_MONTHS)
    )
    return (
        active_days.groupBy("dim_customer_id", "quarters_ago", snapshot_date)
        .agg(
            last_txn_date.alias("last_transaction_date"),
            F.sqrt(inactive_days).alias("silence"),
            F.sqrt(inactive_days * F.count_if(in_half_year) / observed_days).alias(
                "missed_days"
            ),
            F.log1p(F.count_if(in_quarter)).alias("active_days"),
            sum(active_month_flags).alias("active_months"),
            F.log1p(F.count_if(in_lookback(1))).alias("recent_days"),
            F.log1p(F.count_if(in_half_year & ~in_quarter)).alias("earlier_days"),
            F.bool_and(txn_date < snapshot_date).cast("int").alias("label"),
        )
        .filter(F.col("last_transaction_date").isNotNull())
    )
