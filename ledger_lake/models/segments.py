"""Segment active customers with k-means on transaction count, inflow, outflow and balances."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.money import money_in, money_out
from ledger_lake.plans.star import StarSchema
from ledger_lake.session import run_concurrently
from ledger_lake.sources.scratch import materialize

MEASURES = ("transactions", "money_in", "money_out", "holdings")


def compute_customer_measures(star: StarSchema) -> DataFrame:
    """Return ``ln(1 + x)`` of the heavy-tailed :data:`MEASURES` per customer in the fact table."""
    activity = star.fact_transactions.groupBy("dim_customer_id").agg(
        F.count("*").alias("transactions"),
        money_in("amount").alias("money_in"),
        money_out("amount").alias("money_out"),
    )
    holdings = star.dim_accounts.groupBy("customer_id").agg(
        F.sum(F.abs("balance")).alias("holdings")
    )
    return (
        star.dim_customers.join(holdings, "customer_id")
        .join(activity, "dim_customer_id")
        .select("customer_id", *(F.log1p(name).alias(name) for name in MEASURES))
    )


def segment_customers(
    star: StarSchema, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each active customer a ``segment`` from the k-means run with the lowest cost."""
    measures = materialize(compute_customer_measures(star))
    measure_stats = measures.agg(*map(_summary_stats, MEASURES)).first()
    if not any(stats.varies for stats in measure_stats):
        return measures.select("customer_id", F.lit(0).alias("segment"))

    standardised = [
        (F.col(name) - stats.mean) / stats.deviation if stats.varies else F.lit(0.0)
        for name, stats in zip(MEASURES, measure_stats)
    ]
    features = measures.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        features.sparkSession, (partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        "customer_id", F.col("prediction").alias("segment")
    )


def _summary_stats(name: str) -> Column:
    return F.struct(
        F.avg(name).alias("mean"),
        F.stddev_pop(name).alias("deviation"),
        (F.min(name) < F.max(name)).alias("varies"),
    )
