"""Forecast daily transaction counts per type as a smoothed level times weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.sources.scratch import materialize

# Half-life of the exponential decay that weights each day when estimating the level.
HALF_LIFE_DAYS = 56


def forecast_volumes(
    transactions: DataFrame, train_start: date, train_end: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts per type following the training period.

    Training days with no transactions count as zero. They need no zero-filled rows, because the
    denominator of each weekday's mean is computed from the calendar.
    """
    txn_date = F.col("transaction_date")
    horizon_end = train_end + timedelta(days=horizon_days)
    daily_counts = materialize(
        transactions.filter(txn_date.between(train_start, horizon_end))
        .dropna(subset="transaction_type")
        .groupBy("transaction_type", txn_date)
        .count()
    )

    days_by_weekday = [0] * 7
    weight_by_weekday = [0.0] * 7
    for age_days in range((train_end - train_start).days + 1):
        weekday = (train_end - timedelta(days=age_days)).weekday()
        days_by_weekday[weekday] += 1
        weight_by_weekday[weekday] += 0.5 ** (age_days / HALF_LIFE_DAYS)

    weight = F.pow(0.5, F.datediff(F.lit(train_end), txn_date) / HALF_LIFE_DAYS)
    seasonality = (
        daily_counts.filter(txn_date <= train_end)
        .groupBy("transaction_type", F.weekday(txn_date).alias("weekday"))
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.col("count") * weight).alias("recent"),
        )
        .withColumn("mean", F.col("count") / F.get(F.lit(days_by_weekday), "weekday"))
    )
    type_window = Window.partitionBy("transaction_type")
    expected = F.col("mean") * F.get(F.lit(weight_by_weekday), "weekday")
    level = F.sum("recent").over(type_window) / F.sum(expected).over(type_window)
    weekday_forecasts = (
        seasonality.withColumn("forecast", F.col("mean") * level)
        .groupBy("transaction_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "forecast"))).alias(
                "week"
            )
        )
    )

    horizon = F.sequence(F.lit(train_end + timedelta(days=1)), F.lit(horizon_end))
    return (
        weekday_forecasts.withColumn("transaction_date", F.explode(horizon))
        .join(daily_counts, ["transaction_type", "transaction_date"], "left")
        .select(
            "transaction_type",
            txn_date.alias("forecast_date"),
            F.zeroifnull("count").alias("actual"),
            F.zeroifnull(F.try_element_at("week", F.weekday(txn_date))).alias(
                "forecast"
            ),
        )
    )
