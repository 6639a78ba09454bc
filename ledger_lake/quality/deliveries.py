"""Feed timeliness and drift audits based on the staging lineage columns."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.dates import parse_day, utc_day
from ledger_lake.functions.money import abs_amount, safe_divide, total
from ledger_lake.operators.dedup import group_by_hashed_key
from ledger_lake.operators.frames import scalar_aggregate
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.operators.running import add_running_totals
from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import TRANSACTIONS
from ledger_lake.sources.scratch import materialize

_FILE_NAME_PATTERN = r"_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{4})\.csv\z"

# Additive smoothing for every count, so a type that is absent in a week has a nonzero share.
_SMOOTHING = 0.5


def audit_files(lineage: DataFrame) -> DataFrame:
    """Report each file's load count, first load time, delay, out-of-order flag and sequence gap.

    ``lineage`` has the ``table_name``, ``source_file`` and ``ingestion_timestamp`` of staged rows.
    A file is due the day after the date in its name. Names that do not match the expected pattern
    have no due date or sequence number.
    """
    year, month, day, sequence_no = (
        F.regexp_extract("source_file", _FILE_NAME_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    files = materialize(
        lineage.groupBy("table_name", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingestion_timestamp").alias("loads"),
            F.min("ingestion_timestamp").alias("first_loaded"),
        )
        .withColumn("day", parse_day(F.concat_ws("-", year, month, day)))
        .withColumn(
            "number", F.when(F.col("day").isNotNull(), sequence_no.try_cast("int"))
        )
    )

    # Window partitions stay small: one row per ingestion run, or per four-digit sequence number
    # within a day.
    run_keys = ["table_name", "first_loaded"]
    run_window = Window.partitionBy("table_name").orderBy("first_loaded")
    earlier_runs = run_window.rowsBetween(Window.unboundedPreceding, -1)
    runs = files.groupBy(*run_keys).agg(F.max("source_file").alias("last_name"))
    runs = runs.select(
        *run_keys, F.max("last_name").over(earlier_runs).alias("last_name_before")
    )

    sequence_keys = ["table_name", "day", "number"]
    prev_number = F.lag("number", default=0).over(
        Window.partitionBy(*sequence_keys[:2]).orderBy("number")
    )
    sequences = files.select(*sequence_keys).dropna().distinct()
    sequences = sequences.withColumn(
        "missing_before", F.greatest(F.col("number") - prev_number - 1, F.lit(0))
    )

    is_out_of_order = F.coalesce(
        F.col("last_name_before") > F.col("source_file"), F.lit(False)
    )
    delay = F.datediff(utc_day("first_loaded"), "day") - 1
    return lookup_join(
        lookup_join(files, runs, run_keys), sequences, sequence_keys
    ).select(
        "table_name",
        "source_file",
        "row_count",
        "loads",
        "first_loaded",
        is_out_of_order.alias("out_of_order"),
        F.when(delay < 0, 0).otherwise(delay).alias("days_late"),
        "missing_before",
    )


def compute_arrival_lags(staged: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts by days from transaction date to first ingestion.

    ``share_arrived`` is the cumulative share of transactions received within that many days.
    Transactions with a defaulted date are excluded.
    """
    staged = cleanse.without_description(staged)
    lags = (
        group_by_hashed_key(
            cleanse.filter_with_record_id(staged, TRANSACTIONS), ["record_id"]
        )
        .agg(
            F.max(F.struct(*cleanse.delivery_order(staged, TRANSACTIONS))).alias(
                "newest"
            ),
            utc_day(F.min("ingestion_timestamp")).alias("arrived"),
        )
        .groupBy(
            F.datediff("arrived", parse_day("newest.transaction_date")).alias(
                "lag_days"
            )
        )
        .agg(
            F.count("*").alias("transactions"),
            total(abs_amount("newest.amount")).alias("gross_amount"),
        )
        .filter(F.col("lag_days").isNotNull())
    )
    return add_running_totals(lags, [], ["lag_days"], ["transactions"]).select(
        *lags.columns,
        safe_divide("running_transactions", "total_transactions").alias("share_arrived")
    )


def compute_type_drift(staged: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of transaction types per ingestion week.

    PSI sums ``(p - q) ln(p / q)`` over every type, where ``p`` is the type's share of the week and
    ``q`` its baseline share of all rows. Types absent in a week all have the same ``p``, so their
    terms can be derived from sums over the types present. This avoids a cross join of weeks and
    types.
    """
    week = F.trunc(utc_day("ingestion_timestamp"), "week").alias("week_start")
    weekly_counts = materialize(
        staged.groupBy(week, F.lower("transaction_type").alias("type")).count()
    )

    type_weights = weekly_counts.groupBy("type").agg(
        (F.sum("count") + _SMOOTHING).alias("weight")
    )
    q = F.col("q")
    baseline = type_weights.select(
        F.col("type").alias("usual_type"),
        (F.col("weight") / scalar_aggregate(type_weights, F.sum("weight"))).alias("q"),
    )
    baseline_sums = F.struct(
        F.count("*").alias("types"),
        F.sum(q).alias("q"),
        F.sum(F.ln(q)).alias("ln_q"),
        F.sum(q * F.ln(q)).alias("q_ln_q"),
    )

    # Let w = count + smoothing and p = w / sum(w). As sum(p - q) = 0, ln(w / q) can replace ln(p / q).
    weight = F.col("count") + _SMOOTHING
    weekly_stats = (
        weekly_counts.join(baseline, F.col("type").eqNullSafe(F.col("usual_type")))
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(weight * F.ln(weight / q)).alias("weighted_by_w"),
            F.sum(q * F.ln(weight / q)).alias("weighted_by_q"),
            baseline_sums.alias("present"),
        )
        .withColumn("every", scalar_aggregate(baseline, baseline_sums))
    )
    absent_sums = {
        name: F.col("every")[name] - F.col("present")[name]
        for name in ("types", "q", "ln_q", "q_ln_q")
    }
    ln_w = math.log(_SMOOTHING)
    w_term = F.col("weighted_by_w") + _SMOOTHING * (
        absent_sums["types"] * ln_w - absent_sums["ln_q"]
    )
    q_term = F.col("weighted_by_q") + absent_sums["q"] * ln_w - absent_sums["q_ln_q"]
    psi = w_term / (F.col("row_count") + _SMOOTHING * F.col("every.types")) - q_term
    return weekly_stats.select(
        "week_start", "row_count", F.greatest(psi, F.lit(0.0)).alias("stability_index")
    )
