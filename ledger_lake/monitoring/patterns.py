"""Detect transaction patterns at the account or customer level.

The functions take cleansed transactions with their ``date_defaulted`` flag. A defaulted date does
not reflect when the transaction occurred, so all time-based checks exclude those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.money import (
    abs_amount,
    money_in,
    money_out,
    subtract,
    multiply,
)
from ledger_lake.operators.dedup import split_duplicate_candidates
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import fits_broadcast
from ledger_lake.operators.medians import ROWS_PER_TASK, AddMedian, split_by_group_size

VELOCITY_DAYS = (1, 7, 30)
MONTHLY_GAP_DAYS = (26, 35)


def compute_rolling_activity(
    transactions: DataFrame, window_sizes: Sequence[int] = VELOCITY_DAYS
) -> DataFrame:
    """Compute rolling counts and outflows per account and active day, for each window size."""
    daily = (
        transactions.filter(F.col("account_id").isNotNull() & ~F.col("date_defaulted"))
        .groupBy("account_id", "transaction_date")
        .agg(F.count("*").alias("count"), money_out("amount").alias("out"))
    )
    # Pre-aggregation limits skew: even the busiest account has only one row per day.
    account_window = Window.partitionBy("account_id").orderBy("day_no")
    rolling_cols = [
        F.sum(measure)
        .over(account_window.rangeBetween(1 - days, 0))
        .alias(f"{measure}_{days}d")
        for measure in ("count", "out")
        for days in window_sizes
    ]
    with_day_no = daily.withColumn("day_no", F.unix_date("transaction_date"))
    return with_day_no.select("account_id", "transaction_date", *rolling_cols)


def detect_amount_outliers(
    transactions: DataFrame,
    mad_threshold: int = 10,
    min_group_size: int = 10,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find transactions over ``mad_threshold`` MADs from the median for their account and type.

    The median and median absolute deviation (MAD) are used because outliers would distort a mean.
    """
    group_cols = ["account_id", "transaction_type"]
    eligible = transactions.filter(F.col("amount") != 0).select(
        "transaction_id", *group_cols, "amount"
    )

    def find_outliers(df: DataFrame, add_median: AddMedian) -> DataFrame:
        df = add_median(df, group_cols, "amount", "median_amount")
        df = df.filter(F.col("group_size") >= min_group_size)
        df = df.withColumn("deviation", abs_amount(subtract("amount", "median_amount")))
        df = add_median(df, group_cols, "deviation", "median_deviation")
        mad = F.col("median_deviation")
        return df.filter(
            (mad > 0) & (F.col("deviation") > multiply(mad, mad_threshold))
        )

    splits = split_by_group_size(
        eligible.dropna(subset=group_cols), group_cols, rows_per_task
    )
    outliers = union_all(find_outliers(df, add_median) for df, add_median in splits)
    return outliers.select(*eligible.columns, "median_amount", "median_deviation")


def detect_structuring(
    transactions: DataFrame,
    accounts: DataFrame,
    min_amount: int = 8_000,
    reporting_limit: int = 10_000,
    window_days: int = 7,
    min_deposits: int = 3,
) -> DataFrame:
    """Find customers with repeated deposits just under the reporting limit.

    Return one row per customer and day on which such a deposit completes or extends a series of at
    least ``min_deposits`` within ``window_days`` days.
    """
    amount = F.col("amount")
    txn_date = F.col("transaction_date")
    is_deposit = F.col("transaction_type") == "deposit"
    is_near_limit = is_deposit & (amount >= min_amount) & (amount < reporting_limit)
    return (
        transactions.filter(is_near_limit & ~F.col("date_defaulted"))
        .groupBy("account_id", txn_date)
        .agg(F.count("*").alias("deposits"), F.sum(amount).alias("amount"))
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("customer_id", F.date_add(txn_date, "days_ago").alias("window_end"))
        .agg(
            F.min(txn_date).alias("first_date"),
            F.max(txn_date).alias("last_date"),
            F.sum("deposits").alias("deposits"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum(amount).alias("total_amount"),
        )
        .filter(
            (F.col("last_date") == F.col("window_end"))
            & (F.col("deposits") >= min_deposits)
        )
        .drop("last_date")
    )


def detect_pass_through_activity(
    transactions: DataFrame,
    min_inflow: int = 1_000,
    window_days: int = 3,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Find windows where an account's outflow roughly equals its inflow, a money mule indicator.

    A window starts on a day with an inflow and lasts ``window_days`` days. It is reported if total
    inflow is at least ``min_inflow`` and outflow is within ``tolerance_percent`` of that inflow.
    """
    daily = (
        transactions.filter(F.col("account_id").isNotNull() & ~F.col("date_defaulted"))
        .groupBy("account_id", F.col("transaction_date").alias("first_date"))
        .agg(money_in("amount").alias("came"), money_out("amount").alias("went"))
        .withColumn("day_no", F.unix_date("first_date"))
    )
    window = (
        Window.partitionBy("account_id")
        .orderBy("day_no")
        .rangeBetween(0, window_days - 1)
    )
    window_totals = daily.withColumns(
        {
            "money_in": F.sum("came").over(window),
            "money_out": F.sum("went").over(window),
        }
    )
    inflow = F.col("money_in")
    abs_net_flow = abs_amount(subtract("money_in", "money_out"))
    within_tolerance = multiply(abs_net_flow, 100) <= multiply(
        inflow, tolerance_percent
    )
    return window_totals.filter(
        (F.col("came") > 0) & (inflow >= min_inflow) & within_tolerance
    ).select("account_id", "first_date", "money_in", "money_out")


def detect_recurring_payments(
    transactions: DataFrame, min_payment_days: int = 3, min_monthly_ratio: float = 0.75
) -> DataFrame:
    """Find debits with the same account, description and amount that mostly recur monthly."""
    group_cols = ["account_id", "description", "amount"]
    is_dated_debit = (F.col("amount") < 0) & ~F.col("date_defaulted")
    debits = transactions.filter(is_dated_debit).dropna(subset=group_cols)
    if not fits_broadcast(debits):
        # Pre-filter: collecting dates sorts whole rows, and most debits recur too few times to qualify.
        debits, _ = split_duplicate_candidates(debits, group_cols, min_payment_days)
    # The collected set is bounded by the number of calendar days, regardless of payment volume.
    schedules = (
        debits.groupBy(*group_cols)
        .agg(F.sort_array(F.collect_set("transaction_date")).alias("days"))
        .filter(F.size("days") >= min_payment_days)
    )
    next_dates = F.slice("days", 2, F.size("days"))
    gaps = F.zip_with(next_dates, "days", lambda end, start: F.datediff(end, start))
    monthly_gaps = F.filter(gaps, lambda gap: gap.between(*MONTHLY_GAP_DAYS))
    return schedules.select(
        *group_cols,
        F.size("days").cast("bigint").alias("payment_days"),
        F.size(monthly_gaps).cast("bigint").alias("monthly_gaps"),
        F.array_min("days").alias("first_date"),
        F.array_max("days").alias("last_date"),
    ).filter(F.col("monthly_gaps") >= min_monthly_ratio * (F.col("payment_days") - 1))
