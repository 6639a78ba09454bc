"""Balance history and distribution reports.

An account's reported balance is assumed to include all its transactions, so historical balances
are derived by subtracting later transactions from it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.dates import month_start, month_starts
from ledger_lake.functions.money import add, money_in, negate, safe_divide, subtract
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import lookup_join, bloom_split_by_keys
from ledger_lake.operators.running import percentile_position, add_running_totals

PERCENTILES = (10, 50, 90, 99)

# Account types whose balance should not go negative. Loan balances are normally negative.
DEPOSIT_TYPES = ("checking", "savings")


def build_statement_lines(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Number each known account's transactions in date order and add the running balance."""
    lines = lookup_join(
        transactions.select(
            "account_id", "transaction_date", "transaction_id", "amount"
        ),
        accounts.select("account_id", "balance"),
        "account_id",
        "inner",
    )
    order_by = ["transaction_date", "transaction_id"]
    lines = add_running_totals(
        lines.withColumn("lines", F.lit(1)),
        ["account_id"],
        order_by,
        ["lines", "amount"],
    )
    return lines.select(
        "account_id",
        F.col("running_lines").alias("line_no"),
        "transaction_id",
        "transaction_date",
        "amount",
        add(subtract("balance", "total_amount"), "running_amount").alias(
            "balance_after"
        ),
    )


def compute_monthly_balances(
    transactions: DataFrame, accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute closing, lowest and average end-of-day balance per account and month since opening."""
    intervals = _compute_balance_intervals(transactions, accounts, start_date, end_date)
    balance, days = F.col("balance"), F.col("days")
    balance_days = balance.cast("decimal(34,18)") * days.cast("decimal(2,0)")
    return intervals.groupBy("account_id", month_start("day").alias("month_start")).agg(
        F.sum(days).cast("int").alias("days_open"),
        F.max_by(balance, "day").alias("closing_balance"),
        F.min(balance).alias("lowest_balance"),
        safe_divide(F.sum(balance_days), F.sum(days)).alias("average_balance"),
        F.sum(F.when(balance < 0, days).otherwise(0))
        .cast("int")
        .alias("days_negative"),
    )


def find_overdrafts(
    transactions: DataFrame, accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per run of consecutive days that a checking or savings account ended negative.

    Runs are clipped to the reporting period. ``is_open`` marks those that reach ``end_date``.
    """
    deposit_accounts = accounts.filter(F.col("account_type").isin(*DEPOSIT_TYPES))
    candidates, _ = bloom_split_by_keys(
        transactions, deposit_accounts.select("account_id")
    )
    intervals = _compute_balance_intervals(
        candidates, deposit_accounts, start_date, end_date
    )
    # Gaps and islands: in descending date order, the date plus the running count of overdrawn days
    # is constant within a run. The intervals are already in this order, which avoids another sort.
    desc_window = Window.partitionBy("account_id").orderBy(F.desc("day"))
    interval_end = F.date_add("day", F.col("days") - 1)
    return (
        intervals.filter(F.col("balance") < 0)
        .withColumn("run", F.unix_date("day") + F.sum("days").over(desc_window))
        .groupBy("account_id", "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max(interval_end).alias("last_date"),
            F.sum("days").cast("int").alias("days"),
            F.min("balance").alias("lowest_balance"),
            (F.max(interval_end) == end_date).alias("is_open"),
        )
        .drop("run")
    )


def balances_by_type(accounts: DataFrame) -> DataFrame:
    """Compute exact balance percentiles and the top 1% share of deposits per account type."""
    balance = F.col("balance")
    with_counters = accounts.select(
        "account_type",
        "balance",
        "account_id",
        F.lit(1).alias("accounts"),
        (balance > 0).cast("int").alias("deposits"),
    )
    ranked = add_running_totals(
        with_counters,
        ["account_type"],
        ["balance", "account_id"],
        ["accounts", "deposits"],
    )
    position = F.col("running_accounts")
    group_size = F.col("total_accounts")
    percentiles = [
        F.max(
            F.when(position == percentile_position(group_size, percent), balance)
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    in_top_percent = position > group_size - percentile_position(
        F.col("total_deposits"), 1
    )
    return ranked.groupBy("account_type").agg(
        F.count("*").alias("accounts"),
        F.sum(balance).alias("total_balance"),
        F.count_if(balance < 0).alias("negative_accounts"),
        *percentiles,
        safe_divide(F.sum(F.when(in_top_percent, balance)), money_in(balance)).alias(
            "top_percent_share"
        ),
    )


def _compute_balance_intervals(
    transactions: DataFrame, accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each account's intervals of constant end-of-day ``balance``, split by month.

    An interval starts on ``day`` and has length ``days``. A balance changes only on days with
    transactions, so this needs far fewer rows than a daily snapshot of every account.
    """
    day = F.col("day")
    end_exclusive = F.lit(end_date + timedelta(days=1))
    effective_start = F.greatest("opening_date", F.lit(start_date))
    # Start from the reported balance and reverse each transaction in descending date order.
    reported_balances = accounts.select(
        "account_id",
        F.date_add(end_exclusive, 1).alias("day"),
        F.col("balance").alias("step"),
        effective_start.alias("counted_from"),
    )
    reversals = transactions.filter(F.col("transaction_date") > start_date).select(
        "account_id",
        F.least("transaction_date", end_exclusive).alias("day"),
        negate("amount").alias("step"),
    )
    month_boundaries = accounts.withColumn(
        "month", F.explode(month_starts(effective_start, F.lit(end_date)))
    ).select("account_id", F.greatest("month", effective_start).alias("day"))
    change_points = (
        union_all([reported_balances, reversals, month_boundaries])
        .groupBy("account_id", day)
        .agg(F.sum("step").alias("step"), F.max("counted_from").alias("counted_from"))
    )

    # Window partitions have at most one row per day, regardless of the account's transaction volume.
    desc_window = Window.partitionBy("account_id").orderBy(day.desc())
    later_days = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return change_points.select(
        "account_id",
        day,
        F.datediff(F.least(F.lag(day).over(desc_window), end_exclusive), day).alias(
            "days"
        ),
        F.sum("step").over(later_days).alias("balance"),
        F.max("counted_from").over(later_days).alias("counted_from"),
    ).filter(day.between(F.col("counted_from"), end_date))
