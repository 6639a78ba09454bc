"""Account history, snapshots and point-in-time lookups.

Staged records are deduplicated to one per account and period before any per-account window, so
window partition size is bounded by the number of periods rather than the number of records.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.dates import month_start, month_starts, utc_day
from ledger_lake.functions.money import subtract
from ledger_lake.history.versions import build_scd2_history
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.plans.cleanse import (
    account_columns,
    is_valid_account,
    get_latest_records,
)
from ledger_lake.sources.catalog import ACCOUNTS


def month_end_snapshots(
    staged: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return each account's latest valid record at each month end, forward-filling gaps."""
    ingestion_date = utc_day("ingestion_timestamp")
    states = _latest_state_per_period(
        staged, month_start(F.greatest(ingestion_date, F.lit(start_month)))
    )

    window = Window.partitionBy("account_id").orderBy("period")
    fill_until = F.least(
        F.add_months(F.lead("period").over(window), -1), F.lit(end_month)
    )
    snapshots = states.withColumns(
        {"until": fill_until, "balance_before": F.lag("balance").over(window)}
    ).withColumn(
        "month_start", F.explode(month_starts(F.col("period"), F.col("until")))
    )

    is_forward_filled = F.col("month_start") > F.col("period")
    prev_balance = F.when(is_forward_filled, F.col("balance")).otherwise(
        F.col("balance_before")
    )
    return snapshots.select(
        "account_id",
        "month_start",
        "customer_id",
        "account_type",
        "balance",
        F.col("ingestion_timestamp").alias("reported_at"),
        subtract("balance", prev_balance).alias("balance_change"),
    )


def ownership_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's owner and type."""
    latest_per_load = _latest_state_per_period(staged, F.col("ingestion_timestamp"))
    return build_scd2_history(
        latest_per_load, "account_id", ("customer_id", "account_type")
    )


def owners_as_of(transactions: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Join each transaction to the account owner and type as of its date, and the current owner."""
    txn_date = F.col("transaction_date")
    is_effective = txn_date >= F.col("period")
    # An account's first interval also matches earlier transactions, so they get the current owner.
    in_interval = (is_effective | F.col("is_first")) & F.coalesce(
        txn_date < F.col("next_period"), F.lit(True)
    )
    txn_keys = transactions.select("transaction_id", "account_id", "transaction_date")
    return lookup_join(
        txn_keys,
        _ownership_intervals(staged_accounts),
        "account_id",
        condition=in_interval,
    ).select(
        *txn_keys.columns,
        F.when(is_effective, F.col("customer_id")).alias("customer_id_then"),
        F.when(is_effective, F.col("account_type")).alias("account_type_then"),
        "customer_id_now",
    )


def _latest_state_per_period(staged: DataFrame, period: Column) -> DataFrame:
    valid_records = staged.filter(is_valid_account()).withColumn("period", period)
    latest_records = get_latest_records(valid_records, ACCOUNTS, per=["period"])
    return latest_records.select(*account_columns(), "ingestion_timestamp", "period")


def _ownership_intervals(staged: DataFrame) -> DataFrame:
    """Return one row per account and date interval with an unchanged owner and type."""
    window = Window.partitionBy("account_id").orderBy("period")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct("customer_id", "account_type")
    return (
        _latest_state_per_period(staged, utc_day("ingestion_timestamp"))
        .withColumn("state_before", F.lag(state).over(window))
        .filter(~F.col("state_before").eqNullSafe(state))
        .select(
            "account_id",
            "customer_id",
            "account_type",
            "period",
            F.col("state_before").isNull().alias("is_first"),
            F.lead("period").over(window).alias("next_period"),
            F.last("customer_id").over(unbounded_window).alias("customer_id_now"),
        )
    )
