"""Star schema summaries. Each aggregates the fact table on its keys before joining dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import month_start
from ledger_lake.functions.money import (
    money_in,
    money_out,
    negate,
    coalesce_zero,
    safe_divide,
    total,
)
from ledger_lake.operators.dedup import top_n_per_group
from ledger_lake.operators.frames import labels, union_all
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.plans.star import StarSchema
from ledger_lake.sources.scratch import materialize

ROLLUP_LEVELS = ("year", "month", "state", "account_type")


def totals_by_day_and_type(star: StarSchema) -> DataFrame:
    """Aggregate transactions, distinct accounts and money flows by day and type, including nulls."""
    totals = star.fact_transactions.groupBy(
        "transaction_date", "dim_transaction_type_id"
    ).agg(*_flow_aggregates(), F.count_distinct("dim_account_id").alias("accounts"))
    return _with_type_names(totals, star).select(
        "transaction_date",
        "transaction_type",
        "transactions",
        "accounts",
        "money_in",
        "money_out",
    )


def activity_rollup(star: StarSchema) -> DataFrame:
    """Roll up activity by year, month, customer state and account type, including a grand total.

    ``depth`` is the number of levels that a row is grouped by. It distinguishes a subtotal from a
    group whose state or account type is null in the data.
    """
    day = F.col("transaction_date")
    monthly = star.fact_transactions.groupBy(
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        "dim_account_id",
        "dim_customer_id",
    ).agg(*_flow_aggregates())
    # Each account now has one row per month, but the customer join key may still be skewed.
    states = star.dim_customers.select("dim_customer_id", "state")
    account_types = star.dim_accounts.select("dim_account_id", "account_type")
    with_state = lookup_join(
        materialize(monthly), states, "dim_customer_id", spread_by=["dim_account_id"]
    )
    enriched = with_state.join(account_types, "dim_account_id", "left")

    # A placeholder row with null measures adds nothing, but yields a grand total row even if the
    # fact table is empty.
    padded = union_all([enriched, labels(enriched.sparkSession, "state", [""])])
    return (
        padded.rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count_distinct("dim_customer_id").alias("customers"),
            *_flow_rollup_aggregates(),
        )
        .filter((F.col("transactions") > 0) | (F.col("depth") == 0))
        .select(
            "depth",
            *ROLLUP_LEVELS,
            "transactions",
            "customers",
            "money_in",
            "money_out",
        )
    )


def build_customer_overview(star: StarSchema, today: date) -> DataFrame:
    """Return age, holdings, activity and most frequent type for every customer, active or not."""
    holdings = star.dim_accounts.groupBy("customer_id").agg(
        F.count("*").alias("accounts"), F.sum("balance").alias("current_balance")
    )
    totals_by_type = (
        star.fact_transactions.filter(F.col("dim_customer_id").isNotNull())
        .groupBy("dim_customer_id", "dim_transaction_type_id")
        .agg(*_flow_aggregates(), F.max("transaction_date").alias("last_date"))
    )
    frequency_sort_key = F.when(
        F.col("transaction_type").isNotNull(),
        F.struct(-F.col("transactions"), "transaction_type"),
    )
    activity = (
        _with_type_names(totals_by_type, star)
        .groupBy("dim_customer_id")
        .agg(
            *_flow_rollup_aggregates(),
            F.max("last_date").alias("last_transaction_date"),
            F.min(frequency_sort_key)["transaction_type"].alias("top_type"),
        )
    )
    return (
        star.dim_customers.join(holdings, "customer_id", "left")
        .join(activity, "dim_customer_id", "left")
        .select(
            "customer_id",
            "state",
            _age(F.col("date_of_birth"), today).alias("age"),
            F.zeroifnull("accounts").alias("accounts"),
            coalesce_zero("current_balance").alias("current_balance"),
            F.zeroifnull("transactions").alias("transactions"),
            coalesce_zero("money_in").alias("money_in"),
            coalesce_zero("money_out").alias("money_out"),
            "last_transaction_date",
            "top_type",
        )
    )


def top_spenders(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by spend per state and month, with their share of its total."""
    customers_with_state = star.dim_customers.filter(F.col("state") != "")
    spending = (
        star.fact_transactions.filter(F.col("amount") < 0)
        .groupBy(
            "dim_customer_id", month_start("transaction_date").alias("month_start")
        )
        .agg(negate(F.sum("amount")).alias("spent"))
        .join(
            customers_with_state.select("dim_customer_id", "customer_id", "state"),
            "dim_customer_id",
        )
    )
    group_keys = ["state", "month_start"]
    top_customers = top_n_per_group(
        spending, group_keys, [F.desc("spent"), "customer_id"], top_n, "place"
    )
    totals = spending.groupBy(*group_keys).agg(F.sum("spent").alias("spent_by_all"))
    return top_customers.join(totals, group_keys).select(
        *group_keys,
        "place",
        "customer_id",
        "spent",
        safe_divide("spent", "spent_by_all").alias("share"),
    )


def _with_type_names(df: DataFrame, star: StarSchema) -> DataFrame:
    # Materialize the dimension: as a view over all transactions, its estimated size would be too
    # large for a broadcast join.
    return lookup_join(
        df, materialize(star.dim_transaction_type), "dim_transaction_type_id"
    )


def _flow_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        money_in("amount").alias("money_in"),
        money_out("amount").alias("money_out"),
    ]


def _flow_rollup_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("transactions")).alias("transactions"),
        total("money_in").alias("money_in"),
        total("money_out").alias("money_out"),
    ]


def _age(birth_date: Column, today: date) -> Column:
    is_before_birthday = (
        F.month(birth_date) * 100 + F.day(birth_date) > today.month * 100 + today.day
    )
    return F.when(
        birth_date <= today,
        today.year - F.year(birth_date) - is_before_birthday.cast("int"),
    )
