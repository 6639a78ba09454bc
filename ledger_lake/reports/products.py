"""Reports on product holdings and account usage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import month_start, month_starts
from ledger_lake.operators.frames import scalar_aggregate
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

# Transaction types that the bank posts automatically. They do not count as customer activity.
BANK_INITIATED_TYPES = ("fee", "interest")


def find_dormant_accounts(
    transactions: DataFrame, accounts: DataFrame, as_of: date, min_idle_days: int = 90
) -> DataFrame:
    """Find accounts inactive for at least ``min_idle_days``, flagging owners active on another."""
    is_customer_initiated = ~F.col("transaction_type").isin(
        *BANK_INITIATED_TYPES
    ) | F.isnull("transaction_type")
    last_activity = (
        transactions.filter(
            is_customer_initiated & (F.col("transaction_date") <= as_of)
        )
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_activity"))
    )
    idle_since = F.coalesce("last_activity", "opening_date")
    account_activity = materialize(
        accounts.join(last_activity, "account_id", "left").select(
            "account_id",
            "customer_id",
            "account_type",
            "balance",
            "last_activity",
            F.datediff(F.lit(as_of), idle_since).alias("idle_days"),
        )
    )
    is_dormant = F.col("idle_days") >= min_idle_days
    active_accounts = account_activity.filter(
        ~is_dormant & F.col("last_activity").isNotNull()
    )
    active_owners = active_accounts.select(
        "customer_id", F.lit(True).alias("active")
    ).distinct()
    return lookup_join(
        account_activity.filter(is_dormant), active_owners, "customer_id"
    ).select(
        *account_activity.columns, F.col("active").isNotNull().alias("owner_active")
    )


def compute_cohort_activity(
    transactions: DataFrame, accounts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the monthly share of accounts with a transaction, for each opening-month cohort."""
    account_cohorts = accounts.select(
        "account_id", month_start("opening_date").alias("cohort_month")
    )
    active_counts = (
        transactions.select(
            "account_id", month_start("transaction_date").alias("month_start")
        )
        .distinct()
        .join(account_cohorts, "account_id")
        .groupBy("cohort_month", "month_start")
        .count()
    )
    months = month_starts(
        F.greatest("cohort_month", F.lit(first_month)), F.lit(last_month)
    )
    return (
        account_cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month_start", F.explode(months))
        .join(active_counts, ["cohort_month", "month_start"], "left")
        .select(
            "cohort_month",
            "month_start",
            F.months_between("month_start", "cohort_month")
            .cast("int")
            .alias("months_since"),
            "cohort_size",
            F.zeroifnull("count").alias("active_accounts"),
            (F.zeroifnull("count") / F.col("cohort_size")).alias("active_share"),
        )
    )


def compute_product_associations(accounts: DataFrame) -> DataFrame:
    """Compute association rule confidence and lift for each ordered pair of account types.

    Customers are first counted per portfolio, the set of types that they hold. With a handful of
    allowed types there are only a few dozen portfolios, and pairs are generated from these.
    """
    portfolios = (
        accounts.groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("account_type")).alias("types"))
        .groupBy("types")
        .count()
    )
    portfolio_types = portfolios.withColumn("account_type", F.explode("types"))
    holder_counts = portfolio_types.groupBy("account_type").agg(
        F.sum("count").alias("holders")
    )
    support = holder_counts.select(
        F.col("account_type").alias("other_type"),
        (F.col("holders") / scalar_aggregate(portfolios, F.sum("count"))).alias(
            "other_share"
        ),
    )
    confidence = F.col("both_holders") / F.col("holders")
    return (
        portfolio_types.withColumn(
            "other_type", F.explode(F.array_remove("types", F.col("account_type")))
        )
        .groupBy("account_type", "other_type")
        .agg(F.sum("count").alias("both_holders"))
        .join(holder_counts, "account_type")
        .join(support, "other_type")
        .select(
            "account_type",
            "other_type",
            "holders",
            "both_holders",
            confidence.alias("confidence"),
            (confidence / F.col("other_share")).alias("lift"),
        )
    )
