"""Entry points that run each report on an extract."""

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import RUN_DATE, YEAR_END, YEAR_START, Extract
from ledger_lake.functions.dates import month_start
from ledger_lake.reports import activity, balances, products
from ledger_lake.sources.catalog import MARTS


def daily_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return daily volumes and money flows by transaction type."""
    extract = Extract(spark, data_dir)
    totals = activity.totals_by_day_and_type(extract.star)
    return extract.lake.save(MARTS, "daily_type_totals", totals)


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by year, month, customer state and account type, with subtotals."""
    return activity.activity_rollup(Extract(spark, data_dir).star)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each customer's age, holdings and activity, excluding names."""
    extract = Extract(spark, data_dir)
    overview = activity.build_customer_overview(extract.star, RUN_DATE)
    return extract.lake.save(MARTS, "customer_overview", overview)


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending customers per state and month."""
    return activity.top_spenders(Extract(spark, data_dir).star)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save account statement lines with running balances, partitioned by month, and return them."""
    extract = Extract(spark, data_dir)
    lines = balances.build_statement_lines(extract.transactions, extract.accounts)
    with_month = lines.withColumn("month", month_start("transaction_date"))
    return extract.lake.save(MARTS, "account_statements", with_month, ("month",)).drop(
        "month"
    )


def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing, lowest and average daily balance per account and month of the year."""
    extract = Extract(spark, data_dir)
    return balances.compute_monthly_balances(
        extract.transactions, extract.accounts, YEAR_START, YEAR_END
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of the year in which a checking or savings account was overdrawn."""
    extract = Extract(spark, data_dir)
    return balances.find_overdrafts(
        extract.transactions, extract.accounts, YEAR_START, YEAR_END
    )


def balance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact balance percentiles and deposit concentration per account type."""
    return balances.balances_by_type(Extract(spark, data_dir).accounts)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts inactive for at least 90 days as of year end."""
    extract = Extract(spark, data_dir)
    return products.find_dormant_accounts(
        extract.transactions, extract.accounts, YEAR_END
    )


def opening_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active account count per opening-month cohort and month of the year."""
    extract = Extract(spark, data_dir)
    return products.compute_cohort_activity(
        extract.transactions, extract.accounts, YEAR_START, YEAR_END
    )


def product_cross_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for the account types that customers hold together."""
    return products.compute_product_associations(Extract(spark, data_dir).accounts)
