"""Queries that fit and apply each model on an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import LAST_QUARTER_START, RUN_DATE, YEAR_START, Extract
from ledger_lake.models.attrition import score_attrition
from ledger_lake.models.forecast import forecast_volumes
from ledger_lake.models.fraud import fit_and_score
from ledger_lake.models.next_product import recommend_products
from ledger_lake.models.segments import segment_customers
from ledger_lake.models.transaction_types import infer_types
from ledger_lake.sources.catalog import MODELS

LAST_DAY_BEFORE_FORECAST = date(2025, 8, 31)


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on transactions before the last quarter, save it, and score the rest."""
    extract = Extract(spark, data_dir)
    reviews = extract.table("fraud_reviews")
    model_path = extract.lake.path(MODELS, "fraud")
    return fit_and_score(
        extract.described_transactions, reviews, LAST_QUARTER_START.date(), model_path
    )


def transaction_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types for untyped transactions and all transactions from the last quarter onwards."""
    return infer_types(
        Extract(spark, data_dir).described_transactions, LAST_QUARTER_START.date()
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active customer to one of five segments."""
    return segment_customers(Extract(spark, data_dir).star)


def attrition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active customer's attrition risk as of the start of the last quarter."""
    return score_attrition(Extract(spark, data_dir).star, LAST_QUARTER_START.date())


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts per type for the first four weeks of September."""
    transactions = Extract(spark, data_dir).transactions
    return forecast_volumes(transactions, YEAR_START, LAST_DAY_BEFORE_FORECAST)


def next_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the account type each customer is most likely to open next through an adviser."""
    extract = Extract(spark, data_dir)
    return recommend_products(
        extract.star, RUN_DATE, advised=extract.table("account_openings")
    )
