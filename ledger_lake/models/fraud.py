"""Score transactions for fraud using labels from manual reviews."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.models.classifier import predict_probabilities, fit_classifier
from ledger_lake.monitoring.transfers import fraud_verdicts
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

FEATURES = ("kind", "online", "debit_size", "size_above_usual", "surge", "surge_step")


def fit_and_score(
    transactions: DataFrame, reviews: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train on transactions before the cutoff, save the model to a new path, and score the rest."""
    features = build_fraud_features(transactions)
    model = fit_fraud_model(features, reviews, before=cutoff_date)
    model.save(model_path)
    return score_fraud(model, features.filter(F.col("transaction_date") >= cutoff_date))


def build_fraud_features(transactions: DataFrame) -> DataFrame:
    """Build :data:`FEATURES` from transactions with descriptions, without using review data.

    Fraud appears as a burst of large debits, so each debit is compared with its account's baseline:
    its size with the mean size, and that day's debit count with the account's other active days.
    """
    amount = F.col("amount").cast("double")
    df = transactions.select(
        "transaction_id",
        "transaction_date",
        F.when(~F.col("date_defaulted"), F.col("account_id")).alias("account_id"),
        F.concat_ws(":", F.trim("transaction_type"), F.signum(amount)).alias("kind"),
        F.col("description").rlike(r"(?i)\bonline\b").alias("online"),
        F.when(amount < 0, F.log1p(-amount)).alias("debit_size"),
    )
    df = materialize(df)
    key_cols = ["account_id", "transaction_date"]
    daily_debits = (
        df.dropna(subset=["account_id", "debit_size"])
        .groupBy(*key_cols)
        .agg(F.count("*").alias("debits"), F.sum("debit_size").alias("sizes"))
    )
    # One row per account and day. A pseudo-day with one debit smooths low-activity accounts.
    account_window = Window.partitionBy("account_id")
    total_debits = F.sum("debits").over(account_window)
    baseline_debits = (total_debits - F.col("debits") + 1) / F.count("*").over(
        account_window
    )
    daily_stats = daily_debits.select(
        *key_cols,
        F.log2(F.col("debits") / baseline_debits).alias("surge"),
        (F.sum("sizes").over(account_window) / total_debits).alias("usual_size"),
    )
    return (
        lookup_join(
            df,
            materialize(daily_stats),
            key_cols,
            condition=F.col("debit_size").isNotNull(),
        )
        .withColumn("size_above_usual", F.col("debit_size") - F.col("usual_size"))
        .withColumn("surge_step", F.round(2 * F.col("surge")).cast("string"))
        .select("transaction_id", "transaction_date", *FEATURES)
    )


def fit_fraud_model(
    features: DataFrame, reviews: DataFrame, before: date
) -> PipelineModel:
    """Fit the model using only reviewed transactions dated earlier than ``before``."""
    train_features = features.filter(F.col("transaction_date") < before)
    examples = train_features.join(fraud_verdicts(reviews), "transaction_id")
    return fit_classifier(
        examples.withColumn("label", F.col("is_fraud").cast("int")), FEATURES
    )


def score_fraud(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return a fraud ``score`` (0 to 1) per transaction.

    Reviews are biased towards suspicious cases, so the score is suitable for ranking but
    overestimates the probability of fraud.
    """
    return predict_probabilities(model, features).select(
        "transaction_id", "transaction_date", F.col("probabilities")[1].alias("score")
    )
