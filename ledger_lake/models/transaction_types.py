"""Infer a transaction's type from its description and amount using a decision list.

Each feature, such as a word combined with a round debit amount, predicts its most frequent type.
A transaction's most reliable feature determines the prediction (Yarowsky, 1994). The model is a
DataFrame, so neither the vocabulary nor the free-text types need to fit on a single node.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

# Pseudo-count of counterexamples added to each feature to down-weight rare features.
_RELIABILITY_SMOOTHING = 3


def infer_types(transactions: DataFrame, train_before: date) -> DataFrame:
    """Return a ``predicted_type`` for transactions that are untyped or on/after ``train_before``.

    The input must have a ``description`` column. The model is trained on all other rows, so no
    returned row's ``known_type`` leaks into training.
    """
    is_example = (F.col("transaction_date") < train_before) & F.col(
        "transaction_type"
    ).isNotNull()
    features = materialize(
        transactions.select(
            "transaction_id",
            F.col("transaction_type").alias("known_type"),
            is_example.alias("is_example"),
            _amount_features(F.col("amount").cast("double")).alias("shape"),
            _words(F.col("description")).alias("words"),
        )
    )
    # With digits stripped, many transactions share features. Process each combination only once.
    key_cols = ["shape", "words"]
    train_df = features.filter("is_example")
    scoring_df = features.filter(~F.col("is_example"))
    rules = _fit_rules(train_df.groupBy(*key_cols, "known_type").count())
    matches = lookup_join(
        _explode_features(scoring_df.select(*key_cols).distinct()),
        materialize(rules),
        "clue",
        "inner",
    )
    predictions = matches.groupBy(*key_cols).agg(
        F.max("rule")["type"].alias("predicted_type")
    )
    scored = lookup_join(scoring_df, materialize(predictions), key_cols)
    return scored.select("transaction_id", "known_type", "predicted_type")


def _fit_rules(examples: DataFrame) -> DataFrame:
    """Fit one ``rule`` per hashed feature (``clue``), with its reliability and predicted type."""
    counts = (
        _explode_features(examples)
        .groupBy("clue", "known_type")
        .agg(F.sum("count").alias("count"))
    )
    rule = F.struct(
        (F.max("count") / (F.sum("count") + _RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
        F.max_by("known_type", F.struct("count", "known_type")).alias("type"),
    )
    return counts.groupBy("clue").agg(rule.alias("rule"))


def _amount_features(amount: Column) -> Column:
    """Encode an amount's sign, roundness and order of magnitude, from coarse to fine."""
    roundness = sum(
        (amount / unit == F.rint(amount / unit)).cast("int") for unit in (1, 10)
    )
    magnitude = F.floor(F.log10(F.abs(amount) + 1))
    return F.concat_ws(":", F.signum(amount).cast("int"), roundness, magnitude)


def _words(description: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(description, F.lit(""))), r"\P{L}+", " ")


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode to one hashed feature per token (including the empty one) and ``shape`` prefix."""
    tokens = F.array_union(F.split("words", " "), F.lit([""]))
    prefixes = F.array(
        *(F.substring_index("shape", ":", num_parts) for num_parts in range(4))
    )
    return (
        df.withColumn("word", F.explode(tokens))
        .withColumn("detail", F.explode(prefixes))
        .select(
            *df.columns, F.xxhash64(F.concat_ws(" ", "word", "detail")).alias("clue")
        )
    )
