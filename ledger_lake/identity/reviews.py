"""Evaluate record linkage against manually reviewed pairs of customer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.lookup import lookup_join

_PAIR_COLUMNS = ("customer_id", "other_customer_id")


def get_latest_pair_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``same_person`` per pair of distinct ids, smaller id first."""
    labelled_df = reviews_df.filter(
        "same_person IS NOT NULL AND customer_id != other_customer_id"
    )
    ordered_ids = (
        func(*_PAIR_COLUMNS).alias(name)
        for func, name in zip((F.least, F.greatest), _PAIR_COLUMNS)
    )
    latest_label = F.max_by("same_person", F.struct("reviewed_at", "review_id"))
    return labelled_df.groupBy(*ordered_ids).agg(latest_label.alias("same_person"))


def evaluate_linkage(linked_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return one row of metrics comparing ``person_id`` assignments with the manual reviews.

    Pairs with an id missing from the linkage are excluded, and a ratio with a zero denominator is
    null. Reviews cover only similar pairs and can be wrong, so use the metrics to compare linkages.
    """
    pairs_df = get_latest_pair_labels(reviews_df)
    for id_column in _PAIR_COLUMNS:
        person_ids_df = linked_df.select("customer_id", "person_id").toDF(
            id_column, f"{id_column}_person"
        )
        pairs_df = lookup_join(pairs_df, person_ids_df, id_column, "inner")
    is_same_person = F.col("same_person")
    is_linked = F.expr("customer_id_person = other_customer_id_person")
    true_positives = F.count_if(is_linked & is_same_person)
    return pairs_df.agg(
        F.count("*").alias("reviewed_pairs"),
        true_positives.alias("confirmed_links"),
        F.count_if(is_linked & ~is_same_person).alias("refuted_links"),
        F.count_if(~is_linked & is_same_person).alias("missed_links"),
        F.try_divide(true_positives, F.count_if(is_linked)).alias("precision"),
        F.try_divide(true_positives, F.count_if(is_same_person)).alias("recall"),
    )
