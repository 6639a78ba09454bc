"""Deterministic, rule-based customer matching with auditable results."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.text import trim_to_null
from ledger_lake.operators.graphs import connected_components
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.operators.similarity import find_similar_pairs
from ledger_lake.plans.cleanse import (
    cleanse_customers_unprotected,
    filter_with_record_id,
)
from ledger_lake.sources.catalog import CUSTOMERS
from ledger_lake.sources.scratch import Scratch, materialize

# The source system's default value for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def comparable(column: str) -> Column:
    """Trim and lowercase text for comparison, returning null if it is blank."""
    return F.lower(trim_to_null(column))


def known_birth_date() -> Column:
    """Return the birth date, or null if it is the placeholder."""
    return F.nullif("date_of_birth", F.lit(PLACEHOLDER_BIRTH_DATE))


def find_similar_customers(staged_df: DataFrame) -> DataFrame:
    """Return all customer pairs with the same birth date and full names within two edits."""
    customers_df = cleanse_customers_unprotected(staged_df).select(
        "customer_id",
        known_birth_date().alias("born"),
        F.concat(comparable("first_name"), F.lit(" "), comparable("last_name")).alias(
            "name"
        ),
        trim_to_null("zip_code").alias("zip_code"),
    )
    # The scratch data holds plaintext names, so delete it as soon as the pairs are materialized.
    with Scratch(staged_df.sparkSession) as scratch:
        customers_df = scratch.keep(customers_df.dropna(subset=["born", "name"]))
        duplicate_names_df = (
            customers_df.groupBy("born", "name").count().filter(F.col("count") > 1)
        )
        name_pairs_df = find_similar_pairs(customers_df, "born", "name").union(
            duplicate_names_df.select("born", "name", "name", F.lit(0))
        )
        right_df = customers_df.toDF("other_id", "born", "other_name", "other_zip")
        left_df = lookup_join(
            customers_df, scratch.keep(name_pairs_df), ["born", "name"], "inner"
        )
        dedup_condition = (F.col("distance") > 0) | (
            F.col("customer_id") < F.col("other_id")
        )
        pairs_df = lookup_join(
            left_df, right_df, ["born", "other_name"], "inner", dedup_condition
        ).select(
            F.least("customer_id", "other_id").alias("customer_id"),
            F.greatest("customer_id", "other_id").alias("other_customer_id"),
            "distance",
            F.coalesce(F.col("zip_code") == F.col("other_zip"), F.lit(False)).alias(
                "same_zip"
            ),
        )
        return materialize(pairs_df)


def cluster_identities(staged_df: DataFrame) -> DataFrame:
    """Assign each customer a ``person_id``, linking transitively across address and name changes.

    Two ids are linked if any of their rows share first name and birth date, and also last name or
    address. Ids that share a match key are each linked to the smallest id in the group, which
    yields the same connected components as linking every pair.
    """
    records_df = filter_with_record_id(staged_df, CUSTOMERS).withColumnRenamed(
        "record_id", "source"
    )
    key_columns = ["first_name", "born", "kind", "value"]
    match_keys_df = records_df.select(
        "source",
        comparable("first_name").alias("first_name"),
        known_birth_date().alias("born"),
        F.posexplode(F.array(*map(comparable, ("last_name", "address")))).alias(
            "kind", "value"
        ),
    ).dropna()
    shared_keys_df = (
        match_keys_df.groupBy(*key_columns)
        .agg(F.min("source").alias("target"), F.max("source").alias("greatest"))
        .filter(F.col("target") < F.col("greatest"))
    )
    edges_df = lookup_join(
        match_keys_df,
        shared_keys_df,
        key_columns,
        "inner",
        F.col("source") != F.col("target"),
    )
    return assign_person_ids(
        records_df.select(F.col("source").alias("customer_id")).distinct(), edges_df
    )


def assign_person_ids(customers_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``person_id`` and ``cluster_size`` from the connected components of linked ids."""
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )
    return customers_df.join(components_df, "customer_id", "left").select(
        *customers_df.columns,
        F.coalesce("component", "customer_id").alias("person_id"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
    )
