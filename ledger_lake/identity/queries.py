"""Identity resolution jobs that run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import Extract
from ledger_lake.identity.linkage import link_customers
from ledger_lake.identity.reviews import evaluate_linkage
from ledger_lake.identity.rules import cluster_identities, find_similar_customers
from ledger_lake.sources.catalog import CUSTOMERS


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate customers registered under slightly different names."""
    return find_similar_customers(Extract(spark, data_dir).staged(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer id a ``person_id`` based on transitive exact matches."""
    return cluster_identities(Extract(spark, data_dir).staged(CUSTOMERS))


def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer id with its most probable person and that person's golden record."""
    extract = Extract(spark, data_dir)
    return link_customers(extract.staged(CUSTOMERS), extract.key)


def branch_customer_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run record linkage across the customer feed and the manually entered branch forms."""
    extract = Extract(spark, data_dir)
    forms_df = extract.table("branch_customers").drop("form_id")
    return link_customers(extract.staged(CUSTOMERS).unionByName(forms_df), extract.key)


def linkage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the branch linkage on held-out manual reviews."""
    reviews_df = Extract(spark, data_dir).table("match_reviews")
    return evaluate_linkage(branch_customer_linkage(spark, data_dir), reviews_df)
