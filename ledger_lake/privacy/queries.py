"""Entry points that run the privacy jobs on an extract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.extract import RUN_TIME, Extract
from ledger_lake.functions.pii import SecretKey
from ledger_lake.operators.protect import protect_columns
from ledger_lake.plans.cleanse import CUSTOMER_POLICY
from ledger_lake.plans.star import customer_dimension, build_fact_by_day
from ledger_lake.privacy.erasure import erase_customers
from ledger_lake.privacy.risk import compute_k_anonymity
from ledger_lake.privacy.rotation import rotate_key
from ledger_lake.sources.catalog import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    INT_CUSTOMERS,
    MARTS,
)

# Dummy secret that replaces the extract's sample key during rotation.
ROTATED_SAMPLE_SECRET = "rotated_" * 9


def pii_protect_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a shareable copy of all staged customer rows, with names hashed and addresses masked."""
    extract = Extract(spark, data_dir)
    protected_df = protect_columns(
        extract.staged(CUSTOMERS), CUSTOMER_POLICY, extract.key
    )
    return extract.lake.save(
        MARTS, "pii_protect_history", protected_df, bucket_by="customer_id"
    )


def pii_key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the customer tables' hashing key, and return the old-to-new name hash mapping."""
    extract = Extract(spark, data_dir)
    new_key = SecretKey(spark, ROTATED_SAMPLE_SECRET)
    return rotate_key(
        extract.lake, extract.staged(CUSTOMERS), extract.key, new_key, RUN_TIME
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-anonymity distribution of customers grouped by birth date and location."""
    return compute_k_anonymity(Extract(spark, data_dir).customers)
