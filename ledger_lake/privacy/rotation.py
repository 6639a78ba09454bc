"""Secret key rotation for the cleansed and star schema layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.plans.cleanse import cleanse_customers_unprotected
from ledger_lake.plans.star import customer_dimension
from ledger_lake.plans.transform import rebuild_customers
from ledger_lake.sources.catalog import CURATED, DIM_CUSTOMERS, INT_CUSTOMERS
from ledger_lake.sources.lake import Lake

_HASHED_COLUMNS = ("first_name", "last_name")


def rotate_key(
    lake: Lake,
    staged: DataFrame,
    old_key: SecretKey,
    new_key: SecretKey,
    run_time: datetime,
) -> DataFrame:
    """Rehash customer names from staging and return the saved :func:`build_hash_mapping` result.

    The mapping is written first, so readers never see a new hash that they cannot map to the old
    one. Surrogate keys do not depend on the secret, so the fact table needs no update.
    """
    hash_mapping = lake.save(
        CURATED, "name_hash_map", build_hash_mapping(staged, old_key, new_key)
    )
    rebuild_customers(lake, staged, run_time, new_key)
    lake.table(DIM_CUSTOMERS).overwrite(
        customer_dimension(lake.table(INT_CUSTOMERS).read())
    )
    return hash_mapping


def build_hash_mapping(
    staged: DataFrame, old_key: SecretKey, new_key: SecretKey
) -> DataFrame:
    """Return the old and new hash of each current name, with its customer count per name column."""
    names = cleanse_customers_unprotected(staged).select(
        F.posexplode(F.array(*_HASHED_COLUMNS)).alias("column_no", "name")
    )
    usage_counts = {
        f"{column}_uses": F.count_if(F.col("column_no") == column_no)
        for column_no, column in enumerate(_HASHED_COLUMNS)
    }
    return (
        names.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(*(count.alias(alias) for alias, count in usage_counts.items()))
        .select(
            old_key.hash(F.col("name")).alias("old_hash"),
            new_key.hash(F.col("name")).alias("new_hash"),
            *usage_counts,
        )
    )
