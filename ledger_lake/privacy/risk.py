"""Measure re-identification risk from the customer dimension's plaintext quasi-identifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_k_anonymity(customers: DataFrame) -> DataFrame:
    """Count customers by equivalence class size at three levels of generalization.

    ``share_at_most`` at a ``group_size`` of k is the fraction of customers in groups of k or fewer.
    At size 1, it is the fraction uniquely identified by birth date and location.
    """
    birth_year = F.year("date_of_birth")
    quasi_identifiers = {
        "date_zip5": (F.unix_date("date_of_birth"), F.substring("zip_code", 1, 5)),
        "year_zip3": (birth_year, F.substring("zip_code", 1, 3)),
        "decade_state": (birth_year - F.pmod(birth_year, F.lit(10)), F.col("state")),
    }
    level_structs = [
        F.struct(
            F.lit(level).alias("detail"),
            birth_col.alias("born"),
            location_col.alias("place"),
        )
        for level, (birth_col, location_col) in quasi_identifiers.items()
    ]
    size_distribution = (
        customers.select(F.inline(F.array(*level_structs)))
        .groupBy("detail", "born", "place")
        .agg(F.count("*").alias("group_size"))
        .groupBy("detail", "group_size")
        .agg(F.count("*").alias("group_count"), F.sum("group_size").alias("customers"))
    )
    # n customers yield fewer than sqrt(2n) distinct group sizes, so window partitions stay small.
    level_window = Window.partitionBy("detail")
    cumulative_customers = F.sum("customers").over(level_window.orderBy("group_size"))
    return size_distribution.withColumn(
        "share_at_most", cumulative_customers / F.sum("customers").over(level_window)
    )
