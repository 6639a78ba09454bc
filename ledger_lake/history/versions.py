"""Build slowly changing dimension (SCD Type 2) history from successive record snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_history(
    snapshots_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and period of unchanged tracked values; ``valid_to`` is exclusive.

    ``snapshots_df`` has one row per key and ``ingestion_timestamp``, so a window partition holds
    at most one row per ingestion run, regardless of how often a record was delivered.
    """
    key_window = Window.partitionBy(key).orderBy("ingestion_timestamp")
    tracked_values = F.struct(*tracked_columns)
    flagged_df = snapshots_df.withColumn(
        "changed", ~F.lag(tracked_values).over(key_window).eqNullSafe(tracked_values)
    )
    versions_df = flagged_df.filter("changed").select(
        key,
        F.row_number().over(key_window).alias("version_no"),
        *tracked_columns,
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp").over(key_window).alias("valid_to"),
    )
    return versions_df.withColumn("is_current", F.col("valid_to").isNull())
