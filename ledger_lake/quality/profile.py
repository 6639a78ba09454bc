"""Basic table profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.sources.lake import Lake

PREVIEW_ROWS = 10


def profile(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's ordinal position, type, row count and null count in a single scan."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(f"`{name}`").isNull()).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def inspect_table(lake: Lake, layer: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`profile` of a lake table and a preview of its first rows."""
    df = lake.open(layer, name)
    return profile(name, df), df.limit(PREVIEW_ROWS)
