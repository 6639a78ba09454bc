"""Small helpers for combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.session import INITIAL_PARTITIONS_CONF


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in any DataFrame's expressions."""
    return rows.agg(aggregate).scalar()


def labels(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Create one row per label, so reports can include labels with a zero count."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    conf = rows.sparkSession.conf
    partition_counts = conf.get("spark.sql.shuffle.partitions"), conf.get(
        INITIAL_PARTITIONS_CONF, "1"
    )
    return max(map(int, partition_counts))


def fingerprint(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(
        rows.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    )
