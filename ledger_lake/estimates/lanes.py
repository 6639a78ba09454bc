"""Two-stage aggregation for merging sketches across a whole table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_MERGE_BUCKETS = 128


def merge_bucket() -> Column:
    """Return a grouping key that maps input partitions to a fixed number of buckets.

    A global aggregate sends one sketch per partition to a single task, and a large table can have
    a million partitions. Pre-aggregating by bucket limits that task to one sketch per bucket.
    """
    return F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_BUCKETS)).alias("lane")
