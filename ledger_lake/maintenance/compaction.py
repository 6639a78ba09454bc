"""Compact the small files created by appends to a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.errors import OutputValidationError
from ledger_lake.operators.frames import fingerprint, get_shuffle_partitions, union_all
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.session import temporary_default
from ledger_lake.sources.scratch import Scratch
from ledger_lake.sources.tables import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Small partitions are bundled into one task up to this size. Each bundle adds a scan, so the
# number of bundles per write is capped to keep the query plan small.
_BUNDLE_BYTES = 32 << 20
_BUNDLES_PER_WRITE = 128


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact partitions that have more files than their size requires, and return their names.

    Compaction reduces the total size, which can lower the target file count further, so it repeats
    until the file count stops changing. Raises ``OutputValidationError`` if the rewritten
    partitions do not contain exactly the same rows as before.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    table = table.as_stored()
    rewritten: set[str] = set()
    prev_n_files = None
    while True:
        with Scratch(table.spark) as scratch:
            stats, n_files = scratch.keep_and_measure(
                get_partition_file_stats(table), F.sum("files")
            )
            if n_files == prev_n_files or not (
                compacted := _merge_files(table, stats, target_bytes)
            ):
                return sorted(rewritten)
        rewritten.update(compacted)
        prev_n_files = n_files


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition."""
    return (
        table.data_files()
        .groupBy(*table.spec.partition_by)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def _merge_files(table: Table, stats: DataFrame, target_bytes: int) -> list[str]:
    target_files = F.ceil(F.col("bytes") / target_bytes)
    fragmented = stats.filter(F.col("files") > target_files)
    plan = fragmented.select(
        table.partition().alias("_folder"), "bytes", target_files.alias("_files")
    )
    sizes = dict(sorted(plan.drop("_files").collect()))
    if not sizes:
        return []
    partition_filter = table.in_partitions(sizes)
    existing_df = table.read()
    expected_fingerprint = fingerprint(existing_df.filter(partition_filter))

    if small := {name: size for name, size in sizes.items() if size <= target_bytes}:
        _compact_to_single_file(table, existing_df, small)
    if large := {name: size for name, size in sizes.items() if size > target_bytes}:
        df = existing_df.filter(table.in_partitions(large)).withColumn(
            "_folder", table.partition()
        )
        n_tasks = max(
            get_shuffle_partitions(df), 4 * sum(large.values()) // target_bytes
        )
        file_index = F.pmod(F.xxhash64(table.spec.key), "_files")
        joined_df = lookup_join(df, plan.drop("bytes"), "_folder", "inner")
        repartitioned_df = joined_df.repartition(n_tasks, "_folder", file_index)
        table.replace_partitions(repartitioned_df, (), rebalance=False)

    if fingerprint(table.read().filter(partition_filter)) != expected_fingerprint:
        raise OutputValidationError(f"compaction has changed the rows of {table.path}")
    return list(sizes)


def _compact_to_single_file(
    table: Table, existing_df: DataFrame, sizes: dict[str, int]
) -> None:
    """Coalesce each partition into a single file within one task, avoiding a shuffle."""
    parallelism = table.spark.sparkContext.defaultParallelism
    bundle_capacity = min(_BUNDLE_BYTES, sum(sizes.values()) / parallelism)
    bundles: list[list[str]] = []
    remaining_bytes = 0.0
    for name, size in sizes.items():
        if size > remaining_bytes or not bundles:
            bundles.append([])
            remaining_bytes = bundle_capacity
        bundles[-1].append(name)
        remaining_bytes -= size

    batch_size = max(_BUNDLES_PER_WRITE, parallelism)
    # Spark would otherwise run a union of single-partition DataFrames as one task.
    with temporary_default(table.spark, "spark.sql.unionOutputPartitioning", "false"):
        for start in range(0, len(bundles), batch_size):
            predicates = map(table.in_partitions, bundles[start : start + batch_size])
            coalesced_df = union_all(
                existing_df.filter(pred).coalesce(1) for pred in predicates
            )
            table.replace_partitions(coalesced_df, (), rebalance=False)
