"""Spark session setup and tuning utilities. These affect performance only, not results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Narrow rows expand to 10-20x their on-disk size in a sort or hash table, and up to 4x in a
# shuffle.
_TASK_BYTES = 16 << 20
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_SHUFFLE_PARTITIONS = 1 << 15
# Tracks the config keys set by size_tasks, so they can be reset for the next input.
_SIZED_SETTINGS_CONF = "ledger_lake.sizedSettings"


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the library's performance defaults without overriding explicit session settings."""
    sc = spark.sparkContext
    defaults = {
        # Optimize skewed joins even if doing so introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Keep daily sketches in hash aggregation instead of falling back to a sort after 128 days.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    }
    if sc.master.startswith("local"):
        # Small datasets can still span a year of date partitions. In local mode, write, read and
        # list them with one task per core. On a cluster, these values would produce small files.
        defaults |= {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": sc.defaultParallelism,
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def size_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Scale the task count with input size to keep tasks small, preserving explicit settings.

    The initial shuffle partition count is based on input size; AQE coalesces small partitions.
    """
    for key in spark.conf.get(_SIZED_SETTINGS_CONF, "").split():
        spark.conf.unset(key)
    settings = {}
    if input_bytes > _TASK_BYTES:
        settings = {
            "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
            "spark.sql.files.openCostInBytes": _TASK_BYTES // 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
            # The broadcast threshold assumes Snappy; our Zstandard files hold twice as many rows.
            "spark.sql.sources.fileCompressionFactor": 2,
        }
    num_partitions = min(
        _SHUFFLE_EXPANSION_FACTOR * input_bytes // _TASK_BYTES, _MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings[INITIAL_PARTITIONS_CONF] = num_partitions
    keys_to_set = [key for key in settings if spark.conf.get(key, None) is None]
    for key in keys_to_set:
        spark.conf.set(key, settings[key])
    spark.conf.set(_SIZED_SETTINGS_CONF, " ".join(keys_to_set))


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Unlike the default INT96, this type has statistics, enabling data skipping on load time.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Batches and iterations repeat the same plans, so cache generated code to compile it once.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Recording a Python call site for every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return tune_session(builder.getOrCreate())


@contextmanager
def temporary_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the context, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that small jobs can use idle cores.

    Returns results in input order. Exceptions are raised only after all actions have finished, so
    a retry never overlaps an in-flight write.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
