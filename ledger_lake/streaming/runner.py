"""Helpers for running streaming queries with a ``foreachBatch`` handler.

Spark checkpoints a batch's input files before calling the handler and commits the batch afterwards.
If the query stops in between, the same files are replayed with the same batch ID. Every handler in
this library is idempotent, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.errors import CheckpointMismatchError
from ledger_lake.operators.frames import union_all
from ledger_lake.sources import files
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.tables import LoadLog

BATCH_PREFIX = "batch-"
DEFAULT_BATCH_BYTES = 256 << 30


def batch_load_name(batch_id: int) -> str:
    """Return the load name for a batch, zero-padded so that names sort in batch order."""
    return f"{BATCH_PREFIX}{batch_id:09d}"


def run_available_now(
    stream: DataFrame,
    lake: Lake,
    job_name: str,
    batch_handler: Callable[[DataFrame, int], object],
    logs: Iterable[LoadLog] = (),
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the job's last run, then stop.

    ``logs`` are the tables that the handler writes batch loads to. If any contains a batch missing
    from the checkpoint, the job fails instead of restarting on top of existing data.
    """
    checkpoint_path = lake.progress_path(job_name)
    _validate_checkpoint(lake, checkpoint_path, logs)
    query = (
        stream.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, each in its own struct column, so they share one query and checkpoint."""
    return union_all(
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )


def side(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one input stream's rows from a batch produced by :func:`union_streams`."""
    return batch_df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def _validate_checkpoint(
    lake: Lake, checkpoint_path: str, logs: Iterable[LoadLog]
) -> None:
    offsets = files.children(lake.spark, f"{checkpoint_path}/offsets")
    latest_load = max(
        (batch_load_name(int(name)) for name in offsets if name.isdigit()), default=""
    )
    if latest_load and not files.exists(lake.spark, f"{checkpoint_path}/sources"):
        raise CheckpointMismatchError(
            f"{checkpoint_path} no longer says which files its batches were made of"
        )
    for log in logs:
        if any(
            load.startswith(BATCH_PREFIX) and load > latest_load for load in log.loads()
        ):
            raise CheckpointMismatchError(
                f"{log.path} holds batches that {checkpoint_path} does not record"
            )
