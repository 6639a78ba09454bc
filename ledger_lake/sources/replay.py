"""Streaming sources for staged data, read live from a directory or replayed from history."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.operators.frames import union_all
from ledger_lake.sources import files
from ledger_lake.sources.catalog import CONTROL, LOAD, Feed, to_ddl
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.landing import create_stream_reader
from ledger_lake.sources.scratch import new_scratch_path


def read_staging_stream(
    lake: Lake, feed: Feed, batch_bytes: int | None = None
) -> DataFrame:
    """Read a feed's staging table as a stream that picks up each new load.

    ``batch_bytes`` may split a load across micro-batches; use it only for order-independent jobs.
    """
    staging_dir = lake.log(feed.staging).path
    return _read_parquet_stream(
        lake.spark, staging_dir, feed.staged_columns, batch_bytes
    )


@contextmanager
def following(
    lake: Lake, job_name: str, *feeds: Feed, batch_bytes: int | None = None
) -> Iterator[list[DataFrame]]:
    """Yield a stream per feed, excluding loads already processed by earlier runs of the job.

    A purge, recall or erasure rewrites the files of old loads, which a plain file stream would
    reprocess as new data. The job must drain the streams before the context exits.
    """
    spark = lake.spark
    streams = []
    pending_markers = []
    load_col = F.regexp_extract("_metadata.file_path", f".*/{LOAD}=([^/]+)/", 1)
    for feed in feeds:
        marker_dir = lake.path(CONTROL, f"finished_loads/{job_name}/{feed.name}")
        files.make_folder(spark, marker_dir)
        processed_loads = set(files.children(spark, marker_dir))
        pending_markers += [
            f"{marker_dir}/{load_id}"
            for load_id in {*lake.log(feed.staging).loads()} - processed_loads
        ]
        streams.append(
            read_staging_stream(lake, feed, batch_bytes).filter(
                ~load_col.isin(processed_loads)
            )
        )
    yield streams
    for marker in pending_markers:
        files.create_marker(spark, marker)


def replay(
    staged_dfs: Sequence[DataFrame], num_intervals: int = 2
) -> Iterator[list[DataFrame]]:
    """Replay staged tables as streams, in equal intervals of ingestion time.

    Each iteration writes the next interval of every table and yields the streams, so that a job
    can resume from its checkpoint and process the new rows.
    """
    spark = staged_dfs[0].sparkSession
    paths = [new_scratch_path(spark) for _ in staged_dfs]
    streams = [
        _read_parquet_stream(spark, path, dict(df.dtypes))
        for df, path in zip(staged_dfs, paths)
    ]

    ingested_at = F.col("ingestion_timestamp")
    min_max_exprs = (
        F.zeroifnull(F.unix_micros(agg_fn(ingested_at))) for agg_fn in (F.min, F.max)
    )
    min_ts, max_ts = (
        union_all(df.select(ingested_at) for df in staged_dfs)
        .agg(*min_max_exprs)
        .first()
    )
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // num_intervals
        for i in range(num_intervals + 1)
    ]
    for i, (start, end) in enumerate(pairwise(boundaries)):
        in_interval = ingested_at.between(
            F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end - 1))
        )
        for df, path in zip(staged_dfs, paths):
            df.filter(in_interval).write.options(**files.PARQUET_OPTIONS).parquet(
                f"{path}/{i}"
            )
        yield streams


def _read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    batch_bytes: int | None = None,
) -> DataFrame:
    if files.escape_glob(path) != path:
        raise ValueError(
            f"a stream would repeat the files under {path}, a path with wildcards"
        )
    files.make_folder(spark, path)
    reader = create_stream_reader(spark, batch_bytes).schema(to_ddl(columns))
    return reader.parquet(path, recursiveFileLookup=True)
