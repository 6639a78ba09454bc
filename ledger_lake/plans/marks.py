"""Incremental ingestion using a file-name watermark per table.

A watermark is a single file name, so it is easy to migrate from another system. The trade-off is
that a late-arriving file whose name sorts before the watermark is skipped; the run report lists
such files. Ingest a feed with either this module or :mod:`ledger_lake.plans.ingest`, not both.
"""

import hashlib
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.frames import labels, union_all
from ledger_lake.plans.ingest import MARK_PREFIX, refuse_loads, stage_lines
from ledger_lake.sources.catalog import CONTROL, FEEDS, LOAD, Feed, TableSpec
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.landing import list_files, read_lines
from ledger_lake.streaming.runner import BATCH_PREFIX

INGEST_WATERMARKS = TableSpec(
    CONTROL,
    "ingest_marks",
    {"table_name": "string", "last_file": "string", LOAD: "string"},
    partition_by=(LOAD,),
)


def import_watermarks(lake: Lake, watermarks: DataFrame) -> None:
    """Import watermarks from another system, given as ``table_name`` and ``last_file`` columns."""
    lake.log(INGEST_WATERMARKS).write_load("imported", watermarks)


def read_watermarks(lake: Lake, feeds: Iterable[Feed] = FEEDS) -> dict[str, str]:
    """Return the latest watermark of each staging table that has one. The log is append-only."""
    table_names = [feed.staging.name for feed in feeds]
    watermarks = (
        lake.log(INGEST_WATERMARKS).read().filter(F.col("table_name").isin(table_names))
    )
    return dict(watermarks.groupBy("table_name").agg(F.max("last_file")).collect())


def ingest_after_watermarks(
    lake: Lake, landing_dir: str, run_time: datetime, feeds: tuple[Feed, ...] = FEEDS
) -> DataFrame:
    """Stage the files whose names sort after their table's watermark, then advance the watermarks.

    Returns one row per landing file, with whether it was ingested (``taken``), its
    ``rows_appended`` and its table's updated watermark (``new_mark``).
    """
    watermarks = read_watermarks(lake, feeds)
    ingest_feed = partial(_ingest_feed_after_watermark, lake, landing_dir, run_time)
    return union_all(
        lake.write_all(
            partial(ingest_feed, feed, watermarks.get(feed.staging.name))
            for feed in feeds
        )
    )


def _ingest_feed_after_watermark(
    lake: Lake, landing_dir: str, run_time: datetime, feed: Feed, watermark: str | None
) -> DataFrame:
    refuse_loads(lake, feed, BATCH_PREFIX)
    table_name = feed.staging.name
    lower_bound = watermark or ""
    # If a run fails before saving its watermark, the retry gets the same id and finds its loads.
    run_id = f"{MARK_PREFIX}{feed.name}-{hashlib.sha256(lower_bound.encode()).hexdigest()[:24]}"
    staging = lake.log(feed.staging)
    load_ids = [load_id for load_id in staging.loads() if load_id.startswith(run_id)]

    files_df = list_files(lake.spark, landing_dir, [feed])
    files_df = files_df.withColumn("taken", F.col("file_name") > lower_bound)
    latest_file = files_df.filter("taken").agg(F.max("file_name")).first()[0]
    if latest_file is not None:
        last_staged_file = (
            staging.read(load_ids).agg(F.max("source_file")).first()[0]
            if load_ids
            else None
        )
        # Spark pushes the file name filter down to the listing, so other files are not opened.
        is_pending = (F.col("source_file") > (last_staged_file or lower_bound)) & (
            F.col("source_file") <= latest_file
        )
        lines = read_lines(lake.spark.read, landing_dir, [feed]).filter(is_pending)
        load_ids.append(f"{run_id}-{len(load_ids)}")
        stage_lines(lake, feed, load_ids[-1], lines, run_time)
        watermark_df = labels(lake.spark, "table_name", [table_name])
        lake.log(INGEST_WATERMARKS).write_load(
            run_id, watermark_df.withColumn("last_file", F.lit(latest_file))
        )

    staged_df = staging.read(load_ids)
    appended_counts = staged_df.groupBy(F.col("source_file").alias("file_name")).count()
    return files_df.join(appended_counts, "file_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "file_name",
        "taken",
        F.coalesce("count", F.lit(0)).alias("rows_appended"),
        F.lit(latest_file or watermark).cast("string").alias("new_mark"),
    )
