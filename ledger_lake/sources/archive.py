"""Restore a landing directory from two archive tables: file metadata and file lines."""

import math
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.frames import get_shuffle_partitions, union_all
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources import files
from ledger_lake.sources.catalog import FEEDS
from ledger_lake.sources.scratch import new_scratch_path

# Files with at most this many lines are never split into chunks.
SHORT_FILE_LINES = 5_000

_CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class _PlannedFile:
    file_no: int
    file_name: str
    header_line: str
    arrival_micros: int
    pieces: int


class LandingArchive:
    """Restores archived CSV files once, then moves them into a landing directory on demand.

    ``landing_files`` has ``file_name``, ``arrived_at`` and ``header_line``. ``landing_lines`` has
    ``file_name``, ``line_id`` and ``line``. Each file is written by a single task, so oversized
    files are split into chunks to avoid skew. Chunks go in sibling directories and keep the
    original file name and header. Only the file listing is collected to the driver, as in any
    file scan. Files that match no feed are skipped, since their names may not be valid paths.
    """

    def __init__(
        self,
        landing_files: DataFrame,
        landing_lines: DataFrame,
        short_file_lines: int = SHORT_FILE_LINES,
    ):
        self._spark = landing_files.sparkSession
        self._root = new_scratch_path(self._spark)
        self._held = _plan_files(landing_files, landing_lines, short_file_lines)
        for chunk in range(max((file.pieces for file in self._held), default=1)):
            files.make_folder(self._spark, self._piece_folder(chunk))
        if self._held:
            _write_chunks(self._held, landing_lines, f"{self._root}/held")

    @property
    def landing_dir(self) -> str:
        """The glob path to pass to ingestion jobs."""
        return f"{files.escape_glob(self._root)}/landing/*"

    def deliver(self, arrived_before: datetime | None = None) -> str:
        """Deliver files that arrived before the cutoff (default: all). Return the landing path."""
        cutoff_micros = arrived_before.timestamp() * 1e6 if arrived_before else math.inf
        arrived_files = [
            file for file in self._held if file.arrival_micros < cutoff_micros
        ]
        self._held = [
            file for file in self._held if file.arrival_micros >= cutoff_micros
        ]
        targets = {
            f"file_piece={file.file_no}-{chunk}": f"{self._piece_folder(chunk)}/{file.file_name}"
            for file in arrived_files
            for chunk in range(file.pieces)
        }
        files.rename_part_files(self._spark, f"{self._root}/held", targets)
        return self.landing_dir

    def _piece_folder(self, chunk: int) -> str:
        return f"{self._root}/landing/piece-{chunk}"


def _plan_files(
    landing_files: DataFrame, lines_df: DataFrame, short_file_lines: int
) -> list[_PlannedFile]:
    feed_file_regex = f"(?s)^({'|'.join(feed.name for feed in FEEDS)}).*[.]csv\\z"
    file_stats = (
        landing_files.filter(F.col("file_name").rlike(feed_file_regex))
        .join(lines_df.groupBy("file_name").count(), "file_name", "left")
        .select(
            "file_name",
            "header_line",
            F.unix_micros("arrived_at"),
            F.zeroifnull("count"),
        )
        .collect()
    )
    if invalid_names := [name for name, *_ in file_stats if "/" in name]:
        raise ValueError(f"{invalid_names[0]!r} is not a bare file name")
    target_lines = sum(num_lines for *_, num_lines in file_stats) / (
        _CHUNKS_PER_TASK * get_shuffle_partitions(lines_df)
    )
    lines_per_chunk = max(target_lines, short_file_lines)
    return [
        _PlannedFile(
            file_no, *metadata, pieces=max(1, math.ceil(num_lines / lines_per_chunk))
        )
        for file_no, (*metadata, num_lines) in enumerate(file_stats)
    ]


def _write_chunks(
    planned_files: list[_PlannedFile], lines_df: DataFrame, output_dir: str
) -> None:
    manifest_df = lines_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([*map(vars, planned_files)])
    )
    headers_df = manifest_df.select(
        "file_no",
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
        F.col("header_line").alias("line"),
    )
    body_df = lookup_join(lines_df, manifest_df, "file_name", "inner")
    (
        union_all(
            [
                headers_df,
                body_df.withColumn("piece", F.pmod(F.xxhash64("line_id"), "pieces")),
            ]
        )
        .select(
            F.concat_ws("-", "file_no", "piece").alias("file_piece"), "line_id", "line"
        )
        .repartition(get_shuffle_partitions(lines_df), "file_piece")
        .sortWithinPartitions("file_piece", F.asc_nulls_first("line_id"))
        .drop("line_id")
        .write.partitionBy("file_piece")
        .option("maxRecordsPerFile", 0)
        .text(output_dir, compression="none")
    )
