"""Readers for CSV files in a landing directory. The directory path may be a glob pattern."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledger_lake.functions.dates import parse_day
from ledger_lake.functions.text import first_matching_label
from ledger_lake.sources import files
from ledger_lake.sources.catalog import Feed, to_ddl
from ledger_lake.sources.scratch import Scratch

Reader = DataFrameReader | DataStreamReader

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class CsvFiles:
    """CSV lines split into ``headers`` and ``body``. Both have ``path`` and ``line`` columns.

    The header is a file's first line, regardless of content. The body is all remaining lines,
    except those that are empty or contain only spaces.
    """

    headers: DataFrame
    body: DataFrame

    def rows(self, feed: Feed) -> DataFrame:
        """Parse each body line into a typed row with its ``source_file``.

        Missing, empty and malformed values become null, and extra fields are ignored.
        """
        parsed_df = self.body.select(parse_csv_line(feed).alias("cells"), "source_file")
        cells = F.col("cells")
        fields = [
            parse_cell(cells[name], dtype).alias(name)
            for name, dtype in feed.fields.items()
        ]
        return parsed_df.select(*fields, "source_file")


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips those over a week old.

    With ``batch_bytes``, a backlog is processed in micro-batches of whole files totaling about that
    size, so a failure repeats only one batch. Otherwise, all available files form a single batch.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def parse_csv_line(feed: Feed) -> Column:
    """Parse the ``line`` column into a struct of the feed's fields, all as strings."""
    return F.from_csv("line", to_ddl(dict.fromkeys(feed.fields, "string")))


def parse_cell(raw_value: Column, dtype: str) -> Column:
    """Cast a CSV value to its declared type, returning null if it is malformed.

    The CSV reader's own parsing is too lenient: it reads ``1984`` as a date and ``1,5`` as 15.
    """
    return parse_day(raw_value) if dtype == "date" else raw_value.try_cast(dtype)


def read_lines(
    reader: Reader, paths: str | list[str], feeds: Iterable[Feed]
) -> DataFrame:
    """Read the feeds' files as raw lines, headers included, with ``source_file`` and ``path``."""
    return _select_lines_with_metadata(
        reader.text(paths, pathGlobFilter=_build_feed_glob(feeds))
    )


@contextmanager
def split_files(lines_df: DataFrame) -> Iterator[CsvFiles]:
    """Split raw lines into headers and body. The input may be a streaming micro-batch.

    Tasks read their blocks sequentially, so each line has the same position in every scan. An
    initial scan finds the position of each file's first line without parsing anything.
    """
    spark = lines_df.sparkSession
    if spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None) is None:
        # Pin the scan partitioning, which otherwise changes as executors are added or removed.
        spark.conf.set(_MIN_SCAN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)

    def find_header_positions(raw_df: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
        indexed_df = raw_df.withColumn("position", F.monotonically_increasing_id())
        header_pos_df = (
            indexed_df.filter("in_first_block")
            .groupBy("path")
            .agg(F.min("position").alias("top"))
        )
        has_wildcard = F.bool_or(F.col("path").rlike(files.WILDCARD_PATTERN))
        return indexed_df, *scratch.keep_and_measure(header_pos_df, has_wildcard)

    with Scratch(spark) as scratch:
        indexed_df, header_pos_df, has_wildcard = find_header_positions(lines_df)
        if has_wildcard:
            # A wildcard in a path makes Spark 4.1's file stream reread the batch's other files.
            paths = [
                files.escape_glob(row.path)
                for row in header_pos_df.select("path").collect()
            ]
            indexed_df, header_pos_df, _ = find_header_positions(
                _select_lines_with_metadata(spark.read.text(paths))
            )
        # Safe to broadcast: one position per file is smaller than the scan's own file listing.
        header_pos_df = F.broadcast(
            header_pos_df.select(F.col("top").alias("position"))
        )
        headers_df, body_df = (
            indexed_df.join(header_pos_df, "position", how)
            for how in ("left_semi", "left_anti")
        )
        yield CsvFiles(headers_df, body_df.filter(F.trim("line") != ""))


def list_files(
    spark: SparkSession, landing_dir: str, feeds: Iterable[Feed]
) -> DataFrame:
    """Return the distinct ``file_name`` values of the feeds' files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        landing_dir, pathGlobFilter=_build_feed_glob(feeds)
    )
    return files_df.select(
        _url_decode_metadata("file_name").alias("file_name")
    ).distinct()


def feed_name(file_name: Column, feeds: Iterable[Feed]) -> Column:
    """Return the name of the feed that a file belongs to, matched by file name prefix."""
    return first_matching_label(
        (feed.name, file_name.startswith(feed.name)) for feed in feeds
    )


def _build_feed_glob(feeds: Iterable[Feed]) -> str:
    return "{" + ",".join(feed.file_pattern for feed in feeds) + "}"


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        _url_decode_metadata("file_name").alias("source_file"),
        _url_decode_metadata("file_path").alias("path"),
    )


def _url_decode_metadata(field_name: str) -> Column:
    # Spark percent-encodes file names but leaves plus signs unescaped.
    encoded = F.col(f"_metadata.{field_name}")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
