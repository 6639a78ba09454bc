"""Detection of schema drift between landing file headers and the declared fields.

Ingestion maps fields by position and ignores the header, so a source system that reorders its
columns would silently corrupt staging.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.functions.text import first_matching_label
from ledger_lake.sources.catalog import FEEDS, Feed
from ledger_lake.sources.landing import feed_name, read_lines, split_files
from ledger_lake.sources.scratch import materialize


def header_drift(
    spark: SparkSession, landing_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one row per file and mismatched header ``position``, with the file's row count.

    ``drift`` is ``missing``, ``moved`` (a declared field is in a different position), ``added`` or
    ``renamed``. The comparison ignores case, quotes and surrounding spaces.
    """
    with split_files(read_lines(spark.read, landing_dir, feeds)) as csv:
        files = materialize(
            csv.headers.join(csv.body.groupBy("path").count(), "path", "left")
            .groupBy("source_file", F.col("line").alias("header"))
            .agg(F.sum(F.zeroifnull("count")).alias("row_count"))
            .withColumn("feed", feed_name(F.col("source_file"), feeds))
        )

    declared_fields = F.coalesce(
        *(F.when(F.col("feed") == feed.name, F.lit([*feed.fields])) for feed in feeds)
    )
    header_fields = F.transform(
        F.split(F.lower("header"), ","), lambda name: F.btrim(name, F.lit(' "'))
    )
    field_pairs = F.posexplode(
        F.arrays_zip(declared_fields.alias("declared"), header_fields.alias("found"))
    )
    declared = F.col("place.declared")
    found = F.col("place.found")
    drift = first_matching_label(
        [
            ("missing", found.isNull()),
            ("moved", F.array_contains(declared_fields, found)),
            ("added", declared.isNull()),
        ],
        otherwise="renamed",
    )
    return (
        files.select("*", field_pairs.alias("index", "place"))
        .filter(~declared.eqNullSafe(found))
        .withColumns({"position": F.col("index") + 1, "drift": drift})
        .select(
            "feed", "source_file", "position", declared, found, "drift", "row_count"
        )
    )
