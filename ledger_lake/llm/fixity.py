"""Audit the fixity (integrity) of replicated WARC archives using Merkle trees.

Each archive has one tree, whose leaves hash the records as stored. The next level hashes, in order,
the records that start in each 64 KiB range of the file, and each higher level combines 32 ranges
from the level below, up to a root that spans 2 GiB. Ranges are fixed by offset, so a record with
corrupt boundaries affects only its own branch. Each replica is read once, wherever it is stored.
After that only the trees are compared, descending only into nodes that differ.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_lake.llm.warc import split_records
from ledger_lake.sources import files
from ledger_lake.sources.scratch import materialize

# Per-level right shift from a node's position to its parent's. A record's position is its offset.
_SHIFTS = (16, 5, 5, 5)
ROOT_LEVEL = len(_SHIFTS)

_NODE_SCHEMA = "archive string, position bigint, length bigint, digest binary"
_RECORD_SCHEMA = f"{_NODE_SCHEMA}, target_uri string"


@dataclass(frozen=True)
class MerkleTrees:
    """The Merkle trees of one replica's archives, stored in a folder with one table per level."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, archives: DataFrame, folder: str) -> Self:
        """Build trees from rows of ``archive`` name and ``content``, writing them to a new folder.

        Rows with a null name cannot be matched and are skipped. Null content is treated as an empty
        file. Duplicate rows count once, and different contents under one name all go into its tree.
        """
        trees = cls(archives.sparkSession, folder)
        named_archives = archives.select("archive", "content").filter(
            F.col("archive").isNotNull()
        )
        named_archives.mapInArrow(_hash_records, _RECORD_SCHEMA).write.parquet(
            trees._path(0)
        )
        for level in range(ROOT_LEVEL):
            _build_parent_nodes(trees.level(level), level).write.parquet(
                trees._path(level + 1)
            )
        return trees

    def level(self, level: int) -> DataFrame:
        """Read the nodes of one level, from the records at 0 to the roots at ``ROOT_LEVEL``."""
        reader = self.spark.read.schema(_NODE_SCHEMA if level else _RECORD_SCHEMA)
        return reader.parquet(files.escape_glob(self._path(level)))

    def _path(self, level: int) -> str:
        return f"{self.folder}/level_{level}"


def audit_replica(trusted: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Compare a replica against the trusted copy and report the differences.

    Returns ``archive``, ``offset``, ``length``, ``target_uri`` and ``status``. An archive whose
    roots match gets one ``intact`` row covering all its bytes. Otherwise, a mismatched trusted
    record is ``moved`` if the replica has it at another offset, ``altered`` if different bytes
    start at its offset, and ``missing`` if neither applies. Records found only in the replica are
    ``unexpected``. Intact records of a corrupt archive are omitted, and empty input gives no rows.
    """

    def union_level(level: int) -> DataFrame:
        trusted_nodes = trusted.level(level)
        replica_nodes = replica.level(level)
        return trusted_nodes.withColumn("trusted", F.lit(True)).union(
            replica_nodes.select("*", F.lit(False))
        )

    mismatches = _find_unmatched_nodes(union_level(ROOT_LEVEL))
    intact = trusted.level(ROOT_LEVEL).join(mismatches, "archive", "left_anti")
    for level in reversed(range(ROOT_LEVEL)):
        mismatched_parents = materialize(
            mismatches.select("archive", F.col("position").alias("parent"))
        )
        children = union_level(level).withColumn("parent", _parent_position(level))
        mismatches = _find_unmatched_nodes(
            children.join(mismatched_parents, ["archive", "parent"], "left_semi")
        )

    findings = _classify_mismatches(mismatches).unionByName(
        intact.withColumn("status", F.lit("intact")), allowMissingColumns=True
    )
    offset = F.col("position").alias("offset")
    return findings.select("archive", offset, "length", "target_uri", "status")


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content_scalar in zip(batch["archive"], batch["content"]):
            content = content_scalar.as_py() or b""
            view, records = memoryview(content), list(split_records(content))
            yield pa.record_batch(
                {
                    "archive": pa.repeat(name, len(records)),
                    "position": [start for start, _, _ in records],
                    "length": [end - start for start, end, _ in records],
                    "digest": [
                        hashlib.sha256(view[start:end]).digest()
                        for start, end, _ in records
                    ],
                    "target_uri": pa.array([uri for _, _, uri in records], pa.string()),
                }
            )


def _parent_position(level: int) -> Column:
    return F.shiftright("position", _SHIFTS[level])


def _build_parent_nodes(nodes: DataFrame, level: int) -> DataFrame:
    """Hash the children of each parent in order, including their level and positions."""

    def serialise_child(child: Column) -> Column:
        return F.concat_ws(":", F.lit(level), child["position"], F.hex(child["digest"]))

    children = F.sort_array(F.collect_set(F.struct("position", "digest", "length")))
    by_parent = nodes.groupBy("archive", _parent_position(level).alias("position"))
    return by_parent.agg(children.alias("children")).select(
        "archive",
        "position",
        F.aggregate(
            "children.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("length"),
        F.unhex(
            F.sha2(F.array_join(F.transform("children", serialise_child), ","), 256)
        ).alias("digest"),
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes present in either the trusted copy or the replica, but not both."""
    presence = nodes.groupBy(*nodes.drop("trusted").columns).agg(
        F.bool_or("trusted").alias("trusted"),
        F.bool_or(~F.col("trusted")).alias("replicated"),
    )
    return presence.filter(F.col("trusted") != F.col("replicated")).drop("replicated")


def _classify_mismatches(records: DataFrame) -> DataFrame:
    def exists_on_both_sides(*keys: str) -> Column:
        window = Window.partitionBy("archive", *keys)
        return F.max("trusted").over(window) != F.min("trusted").over(window)

    status = (
        F.when(F.col("moved"), "moved")
        .when(exists_on_both_sides("position", "moved"), "altered")
        .when(F.col("trusted"), "missing")
        .otherwise("unexpected")
    )
    classified = records.repartition("archive").withColumn(
        "moved", exists_on_both_sides("digest")
    )
    classified = classified.withColumn("status", status)
    return classified.filter(F.col("trusted") | (F.col("status") == "unexpected"))
