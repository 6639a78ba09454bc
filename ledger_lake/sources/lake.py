"""Access to data lake tables, organized by layer and name under one root directory."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.session import run_concurrently
from ledger_lake.sources import files
from ledger_lake.sources.catalog import (
    CONTROL,
    CORE_TABLES,
    LOAD,
    RELEASES,
    STAR_TABLES,
    Feed,
    TableSpec,
)
from ledger_lake.sources.tables import DEFAULT_BUCKETS, LoadLog, Table

# Directory of "<version>-<release_dir>" marker files, one per star schema publication.
PUBLICATIONS = "_published"

_STAR_TABLE_IDS = {(spec.layer, spec.name) for spec in STAR_TABLES}


@dataclass(frozen=True)
class Lake:
    """Tables at ``<root>/<layer>/<name>``. Published star schemas use their release directory.

    ``on_write`` is called after each table write, for instance to refresh a catalog.
    ``parallel`` lets a job write independent tables concurrently.
    ``buckets`` is the bucket count for hash-partitioned tables. Changing any row rewrites its
    entire bucket, so aim for a few hundred megabytes per bucket.
    """

    spark: SparkSession
    root: str
    on_write: Callable[[TableSpec], None] | None = None
    parallel: bool = True
    buckets: int = DEFAULT_BUCKETS

    def path(self, layer: str, name: str) -> str:
        """Return a table's directory."""
        return f"{self.root}/{layer}/{name}"

    def progress_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint directory."""
        return self.path(CONTROL, f"progress/{job_name}")

    def publications(self) -> list[tuple[int, Self]]:
        """Return each publication's version number and the lake that holds its star schema."""
        markers = files.children(self.spark, self.path(RELEASES, PUBLICATIONS))
        return [
            (int(version), replace(self, root=self.path(RELEASES, release_dir)))
            for version, release_dir in (marker.split("-") for marker in markers)
        ]

    def star_home(self) -> Self:
        """Return the lake with the current star schema: the latest release, or else this lake."""
        return next((release for _, release in reversed(self.publications())), self)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec."""
        if LOAD in spec.partition_by:
            return self.log(spec)
        lake = self.star_home() if (spec.layer, spec.name) in _STAR_TABLE_IDS else self
        path = lake.path(spec.layer, spec.name)
        return Table(self.spark, path, spec, self.on_write, self.buckets)

    def log(self, spec: TableSpec) -> LoadLog:
        """Return the load-partitioned table for a spec."""
        return LoadLog(
            self.spark, self.path(spec.layer, spec.name), spec, self.on_write
        )

    def staged(self, feed: Feed) -> DataFrame:
        """Read all staged rows of a feed, including lineage columns."""
        return self.log(feed.staging).read().select(*feed.staged_columns)

    def save(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with the DataFrame's data and schema, then read it back."""
        table = self.table(
            TableSpec(layer, name, dict(df.dtypes), partition_by, bucket_by)
        )
        table.overwrite(df)
        return table.read()

    def open(self, layer: str, name: str) -> DataFrame:
        """Read any table by layer and name, merging the schemas of its files."""
        for spec in CORE_TABLES:
            if (spec.layer, spec.name) == (layer, name):
                return self.table(spec).as_stored().read()
        return self.spark.read.parquet(
            files.escape_glob(self.path(layer, name)), mergeSchema=True
        )

    def write_all(self, writes: Iterable[Callable[[], object]]) -> list:
        """Run independent writes and return their results in input order."""
        return (
            run_concurrently(self.spark, writes)
            if self.parallel
            else [write() for write in writes]
        )
