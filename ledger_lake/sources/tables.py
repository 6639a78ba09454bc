"""Tables stored as plain Parquet directories with a declared schema, readable by any Spark job."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledger_lake.errors import IncompleteTableError
from ledger_lake.sources import files
from ledger_lake.sources.catalog import LOAD, TableSpec, to_ddl

DEFAULT_BUCKETS = 8

# Buckets are named like "3-of-8", so the bucket count can be read from the directory names.
_BUCKET, _OF = "bucket", "-of-"
# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Batch and streaming readers ignore directories whose names start with an underscore.
_INCOMPLETE_MARKER = "_unfinished"


@dataclass(frozen=True)
class Table:
    """A table that is written in full and can then be updated partition by partition.

    Buckets are treated as partitions. A full overwrite uses ``buckets`` as the bucket count; all
    other writes keep the existing table's count.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    on_write: Callable[[TableSpec], None] | None = None
    buckets: int = DEFAULT_BUCKETS

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given top-level partitions.

        Raises if the last overwrite did not finish, to avoid silently returning partial data.
        """
        if not self.is_complete():
            raise IncompleteTableError(
                f"{self.path} is missing or was not completely written"
            )
        return self._scan(partitions)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last overwrite finished, based on the ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read_or_empty(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read(partitions) if self.exists() else self._empty()

    def as_stored(self) -> Self:
        """Return the table with any extra columns found in its files, so rewrites preserve them."""
        reader = self.spark.read.option("mergeSchema", "true")
        try:
            stored_dtypes = (
                reader.parquet(files.escape_glob(self.path)).dtypes
                if self.exists()
                else []
            )
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self
        extra_cols = {
            name: dtype
            for name, dtype in stored_dtypes
            if name not in self._layout().columns
        }
        return replace(self, spec=self.spec.with_columns(**extra_cols))

    def stored_buckets(self) -> int:
        """Return the stored bucket count, or the configured count if no buckets exist."""
        bucket_dirs = (
            name for name in files.children(self.spark, self.path) if _OF in name
        )
        return next((int(name.partition(_OF)[2]) for name in bucket_dirs), self.buckets)

    def partition(self) -> Column:
        """Return each row's partition name: its partition values joined with slashes."""
        if self.spec.bucket_by:
            return self._bucket(self.stored_buckets())
        return _partition_name(*self.spec.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the rows' sorted partition names. Collects one short string per partition."""
        return sorted(
            row[0] for row in df.select(self.partition()).distinct().collect()
        )

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a filter for the given partitions. Enables partition pruning except for buckets."""
        return self.partition().isin(list(partitions))

    def data_files(self) -> DataFrame:
        """List the ``path``, ``length`` and partition values of each data file."""
        files_df = self.spark.read.load(files.escape_glob(self.path), "binaryFile")
        partition_cols = {
            name: (F.col(name) if name in files_df.columns else F.lit(None)).cast(dtype)
            for name, dtype in self.spec.columns.items()
            if name in self.spec.partition_by
        }
        return files_df.withColumns(partition_cols).select(
            "path", "length", *partition_cols
        )

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> int:
        """Overwrite the table's data and schema, and return the number of rows written.

        Existing data is deleted first, so use this only for data that can be recomputed from
        another source. Without ``rebalance``, output files follow the DataFrame's partitioning.
        """
        return self._write(df, F.count("*"), rebalance=rebalance)

    def append(self, df: DataFrame, rebalance: bool = True) -> int:
        """Append rows as new files and return the number of rows written."""
        return self._write(df, F.count("*"), mode="append", rebalance=rebalance)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions, plus any others that ``df`` has rows for.

        Dynamic partition overwrite swaps directories only after every task has succeeded, so
        ``df`` may read from the table itself and a failed write leaves the table unchanged. Listed
        partitions that receive no rows are dropped.
        """
        partitions_metric = F.collect_set(self.partition())
        written_partitions = self._write(
            df, partitions_metric, dynamic=True, rebalance=rebalance
        )
        for stale_partition in sorted(set(partitions) - set(written_partitions)):
            self._empty_partition(stale_partition)

    def _empty_partition(self, partition: str) -> None:
        """Overwrite one partition with no rows, which removes its directory."""
        columns = [f"`{name}`" for name in self._layout().partition_by]
        values = {
            f"at{i}": value
            for i, value in enumerate(partition.split("/", len(columns) - 1))
        }
        partition_spec = ", ".join(
            (
                f"{column} = NULL"
                if value == _NULL_PARTITION
                else f"{column} = {{{placeholder}}}"
            )
            for column, (placeholder, value) in zip(columns, values.items())
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) "
            f"SELECT * EXCEPT ({', '.join(columns)}) FROM {{nothing}}",
            table=self._relation(),
            nothing=replace(self, spec=self._layout())._empty(),
            **values,
        )

    def _layout(self) -> TableSpec:
        """Return the spec of the physical layout, in which the bucket is a partition column."""
        if not self.spec.bucket_by:
            return self.spec
        return replace(
            self.spec.with_columns(**{_BUCKET: "string"}), partition_by=(_BUCKET,)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat_ws(
            _OF,
            F.pmod(F.xxhash64(self.spec.bucket_by), F.lit(num_buckets)),
            F.lit(num_buckets),
        )

    def _relation(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._layout().columns)).parquet(
            files.escape_glob(self.path)
        )

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        df = self._relation()
        if partitions is not None:
            df = df.filter(
                _partition_name(self._layout().partition_by[0]).isin([*partitions])
            )
        return df.select(*self.spec.columns)

    def _empty(self) -> DataFrame:
        columns = self.spec.columns.items()
        typed_nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns
        )
        return self.spark.sql(f"SELECT {typed_nulls} WHERE false")

    def _write(
        self,
        df: DataFrame,
        metric: Column,
        mode: str = "overwrite",
        dynamic: bool = False,
        rebalance: bool = True,
    ):
        """Write the declared columns and return an aggregate metric over the written rows."""
        df = df.select(*self.spec.columns)
        partition_cols = self._layout().partition_by
        if dict(df.dtypes) != self.spec.columns:
            raise TypeError(
                f"{self.spec.name} takes {self.spec.columns}, not {dict(df.dtypes)}"
            )
        if self.spec.bucket_by:
            num_buckets = (
                self.stored_buckets() if dynamic or mode == "append" else self.buckets
            )
            df = df.withColumn(_BUCKET, self._bucket(num_buckets))
        if partition_cols and rebalance:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)

        observation = Observation()
        writer = df.observe(observation, metric.alias("value")).write.mode(mode)
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**files.PARQUET_OPTIONS).partitionBy(*partition_cols).parquet(
            self.path
        )
        self._announce()
        return observation.get["value"]

    def _announce(self) -> None:
        if self.on_write:
            self.on_write(self.spec)


class LoadLog(Table):
    """A table with one partition per load.

    Each load has a unique ID. A job that derives the ID from its checkpoint is therefore
    idempotent: it can be retried at any point without duplicating rows.
    """

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all loads, or only the given ones. The result is empty before the first load."""
        return self._scan(partitions) if self.exists() else self._empty()

    def read_load(self, load_id: str) -> DataFrame:
        """Read one load without listing the others. The result is empty if it does not exist."""
        return replace(self, path=self._folder(load_id)).read().drop(LOAD)

    def loads(self) -> list[str]:
        """Return the load IDs in ascending order."""
        prefix = f"{LOAD}="
        dir_names = files.children(self.spark, self.path)
        return [
            name.removeprefix(prefix) for name in dir_names if name.startswith(prefix)
        ]

    def write_load(self, load_id: str, df: DataFrame) -> int:
        """Write or overwrite a load and return the number of rows written."""
        row_count = self._one_load(self._folder(load_id)).overwrite(df)
        self._announce()
        return row_count

    def add_load(self, load_id: str, df: DataFrame, rebalance: bool = True) -> int:
        """Write a load unless it already exists, and return the number of rows added.

        The load is committed atomically and never rewritten, so a file stream over the table sees
        each row exactly once.
        """
        if files.exists(self.spark, self._folder(load_id)):
            return 0
        temp_table = self._one_load(f"{self.path}/{_INCOMPLETE_MARKER}/{load_id}")
        row_count = temp_table.overwrite(df, rebalance)
        files.move(self.spark, temp_table.path, self._folder(load_id))
        self._announce()
        return row_count

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/{LOAD}={load_id}"

    def _one_load(self, path: str) -> Table:
        columns = {
            name: dtype for name, dtype in self.spec.columns.items() if name != LOAD
        }
        spec = replace(
            self.spec, columns=columns, partition_by=self.spec.partition_by[1:]
        )
        return Table(self.spark, path, spec)


def _partition_name(*columns: str) -> Column:
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        for name in columns
    )
    return F.concat_ws("/", *values)
