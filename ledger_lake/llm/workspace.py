"""Scratch space and session settings for jobs whose intermediate data is as large as the corpus."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledger_lake.session import tune_session
from ledger_lake.sources.scratch import Scratch

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be megabytes in size, and readers and writers buffer a whole row group in memory.
_SMALL_ROW_GROUPS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def tune_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and cap the Arrow batch size for long texts unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 << 20))
    return tune_session(spark)


class Workspace(Scratch):
    """A scratch directory for a multi-step job that materialises the output of each step.

    No step needs an earlier step's shuffle files, so while the workspace is open Spark deletes them
    as each step ends. The job then needs disk space for its largest step, not all steps combined.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**_SMALL_ROW_GROUPS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        self._releases_shuffles = (
            self._spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if self._releases_shuffles:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        if self._releases_shuffles:
            self._spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        super().__exit__(*exc_info)
