"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there. Unlike cached blocks, the files survive executor
loss, and they give the planner accurate size statistics for downstream joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledger_lake.errors import LakeError
from ledger_lake.sources import files

_result_scopes: list["Scratch"] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-lake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, grouped by application ID for later cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/ledger-lake-{app_id}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files outlive this call."""
    scratch = _result_scopes[-1] if _result_scopes else Scratch(df.sparkSession)
    return scratch.keep(df)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Store results materialized by any thread in one new directory, and delete it on exit.

    Wrap a whole job in this only if the DataFrames it returns are not read afterwards.
    """
    with Scratch(spark) as scratch:
        _result_scopes.append(scratch)
        try:
            yield
        finally:
            _result_scopes.remove(scratch)


class Scratch:
    """A new directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**files.PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`keep`, but also return an aggregate metric without an extra scan."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, metric.alias("value")))
        return materialized_df, observation.get["value"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, hadoop_path = files.resolve_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
