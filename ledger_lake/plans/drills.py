"""Recovery drills: inject a failure midway through a job, rerun it, and compare control totals."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.money import MONEY_TYPE, total
from ledger_lake.operators.frames import union_all
from ledger_lake.sources.catalog import CORE_TABLES, TableSpec
from ledger_lake.sources.lake import Lake


class DrillStop(RuntimeError):
    """Raised to simulate a job failure during a recovery drill."""


def with_injected_failures(lake: Lake, layers: Iterable[str]) -> Lake:
    """Return a copy of the lake that fails right after the first table write in each given layer.

    At that point the table has its new rows, but progress is unrecorded and later writes are pending.
    """
    pending_layers = set(layers)

    def inject_failure(spec: TableSpec) -> None:
        if spec.layer in pending_layers:
            pending_layers.remove(spec.layer)
            raise DrillStop(f"stopped on purpose after writing {spec.name}")

    return replace(lake, on_write=inject_failure, parallel=False)


@contextmanager
def surviving_the_stop() -> Iterator[None]:
    """Suppress only :class:`DrillStop`, including when a streaming query wraps it."""
    try:
        yield
    except DrillStop:
        pass
    except StreamingQueryException as exc:
        if DrillStop.__name__ not in str(exc):
            raise


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return the row count and monetary total, if any, of each staging, cleansed and star table."""

    def compute_table_totals(spec: TableSpec) -> DataFrame:
        money_totals = [
            total(name)
            for name, data_type in spec.columns.items()
            if data_type == MONEY_TYPE
        ]
        return (
            lake.table(spec)
            .read()
            .agg(
                F.lit(spec.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.coalesce(*money_totals, F.lit(None).cast(MONEY_TYPE)).alias(
                    "money_total"
                ),
            )
        )

    return union_all(map(compute_table_totals, CORE_TABLES))
