"""Distributed running totals, which also give exact ranks, for groups of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions import money
from ledger_lake.operators.frames import get_shuffle_partitions
from ledger_lake.sources.scratch import materialize


def add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<m>`` and the group total ``total_<m>`` for each measure.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    on ``(group, order_by)`` into evenly sized blocks, each block is summed locally, and the sums of
    the group's other blocks are added afterwards. Rows that tie on ``order_by`` share a block, so
    it should end with a unique column. Measures must not be null.
    """
    # Range boundaries are sampled, so materialize the blocks before two plans depend on them.
    blocks = materialize(
        rows.repartitionByRange(*group, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_window = Window.partitionBy("_block", *group).orderBy(*order_by)
    frames = {
        "running": block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    local_sums = blocks.repartitionById(
        get_shuffle_partitions(rows), "_block"
    ).withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(frame)
            for name in measures
            for prefix, frame in frames.items()
        }
    )

    # Only a block's first and last groups can span blocks, so this has at most two rows per block.
    offsets = F.broadcast(_compute_block_offsets(blocks, group, measures))
    predicates = (
        F.col(name).eqNullSafe(F.col(f"_part.{name}")) for name in ("_block", *group)
    )
    joined = local_sums.join(offsets, reduce(and_, predicates), "left")

    dtypes = dict(rows.dtypes)
    sum_cols = []
    for name in measures:
        add = money.add if dtypes[name] == money.MONEY_TYPE else Column.__add__
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        running_with_offset = add(F.col(f"_before_{name}"), F.col(running_col))
        sum_cols += [
            F.coalesce(running_with_offset, running_col).alias(running_col),
            F.coalesce(f"_overall_{name}", total_col).alias(total_col),
        ]
    return joined.select(*rows.columns, *sum_cols)


def percentile_position(size: Column, percent: int) -> Column:
    """Return the nearest-rank position, ``ceil(size * percent / 100)``, in integer arithmetic."""
    return F.call_function("div", size * percent + 99, F.lit(100))


def _compute_block_offsets(
    blocks: DataFrame, group: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each block of a multi-block group, sum the preceding blocks and the whole group."""
    block_sums = blocks.groupBy("_block", *group).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    window = Window.partitionBy(*group).orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_sums.select(
        F.struct("_block", *group).alias("_part"),
        F.count("*").over(full_window).alias("_parts"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"_overall_{name}") for name in measures),
    ).filter(F.col("_parts") > 1)
