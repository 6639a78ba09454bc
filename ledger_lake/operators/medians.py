"""Exact per-group medians for skewed data with many small groups and a few very large ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.operators.lookup import lookup_join
from ledger_lake.operators.running import percentile_position, add_running_totals
from ledger_lake.sources.scratch import materialize

# Groups with up to this many rows are sorted in a single task.
ROWS_PER_TASK = 100_000

# Takes a DataFrame, grouping columns, a value column and an output column name. Adds the group's
# median under that name, along with ``group_size``.
AddMedian = Callable[[DataFrame, Sequence[str], str, str], DataFrame]


def split_by_group_size(
    rows: DataFrame, group: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> list[tuple[DataFrame, AddMedian]]:
    """Split rows into small and large groups, pairing each subset with a suitable median function.

    The median of n values is the one at position ``ceil(n / 2)``. Group keys and values must not
    be null.
    """
    rows = materialize(rows)
    group_sizes = rows.groupBy(*group).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > rows_per_task).select(*group)
    )
    if large_groups.isEmpty():
        return [(rows, _median_within_task)]
    return [
        (lookup_join(rows, large_groups, group, "left_anti"), _median_within_task),
        (lookup_join(rows, large_groups, group, "left_semi"), _median_across_tasks),
    ]


def _median_within_task(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_size = F.count("*").over(full_window)
    is_median = F.row_number().over(window) == percentile_position(group_size, 50)
    marked = rows.withColumns(
        {name: F.when(is_median, F.col(value)), "group_size": group_size}
    )
    return marked.withColumn(name, F.max(name).over(full_window))


def _median_across_tasks(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    value_counts = add_running_totals(
        rows.groupBy(*group, value).count(), group, [value], ["count"]
    )
    at_or_above_median = F.col("running_count") >= percentile_position(
        F.col("total_count"), 50
    )
    medians = (
        value_counts.filter(at_or_above_median)
        .groupBy(*group)
        .agg(F.min(value).alias(name), F.max("total_count").alias("group_size"))
    )
    return lookup_join(rows.drop("group_size"), materialize(medians), group, "inner")
