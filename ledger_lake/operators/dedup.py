"""Deduplication and top-N selection for high-cardinality keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledger_lake.operators.lookup import fits_broadcast, bloom_split_by_hash


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit that also runs before the shuffle, so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``by`` values for each key, ranking nulls lowest."""
    order_by = [F.desc_nulls_last(name) for name in by]
    top_rows = top_n_per_group(
        _with_hash(rows, key), ["_hash", *key], order_by, 1, "_place"
    )
    return top_rows.drop("_hash", "_place")


def reduce_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    **extra_cols: Column
) -> DataFrame:
    """Apply ``reducer`` while avoiding a sort or shuffle of rows with a unique key.

    ``reducer`` must process each key independently and return unique rows unchanged, apart from
    adding ``extra_cols``. For large tables, it only receives the duplicate candidates, which are
    found by counting key hashes.
    """
    if fits_broadcast(rows):
        return reducer(rows)
    candidates, unique_rows = split_duplicate_candidates(rows, key)
    return reducer(candidates).unionByName(unique_rows.withColumns(extra_cols))


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], min_count: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Split rows map-side into those whose key may have at least ``min_count`` rows and the rest.

    Only the key hashes are shuffled. All rows with the same key end up in the same output.
    """
    key_hash = F.xxhash64(*key)
    counts = rows.groupBy(key_hash.alias("_hash")).count()
    return bloom_split_by_hash(
        rows, key_hash, counts.filter(F.col("count") >= min_count).select("_hash")
    )


def group_by_hashed_key(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by hash and key to speed up sort-based aggregates (min or max of strings or structs).

    The result has an extra ``_hash`` column.
    """
    return _with_hash(rows, key).groupBy("_hash", *key)


def _with_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    # Sorting is fastest when prefixes differ. Sequential ids share a prefix; their hashes do not.
    return rows.withColumn("_hash", F.hash(*key))
