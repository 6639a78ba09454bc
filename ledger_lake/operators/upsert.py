"""Versioned upserts into stored tables.

An update replaces an existing row only if its version is greater, so batches are idempotent and can
arrive in any order. An existing row with a null version, as written by a full rebuild, is replaced
by any update.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.text import first_matching_label
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import (
    fits_broadcast,
    filter_by_keys,
    bloom_split_by_keys,
)
from ledger_lake.sources.tables import Table

VERSION = "version"


def filter_newer_updates(
    table: Table, updates: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the updates that have a new key or are newer than the stored row.

    ``updates`` has one row per key, and ``keys`` is a materialized copy of its key column.
    """
    (key,) = keys.columns
    stored = filter_by_keys(
        table.read_or_empty().select(key, F.col(VERSION).alias("_stored")), keys
    )
    is_newer = F.col("_stored").isNull() | (F.col(VERSION) > F.col("_stored"))
    return updates.join(stored, key, "left").filter(is_newer).drop("_stored")


def put_in_buckets(
    table: Table,
    rows: DataFrame,
    buckets: Collection[str],
    replacing: DataFrame | None = None,
) -> None:
    """Upsert rows into ``buckets``, replacing the keys in ``replacing`` (by default, their own)."""
    key = table.spec.bucket_by
    replacing = rows if replacing is None else replacing
    retained = table.read_or_empty(buckets).join(
        replacing.select(key), key, "left_anti"
    )
    table.replace_partitions(
        retained.unionByName(rows.select(*retained.columns)), buckets
    )


def find_existing_rows(table: Table, snapshot: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows in a partitioned table's ``snapshot`` that match the materialized ``keys``.

    Scans the key column first to find the matching partitions, then reads full rows only there.
    """
    key_locations = filter_by_keys(
        snapshot.select(*keys.columns, *table.spec.partition_by), keys
    )
    return filter_by_keys(
        snapshot.filter(table.in_partitions(table.partitions_of(key_locations))), keys
    )


def compute_upsert_changes(
    updates: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the updates to apply, plus the superseded existing rows flagged as ``outgoing``.

    An update may move a row to another partition. If an interrupted run left the row in both
    partitions, the stale copy is also flagged as outgoing.
    """
    candidates = union_all(
        [
            updates.withColumn("outgoing", F.lit(False)),
            existing.withColumn("outgoing", F.lit(True)),
        ]
    )
    newest_first = Window.partitionBy(key).orderBy(
        F.desc_nulls_last(VERSION), F.desc("outgoing")
    )
    flagged = candidates.withColumn("_wins", F.row_number().over(newest_first) == 1)
    return flagged.filter(F.col("_wins") != F.col("outgoing")).drop("_wins")


def replace_rows(
    table: Table,
    snapshot: DataFrame,
    outgoing: DataFrame,
    incoming: DataFrame,
    partitions: Collection[str],
    update_fn: Callable[[DataFrame], DataFrame] | None = None,
    update_keys: DataFrame | None = None,
) -> None:
    """Rewrite the given partitions from a table's ``snapshot`` without scanning the others.

    ``outgoing`` identifies rows to delete by key and partition; ``incoming`` holds full rows to
    insert. In the same write, ``update_fn`` may modify retained rows with a key in ``update_keys``.
    """
    if not partitions:
        return

    def apply_changes(rows: DataFrame) -> DataFrame:
        retained = rows.join(outgoing, outgoing.columns, "left_anti")
        retained = update_fn(retained) if update_fn else retained
        return retained.unionByName(incoming.select(*retained.columns))

    keys = outgoing.drop(*table.spec.partition_by)
    keys = keys.union(update_keys.select(*keys.columns)) if update_fn else keys
    rewrite_rows(
        table,
        snapshot.filter(table.in_partitions(partitions)),
        keys,
        apply_changes,
        partitions,
    )


def rewrite_rows(
    table: Table,
    rows: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    partitions: Collection[str],
) -> None:
    """Overwrite the given partitions with the result of applying ``transform`` to their ``rows``.

    ``transform`` must not modify rows whose key is not in ``keys``. For large tables, those rows
    are copied without a shuffle, and the rest are written to a separate file in each partition.
    """
    if fits_broadcast(rows):
        table.replace_partitions(transform(rows), partitions)
        return
    candidates, unmatched = bloom_split_by_keys(rows, keys)
    changed = (
        transform(candidates)
        .select(*table.spec.columns)
        .hint("rebalance", *table.spec.partition_by)
    )
    unchanged = unmatched.select(*table.spec.columns)
    table.replace_partitions(unchanged.union(changed), partitions, rebalance=False)


def classify_changes(
    before: DataFrame, after: DataFrame, key: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``change`` type and a struct of ``previous`` values to each row of ``after``.

    A row is ``inserted``, ``moved`` (changed in ``partition_cols``), ``updated`` or ``unchanged``.
    """
    value_cols = [name for name in after.columns if name != key]
    previous_rows = before.select(key, F.struct(*value_cols).alias("previous"))
    if (
        fits_broadcast(before)
        or before.schema[key].dataType != after.schema[key].dataType
    ):
        joined = after.join(previous_rows, key, "left")
    else:
        candidates, new_rows = bloom_split_by_keys(after, before.select(key))
        joined = union_all([candidates.join(previous_rows, key, "left"), new_rows])
    previous = F.col("previous")
    change_type = first_matching_label(
        [
            ("inserted", previous.isNull()),
            *(
                ("moved", ~previous[name].eqNullSafe(F.col(name)))
                for name in partition_cols
            ),
            ("updated", previous != F.struct(*value_cols)),
        ],
        otherwise="unchanged",
    )
    return joined.select(*after.columns, change_type.alias("change"), previous)
