"""Skew-tolerant many-to-one joins that avoid broadcasting large tables."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.frames import get_shuffle_partitions

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# A key is hot if its rows exceed one slice (an equal share of all rows). Keys are counted in at
# most 2^18 hash buckets, so counting needs only a small shuffle regardless of key cardinality.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 1 << 14
_BUCKETS_PER_SLICE = 16

# Maximum Bloom filter size in 64-bit words, enough for about ten million keys.
_SIEVE_WORDS = 1 << 21

# A tile is the shuffle partition that one task joins and writes. Each group of output partitions
# needs _ROWS_PER_TABLE_ROW rows per row of its lookup table replica, which bounds both the number
# of replicas and each task's share of the table.
_ROWS_PER_TILE = 1_500_000
_ROWS_PER_TABLE_ROW = 2
# File budget per output partition: _FILES_PER_FOLDER, plus one for every _ROWS_PER_FILE rows.
_FILES_PER_FOLDER = 6
_ROWS_PER_FILE = 100_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with one or a few rows per key.

    The table is broadcast if its combined inputs fit the session's broadcast threshold. Otherwise
    both sides are shuffled and hot keys, including null, are salted. Join keys must have the same
    types on both sides. ``condition`` is an extra join predicate; each column it references must
    exist on only one side. ``spread_by`` lists the columns hashed into the salt, which should vary
    within a hot key. It defaults to the first non-key column, which is usually an id.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SUPPORTED_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    _require_same_types(rows, table, keys)
    if fits_broadcast(table):
        table = F.broadcast(table)
    else:
        rows, table = _salt_hot_keys(
            rows, table, keys, spread_by or rows.drop(*keys).columns[:1]
        )
        keys.append("_salt")

    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    )
    return joined.drop("_salt", *key_aliases.values())


def clustered_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, partition_col: str
) -> DataFrame:
    """Run a left :func:`lookup_join` on a large table, clustering the result by ``partition_col``.

    A single shuffle does both. Output partitions are grouped, each group gets a replica of the
    table, and the salted key splits each group into shuffle partitions (tiles). If that would
    produce too many small files, the rows are joined first and rebalanced afterwards. Both sides
    are counted up front, so they should be materialized.
    """
    _require_same_types(rows, table, [key])
    partition_hash = F.xxhash64(partition_col)
    row_counts = dict(rows.groupBy(partition_hash).count().collect())
    assignments = _assign_partition_ranges(
        row_counts, table.count(), get_shuffle_partitions(rows)
    )
    num_files = sum(
        min(entry["_tiles"], row_counts[entry["_folder"]]) for entry in assignments
    )
    if (
        not assignments
        or num_files
        > _FILES_PER_FOLDER * len(row_counts)
        + sum(row_counts.values()) / _ROWS_PER_FILE
    ):
        return lookup_join(rows, table, key).hint("rebalance", partition_col)

    rows, table = _salt_hot_keys(rows, table, [key], rows.drop(key).columns[:1])
    assignments_df = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    num_partitions = assignments[-1]["_first"] + assignments[-1]["_tiles"]
    partition_id = (F.col("_first") + F.pmod(F.xxhash64(key, "_salt"), "_tiles")).cast(
        "int"
    )

    def repartition_side(side: DataFrame) -> DataFrame:
        side = side.withColumn("_salt", F.col("_salt").cast("int")).withColumn(
            "_tile", partition_id
        )
        return side.drop(*assignments_df.columns).repartitionById(
            num_partitions, "_tile"
        )

    rows = repartition_side(
        rows.join(F.broadcast(assignments_df), partition_hash == F.col("_folder"))
    )
    replicas = repartition_side(
        table.crossJoin(F.broadcast(assignments_df.drop("_folder").distinct()))
    )
    joined = rows.join(replicas.hint("shuffle_hash"), ["_tile", key, "_salt"], "left")
    return joined.drop("_tile", "_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to selective, materialized keys without shuffling the whole table.

    If ``keys`` is too large to broadcast, :func:`bloom_split_by_keys` first removes nearly all
    non-matching rows.
    """
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return bloom_split_by_keys(rows, keys)[0].join(keys, keys.columns, "left_semi")


def bloom_split_by_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows map-side into possible matches for ``keys`` and definite non-matches.

    There are no false negatives. Keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys.columns)
    return bloom_split_by_hash(rows, key_hash, keys.select(key_hash))


def bloom_split_by_hash(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split like :func:`bloom_split_by_keys`, given a 64-bit row hash and one column of hashes.

    ``hashes`` is aggregated into a bounded-size Bloom filter that sets three bits per hash, all in
    the same word.
    """

    def get_word_index(value: Column) -> Column:
        return F.pmod(value, F.lit(_SIEVE_WORDS))

    def get_bit_mask(value: Column) -> Column:
        positions = (
            F.shiftright(value, offset).bitwiseAND(63).cast("int")
            for offset in (32, 40, 48)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    target_hash = F.col("_sought")
    by_word = hashes.toDF("_sought").groupBy(get_word_index(target_hash).alias("_word"))
    bloom_filter = F.broadcast(
        by_word.agg(F.bit_or(get_bit_mask(target_hash)).alias("_bits"))
    )
    row_mask = get_bit_mask(row_hash)
    might_match = (get_word_index(row_hash) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(row_mask) == row_mask
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's combined inputs fit the session's broadcast threshold.

    Input sizes are known exactly, whereas the planner estimates a join as the product of its
    sides. Their sum is an upper bound for any table with no more rows than its inputs.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    inputs = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )
    return sum(int(str(size)) for size in sizes) <= threshold


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    if mismatched := [
        key for key in keys if dict(rows.dtypes)[key] != dict(table.dtypes)[key]
    ]:
        raise TypeError(
            f"equal keys of different types hash differently: {', '.join(mismatched)}"
        )


def _assign_partition_ranges(
    row_counts: Mapping[int, int], table_rows: int, shuffle_partitions: int
) -> list[dict[str, int]]:
    """Assign each output partition (``_folder``) its group's range of shuffle partitions.

    The range starts at ``_first`` and spans ``_tiles`` partitions.
    """
    min_rows = _ROWS_PER_TABLE_ROW * table_rows
    target_rows = max(
        min_rows, min(sum(row_counts.values()) / shuffle_partitions, _ROWS_PER_TILE / 2)
    )
    assignments, group, group_rows, start = [], [], 0, 0
    for position, (partition_hash, row_count) in enumerate(
        sorted(row_counts.items()), 1
    ):
        group.append(partition_hash)
        group_rows += row_count
        if group_rows >= target_rows or position == len(row_counts):
            num_partitions = math.ceil(max(group_rows, min_rows) / _ROWS_PER_TILE)
            assignments += (
                {"_folder": member, "_first": start, "_tiles": num_partitions}
                for member in group
            )
            group, group_rows, start = [], 0, start + num_partitions
    return assignments


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` that splits hot buckets, and replicate matching table rows per salt value."""
    total_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(rows), _MAX_SLICES
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS_PER_SLICE * total_slices))
    counts = (
        rows.groupBy(bucket.alias("_hot"))
        .count()
        .agg(
            F.sum("count").alias("total"),
            F.collect_list(F.struct("_hot", "count")).alias("each"),
        )
        .select("total", F.inline("each"))
    )
    num_slices = F.least(
        F.ceil(F.col("count") / F.col("total") * total_slices), F.col("count")
    )
    # There are fewer hot buckets than slices, which bounds the size of this broadcast.
    hot_buckets = F.broadcast(
        counts.select("_hot", num_slices.alias("_slices")).filter(F.col("_slices") > 1)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = side.join(hot_buckets, bucket == F.col("_hot"), "left")
        return side.withColumn("_salt", salt).drop("_hot", "_slices")

    # The salt must be deterministic so that a retried task distributes its rows the same way. The
    # partition id is stable across retries and spreads even identical rows.
    salt_hash = F.xxhash64(F.spark_partition_id(), *spread_by)
    return (
        add_salt(
            rows,
            F.zeroifnull(F.when(F.col("_slices") > 1, F.pmod(salt_hash, "_slices"))),
        ),
        add_salt(
            table, F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("_slices") - 1)))
        ),
    )
