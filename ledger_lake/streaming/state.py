"""Streaming state stored in tables partitioned by batch.

These jobs must handle arbitrarily late data, so their state can never expire. Storing it in tables
uses no executor memory, makes it queryable, and lets a replayed batch reuse the rows it has written.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.money import MONEY_TYPE
from ledger_lake.maintenance.merge import TRANSACTION_VERSION, versioned_transactions
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import filter_by_keys
from ledger_lake.operators.upsert import VERSION
from ledger_lake.sources.catalog import CONTROL, LOAD, TableSpec
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import batch_load_name

# Maximum zones per batch. Bounds the size of both the batch's index and the lookup broadcast.
_NUM_ZONES = 1 << 18


class BatchLog:
    """A table with idempotent per-batch appends: replaying a batch leaves it unchanged."""

    def __init__(self, lake: Lake, layer: str, name: str, **columns: str):
        self.table = lake.log(
            TableSpec(layer, name, columns | {LOAD: "string"}, (LOAD,))
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches written so far."""
        return self.table.read().drop(LOAD)

    def of_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, or an empty DataFrame if it does not exist."""
        return self.table.read_load(batch_load_name(batch_id))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        self.table.add_load(batch_load_name(batch_id), df)
        return self.of_batch(batch_id)


class IndexedLog(BatchLog):
    """A batch log with a min/max index, so key lookups skip batches that cannot match.

    ``zone`` groups keys that tend to arrive together, such as sequential IDs or rows with the same
    date. The index stores the range of the first column per batch and zone. The data scanned by a
    lookup therefore depends on how late its rows are, not on the length of the history. Lookups are
    still correct for keys without such locality.
    """

    def __init__(self, lake: Lake, name: str, zone: Column, **columns: str):
        super().__init__(lake, CONTROL, name, **columns)
        self._zone = F.pmod(F.xxhash64(zone), F.lit(_NUM_ZONES)).alias("zone")
        range_columns = dict.fromkeys(
            ("least", "greatest"), columns[self.table.spec.key]
        )
        self._index = BatchLog(
            lake, CONTROL, f"{name}_zones", zone="bigint", **range_columns
        )

    def recall(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return rows from batches before ``batch_id`` that match the materialized ``keys``."""
        return filter_by_keys(
            self.table.read(self.batches_holding(batch_id, keys)).drop(LOAD), keys
        )

    def batches_holding(self, batch_id: int, keys: DataFrame) -> Sequence[str]:
        """Return the loads before ``batch_id`` whose range overlaps that of ``keys`` in any zone."""
        if batch_id == 0:
            return []
        lookup_ranges = F.broadcast(self._ranges(keys).toDF("sought", "from", "to"))
        overlaps = F.expr("zone = sought AND least <= `to` AND `from` <= greatest")
        prior_ranges = self._index.table.read().filter(
            F.col(LOAD) < batch_load_name(batch_id)
        )
        return self._index.table.partitions_of(
            prior_ranges.join(lookup_ranges, overlaps, "left_semi")
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Idempotently write and index a batch, and return its stored rows."""
        stored_df = super().write(batch_id, df)
        self._index.write(batch_id, self._ranges(stored_df).repartition(1))
        return stored_df

    def _ranges(self, df: DataFrame) -> DataFrame:
        key = self.table.spec.key
        return df.groupBy(self._zone).agg(
            F.min(key).alias("least"), F.max(key).alias("greatest")
        )


def serial_zone(column: str) -> Column:
    """Return a zone expression for sequential IDs: the ID without its last three characters."""
    return F.left(column, F.length(column) - 3)


class TransactionChanges(IndexedLog):
    """A changelog of additions and retractions, used to maintain totals incrementally.

    A row with ``sign`` 1 adds a new version of a transaction; a row with -1 retracts the version it
    replaces. Duplicates and deliveries older than the stored version produce no changes.
    """

    def __init__(self, lake: Lake, job: str):
        super().__init__(
            lake,
            f"{job}_changes",
            serial_zone("transaction_id"),
            transaction_id="string",
            account_id="string",
            transaction_date="date",
            amount=MONEY_TYPE,
            version=TRANSACTION_VERSION,
            sign="int",
        )

    def record(
        self, batch_id: int, staged_df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Write and return the changelog rows for a batch of staged transactions."""
        incoming = versioned_transactions(staged_df, run_time).withColumn(
            "sign", F.lit(1)
        )
        if batch_id == 0:
            return self.write(batch_id, incoming)
        with Scratch(self.table.spark) as scratch:
            incoming = scratch.keep(incoming)
            prior_changes = self.recall(batch_id, incoming.select("transaction_id"))
            retractions = prior_changes.filter(F.col("sign") == 1).withColumn(
                "sign", F.lit(-1)
            )
            return self.write(
                batch_id, _get_effective_changes(union_all([incoming, retractions]))
            )


def _get_effective_changes(candidates: DataFrame) -> DataFrame:
    """Return incoming rows newer than all stored versions, plus retractions of those they replace."""
    latest_first = Window.partitionBy("transaction_id").orderBy(F.desc(VERSION), "sign")
    ranked = candidates.withColumns(
        {
            "place": F.row_number().over(latest_first),
            "above": F.lag("sign").over(latest_first),
        }
    )
    is_new_version = (F.col("place") == 1) & (F.col("sign") == 1)
    is_superseded = (F.col("place") == 2) & (F.col("above") == 1)
    return ranked.filter(is_new_version | is_superseded)
