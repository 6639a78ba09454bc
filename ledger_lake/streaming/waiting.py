"""Buffers transactions for late-arriving accounts until the account arrives or the wait times out."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.text import trim_to_null
from ledger_lake.operators.frames import scalar_aggregate, union_all
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.plans.cleanse import is_valid_account
from ledger_lake.sources.catalog import CONTROL, MARTS
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import (
    batch_load_name,
    run_available_now,
    side,
    union_streams,
)
from ledger_lake.streaming.state import BatchLog, IndexedLog, serial_zone

MAX_WAIT = timedelta(days=7)

_PENDING_KEY = ["transaction_id", "account_id"]
_PENDING_SCHEMA = {
    "transaction_id": "string",
    "account_id": "string",
    "first_seen": "timestamp",
    "outcome": "string",
    "released_at": "timestamp",
}
_CLOSING_SUFFIX = "-closing"


class PendingTransactionBuffer:
    """Resolves each buffered transaction to a single outcome: ``released`` or ``expired``.

    Timeouts use ingestion time. Each stream must be in ingestion order, but either may be ahead:
    only progress on the account stream triggers a timeout.
    """

    def __init__(self, lake: Lake, max_wait: timedelta = MAX_WAIT):
        self._lake = lake
        wait_micros = max_wait // timedelta(microseconds=1)
        self._deadline = F.timestamp_micros(F.unix_micros("first_seen") + wait_micros)
        self._arrivals = IndexedLog(
            lake,
            "account_arrivals",
            serial_zone("account_id"),
            account_id="string",
            arrived_at="timestamp",
        )
        # Every (transaction_id, account_id) key that has ever been buffered.
        self._held = IndexedLog(
            lake,
            "held_pairs",
            serial_zone("transaction_id"),
            **dict.fromkeys(_PENDING_KEY, "string"),
        )
        # Per-batch snapshot of the buffer. Rows without an outcome carry over to the next batch.
        self._room = BatchLog(lake, CONTROL, "held_transactions", **_PENDING_SCHEMA)
        self._outcomes = BatchLog(lake, MARTS, "wait_outcomes", **_PENDING_SCHEMA)

    def run(self, staged_accounts: DataFrame, staged_transactions: DataFrame) -> None:
        """Process all available data from both streams and write newly resolved outcomes."""
        accounts = staged_accounts.select(
            F.when(is_valid_account(), F.trim("account_id")).alias("account_id"),
            F.col("ingestion_timestamp").alias("arrived_at"),
        )
        transactions = staged_transactions.select(
            *(trim_to_null(name).alias(name) for name in _PENDING_KEY),
            "ingestion_timestamp",
        )
        combined_stream = union_streams(account=accounts, pair=transactions.dropna())
        run_available_now(
            combined_stream,
            self._lake,
            "account_wait",
            self._advance,
            [self._arrivals.table],
        )

    def close(self) -> None:
        """Expire all pending transactions once the streams have ended."""
        if batches := self._room.table.loads():
            expired = self._left_waiting(batches[-1]).withColumn(
                "outcome", F.lit("expired")
            )
            self._outcomes.table.write_load(batches[-1] + _CLOSING_SUFFIX, expired)

    def outcomes(self) -> DataFrame:
        """Return all outcomes written so far."""
        return self._outcomes.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        accounts = side(batch_df, "account")
        transactions = side(batch_df, "pair")
        previous_load = batch_load_name(batch_id - 1)
        with Scratch(self._lake.spark) as scratch:
            account_ids = (
                accounts.select("account_id")
                .union(transactions.select("account_id"))
                .distinct()
            )
            known_arrivals = self._arrivals.recall(batch_id, scratch.keep(account_ids))
            first_arrivals = (
                accounts.dropna().groupBy("account_id").agg(F.min("arrived_at"))
            )
            new_arrivals = first_arrivals.toDF(*known_arrivals.columns).join(
                known_arrivals, "account_id", "left_anti"
            )
            account_arrivals = known_arrivals.unionByName(
                self._arrivals.write(batch_id, new_arrivals)
            )

            is_account_on_time = F.col("arrived_at") <= F.col("ingestion_timestamp")
            unmatched = scratch.keep(
                lookup_join(
                    transactions,
                    account_arrivals,
                    "account_id",
                    "left_anti",
                    is_account_on_time,
                )
                .groupBy(*_PENDING_KEY)
                .agg(F.min("ingestion_timestamp").alias("first_seen"))
            )
            already_buffered = self._held.recall(
                batch_id, unmatched.select(*_PENDING_KEY)
            )
            pending = newly_buffered = unmatched.join(
                already_buffered, _PENDING_KEY, "left_anti"
            )
            if previous_load + _CLOSING_SUFFIX not in self._outcomes.table.loads():
                pending = union_all([newly_buffered, self._left_waiting(previous_load)])
            is_timed_out = (
                scalar_aggregate(accounts, F.max("arrived_at")) > self._deadline
            )
            buffer_snapshot, _ = self._lake.write_all(
                [
                    partial(
                        self._room.write,
                        batch_id,
                        self._judge(pending, account_arrivals, is_timed_out),
                    ),
                    partial(self._held.write, batch_id, newly_buffered),
                ]
            )
        self._outcomes.write(batch_id, buffer_snapshot.dropna(subset="outcome"))

    def _left_waiting(self, load_name: str) -> DataFrame:
        return self._room.table.read_load(load_name).filter(F.isnull("outcome"))

    def _judge(
        self, pending: DataFrame, account_arrivals: DataFrame, is_timed_out: Column
    ) -> DataFrame:
        arrived_at = F.col("arrived_at")
        is_released = arrived_at <= self._deadline
        outcome = F.when(is_released, "released").when(
            ~is_released | is_timed_out, "expired"
        )
        return (
            lookup_join(pending, account_arrivals, "account_id")
            .filter(arrived_at.isNull() | (arrived_at > F.col("first_seen")))
            .withColumns(
                {"outcome": outcome, "released_at": F.when(is_released, arrived_at)}
            )
        )
