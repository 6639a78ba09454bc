"""Compute exact corpus-wide n-gram counts and join them back to every occurrence.

Shuffling one row per n-gram would move several times the size of the corpus. Instead, the corpus is
tokenised once into blocks of whole documents. Each block pre-aggregates its n-grams and sends one
request row per fingerprint range to the task that aggregates that range. Totals are returned in
request order, so responses need neither positions nor keys. This costs about nine bytes per
distinct n-gram in a block, and even the most frequent n-gram is sent only once per block.

A large corpus has so many ranges that request rows would be nearly empty. Requests then go through
relays: intermediate aggregators that merge many blocks' requests for a wide range and repartition
them into narrower ranges. Each relay level supports a corpus a few thousand times larger.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import lengths_to_bounds, pack, run_bounds, to_lists, unpack
from ledger_lake.llm.texts import iter_slices, sanitise_text
from ledger_lake.llm.words import split_words
from ledger_lake.llm.workspace import Workspace
from ledger_lake.operators.frames import get_shuffle_partitions, union_all

_REQUEST_SCHEMA = "asker bigint, key_range bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker bigint, key_range bigint, totals binary"


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. The first two limit task memory; none affects the results."""

    block_bytes: int = 4 << 20
    keys_per_task: int = 1 << 20
    ranges_per_asker: int = 4096


@dataclass(frozen=True)
class Block:
    """A batch of documents and the fingerprints of their ASCII-lowercased words.

    ``docs`` holds every column except the text. Document ``i`` consists of
    ``words[bounds[i]:bounds[i + 1]]``.
    """

    docs: pa.RecordBatch
    bounds: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class CorpusCounts:
    """Each block's requested totals, the number of keys with nonzero counts, and the total sum."""

    totals: DataFrame
    n_keys: int
    grand_total: int


class TokenisedCorpus:
    """A corpus tokenised into blocks and materialised in a workspace."""

    def __init__(
        self,
        docs: DataFrame,
        workspace: Workspace,
        sizes: PartitionSizes = PartitionSizes(),
    ):
        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], sizes.block_bytes):
                    yield _serialise_block(batch[row_slice])

        docs = docs.select(
            F.struct(*docs.drop("text").columns).alias("doc"), sanitise_text()
        )
        block_schema = (
            f"docs array<{dict(docs.dtypes)['doc']}>, size bigint, "
            "lengths binary, vocabulary binary, codes binary"
        )
        blocks = docs.toDF("doc", "text").mapInArrow(tokenise, block_schema)
        self._blocks, total_size = workspace.keep_and_measure(
            blocks.withColumn("block", F.monotonically_increasing_id()), F.sum("size")
        )
        self._workspace = workspace
        self._fan_out = sizes.ranges_per_asker
        self._n_ranges = max(
            math.ceil((total_size or 0) / sizes.keys_per_task),
            get_shuffle_partitions(docs),
        )

    def tally(
        self, count_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> CorpusCounts:
        """Sum counts by key across all blocks.

        ``count_keys`` returns a block's 64-bit keys in ascending order, and their counts. A count
        of zero looks up a key's total without adding to it.
        """
        n_ranges = min(self._fan_out, self._n_ranges)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                yield _build_requests(
                    row["block"], *count_keys(_deserialise_block(row)), n_ranges
                )

        return self._answer(
            self._blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), n_ranges
        )

    def with_totals(
        self,
        corpus_counts: Sequence[CorpusCounts],
        func: Callable[[Block, list[np.ndarray]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its totals, one key-ordered array per aggregation."""
        n_aggregations = len(corpus_counts)

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            response_groups = (
                responses.filter(pc.field("tally") == i) for i in range(n_aggregations)
            )
            block = _deserialise_block(block_table.to_struct_array()[0])
            return pa.table(
                func(block, list(map(_unpack_ordered_totals, response_groups)))
            )

        responses = union_all(
            counts.totals.withColumn("tally", F.lit(i))
            for i, counts in enumerate(corpus_counts)
        )
        cogrouped = self._blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(process_block, schema)

    def _answer(self, requests_df: DataFrame, n_ranges: int) -> CorpusCounts:
        """Aggregate requests directly if each key range fits in a task, otherwise via relays."""
        if n_ranges == self._n_ranges:
            output_schema = f"{_RESPONSE_SCHEMA}, n_keys bigint, sum bigint"
            responses = requests_df.groupBy("key_range").applyInArrow(
                _aggregate_key_range, output_schema
            )
            sums = F.array(*(F.zeroifnull(F.sum(name)) for name in ("n_keys", "sum")))
            totals, (n_keys, grand_total) = self._workspace.keep_and_measure(
                responses, sums
            )
            return CorpusCounts(totals.drop("n_keys", "sum"), n_keys, grand_total)

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, counts, _ = _merge_requests(requests)
            return pa.table(
                _build_requests(requests["relay"][0], keys, counts, next_n_ranges)
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            _, _, key_indices = _merge_requests(requests)
            return _build_responses(
                requests, _unpack_ordered_totals(responses)[key_indices]
            )

        next_n_ranges = min(n_ranges * self._fan_out, self._n_ranges)
        relays_per_range = F.lit(math.ceil(self._n_ranges / n_ranges))
        relay_id = F.col("key_range") * relays_per_range + F.pmod(
            F.xxhash64("asker"), relays_per_range
        )
        with Workspace(requests_df.sparkSession) as relay_workspace:
            relays = relay_workspace.keep(
                requests_df.withColumn("relay", relay_id)
            ).groupBy("relay")
            relay_counts = self._answer(
                relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_n_ranges
            )
            cogrouped = relays.cogroup(relay_counts.totals.groupBy("asker"))
            totals = self._workspace.keep(
                cogrouped.applyInArrow(route_responses, _RESPONSE_SCHEMA)
            )
        return replace(relay_counts, totals=totals)


def _serialise_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    encoded = pa.array(words.hashes()).dictionary_encode()
    return pa.record_batch(
        {
            "docs": to_lists([0, len(batch)], batch["doc"]),
            "size": [len(encoded) + len(batch)],
            "lengths": [pack(np.diff(words.bounds))],
            "vocabulary": [pack(encoded.dictionary.to_numpy())],
            "codes": [pack(encoded.indices.to_numpy())],
        }
    )


def _deserialise_block(row: pa.StructScalar) -> Block:
    return Block(
        pa.RecordBatch.from_struct_array(row["docs"].values),
        lengths_to_bounds(unpack(row["lengths"])),
        unpack(row["vocabulary"]).astype(np.uint64)[unpack(row["codes"])],
    )


def _pack_lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.array(
        [pack(values[start:end]) for start, end in pairwise(bounds)], pa.binary()
    )


def _build_requests(
    requester_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Build one request row per non-empty key range. ``keys`` must be in ascending order."""
    key_range = ((keys >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
    bounds = run_bounds(key_range)
    return pa.record_batch(
        {
            "asker": pa.repeat(requester_id, len(bounds) - 1),
            "key_range": key_range[bounds[:-1]],
            "keys": _pack_lists(bounds, keys),
            "counts": _pack_lists(bounds, counts),
        }
    )


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each requested key's index into both."""
    keys, counts = (
        np.concatenate([*map(unpack, requests[name])]) for name in ("keys", "counts")
    )
    distinct_keys, key_indices = np.unique(
        keys.astype(np.uint64, copy=False), return_inverse=True
    )
    return distinct_keys, np.bincount(key_indices, counts).astype(np.int64), key_indices


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    bounds = lengths_to_bounds([len(unpack(keys)) for keys in requests["keys"]])
    return requests.select(["asker", "key_range"]).append_column(
        "totals", _pack_lists(bounds, totals)
    )


def _aggregate_key_range(requests: pa.Table) -> pa.Table:
    """Aggregate the requests for one key range. Only the first response holds its statistics."""
    _, totals, key_indices = _merge_requests(requests)
    is_first = np.arange(len(requests)) == 0
    return (
        _build_responses(requests, totals[key_indices])
        .append_column("n_keys", pa.array(is_first * np.count_nonzero(totals)))
        .append_column("sum", pa.array(is_first * totals.sum()))
    )


def _unpack_ordered_totals(responses: pa.Table) -> np.ndarray:
    """Unpack and concatenate one requester's totals in key order."""
    parts = map(unpack, responses.sort_by("key_range")["totals"])
    return np.concatenate([np.empty(0, dtype=np.uint64), *parts]).view(np.int64)
