"""Benchmark decontamination: find documents containing exact or near copies of benchmark items.

Items are grouped by length. For each group's window width, every sliding window of a document is
embedded and hashed as described in :mod:`edit_search`, and each collision is verified with the
exact edit distance of the whole item. Matching ignores case and punctuation. The corpus is not
shuffled unless the benchmark is too large for one index.
"""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import to_lists, to_struct
from ledger_lake.llm.edit_search import (
    WindowIndex,
    min_substring_edit_distance,
    hash_bigrams,
)
from ledger_lake.llm.texts import (
    map_texts,
    document_join_key,
    unique_column_name,
    sanitise_text,
)
from ledger_lake.llm.words import split_normalised_words
from ledger_lake.operators.frames import union_all
from ledger_lake.sources.scratch import materialize

# CGK walks diverge too much on longer windows. Longer items are indexed in equal chunks, at least
# one of which has no more than its proportional share of the edits.
_MAX_WINDOW_WIDTH = 64
_GROUP_GROWTH = 1.2

_LEAKS_SCHEMA = "array<struct<item_id bigint, edits bigint, end_word bigint>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.95,
    index_bytes: int = 2 << 20,
    output: str = "leaks",
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    An item matches if its word-level edit distance to some span of the text is at most
    ``max_edit_ratio`` times its word count. Exact copies are always found, and copies at the edit
    limit are found with probability ``recall``. Each leak holds the ``item_id``, the minimum number
    of ``edits`` and the exclusive end index ``end_word``. Null or empty texts and items without
    words never match, and duplicate items count once. An existing ``output`` column is replaced.

    Each index holds about ``index_bytes`` of items. A larger benchmark is sharded and requires one
    corpus scan per shard.
    """
    if not 0 <= max_edit_ratio <= 0.3:
        raise ValueError("the share of edits must be between 0 and 0.3")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _MAX_WINDOW_WIDTH)).first()[
        0
    ]
    n_shards = math.ceil((total_bytes or 1) / index_bytes)

    def find_shard_leaks(shard: int) -> Column:
        in_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        index = BenchmarkIndex(items.filter(in_shard).toArrow(), max_edit_ratio, recall)
        return F.sort_array(map_texts(index.find, _LEAKS_SCHEMA, "text"))

    if n_shards == 1:
        return docs.withColumn(output, find_shard_leaks(0))
    key_col = unique_column_name(docs, f"{output}_key")
    leaks = union_all(
        materialize(
            docs.select(
                document_join_key().alias(key_col),
                F.explode(find_shard_leaks(shard)).alias("leak"),
            )
        )
        for shard in range(n_shards)
    )
    leaks = leaks.groupBy(key_col).agg(
        F.sort_array(F.collect_set("leak")).alias(output)
    )
    joined = (
        docs.drop(output)
        .join(leaks, document_join_key() == F.col(key_col), "left")
        .drop(key_col)
    )
    return joined.withColumn(output, F.coalesce(output, F.array().cast(_LEAKS_SCHEMA)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a benchmark item, preserving all columns."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated = find_leaks(docs, benchmark, output=leaks_col, **options)
    return annotated.filter(F.size(leaks_col) == 0).drop(leaks_col)


class BenchmarkIndex:
    """Search index of benchmark items, with one window index per group of similar lengths."""

    def __init__(self, items: pa.Table, max_edit_ratio: float, recall: float):
        words = split_normalised_words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._edit_share = max_edit_ratio

        length_groups = defaultdict(list)
        for item_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            n_chunks = math.ceil((end - start) / _MAX_WINDOW_WIDTH)
            for chunk_start, chunk_end in pairwise(
                np.linspace(start, end, n_chunks + 1, dtype=int).tolist()
            ):
                length_groups[
                    int(math.log(chunk_end - chunk_start, _GROUP_GROWTH))
                ].append((item_idx, chunk_start, chunk_end))

        self._indexes = []
        for chunks in length_groups.values():
            item_idx, chunk_start, chunk_end = np.array(chunks).T
            lengths = chunk_end - chunk_start
            windows = self._words[chunk_start[:, None] + np.arange(lengths.min())]
            index = WindowIndex(windows, self._most_edits(lengths.max()), recall)
            self._indexes.append((index, item_idx))

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of leaks found in each text."""
        words = split_normalised_words(texts)
        hashes, bounds = words.hashes(), words.bounds
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for doc_idx, item_idx, segment in self._candidates(hashes, bounds):
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            max_edits = self._most_edits(len(pattern))
            margin = len(pattern) + max_edits
            region_start = max(segment * len(pattern) - margin, 0)
            region_end = (segment + 1) * len(pattern) + margin
            region = hashes[bounds[doc_idx] : bounds[doc_idx + 1]][
                region_start:region_end
            ]
            edits, end = min_substring_edit_distance(pattern, region.tolist())
            if (edits, region_start + end) < best_matches.get(
                (doc_idx, item_idx), (max_edits + 1, 0)
            ):
                best_matches[doc_idx, item_idx] = (edits, region_start + end)

        matches = np.array(
            [(*pair, *best_matches[pair]) for pair in sorted(best_matches)],
            dtype=np.int64,
        )
        doc_idx, item_idx, edits, end = matches.reshape(-1, 4).T
        leaks = to_struct(
            item_id=self._item_ids.take(item_idx), edits=edits, end_word=end
        )
        return to_lists(np.searchsorted(doc_idx, np.arange(len(bounds))), leaks)

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return the (document, item, segment) of each collision, using item-length segments."""
        bigrams = hash_bigrams(hashes)
        lengths = np.diff(self._bounds)
        candidates = set()
        for index, chunk_to_item in self._indexes:
            for starts, chunks in index.probe(hashes, bigrams, bounds):
                collisions = np.unique(starts * len(lengths) + chunk_to_item[chunks])
                start, item_idx = np.divmod(collisions, len(lengths))
                doc_idx = np.searchsorted(bounds, start, side="right") - 1
                segment = (start - bounds[doc_idx]) // lengths[item_idx]
                candidates.update(
                    zip(doc_idx.tolist(), item_idx.tolist(), segment.tolist())
                )
        return candidates

    def _most_edits(self, n_words: int) -> int:
        return math.floor(round(self._edit_share * n_words, 9))
