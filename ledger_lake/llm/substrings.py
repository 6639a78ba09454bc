"""Remove long duplicate passages by compacting a word-level de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document is
a walk through the graph. Duplicate passages are the edges traversed more than once.

1. Split walks into runs of edges with the same minimizer (Chikhi, Limasset and Medvedev, 2016).
   Equal edges have equal minimizers, so runs with a unique minimizer are filtered out. A run that
   occurs more than once is a duplicate in full. Edges are counted individually only where different
   runs share a minimizer, meaning the graph branches, and only in one occurrence of each run.
2. Join the repeated runs, and the repeated edges, into non-branching paths.
3. Verify each path against the source text, keeping it only if its words occur at least twice.
   Edges are identified by 64-bit fingerprints, which do collide in a large corpus.
"""

import hashlib
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import (
    lengths_to_bounds,
    count_distinct,
    parent_indices,
    concat_ranges,
    run_bounds,
    to_lists,
    to_struct,
)
from ledger_lake.llm.texts import make_slice_mapper, document_join_key, sanitise_text
from ledger_lake.llm.words import RunHasher, Words, split_words
from ledger_lake.llm.workspace import Workspace
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

_SPAN_SCHEMA = "key struct<id bigint, text_hash bigint>, start bigint, end bigint"


def remove_repeats(
    docs: DataFrame, window: int = 35, single_spaces: bool = False
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that occurs more than once.

    All occurrences are removed, including repeats within a document and across duplicate rows.
    Each input row yields ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word index ranges
    and the remaining ``text``, which is empty if no words remain. Words keep their trailing
    whitespace unless ``single_spaces`` is set, which joins them with one space. Null text is
    treated as empty.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        document_join_key().alias("key"),
        sanitise_text().alias("text"),
    )
    with Workspace(docs.sparkSession) as workspace:
        paths = materialize(
            _compact_paths(
                _find_repeated_segments(docs.drop("doc_id"), window, workspace)
            )
        )

    output_schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start bigint, end bigint>>, text string"
    )
    docs_with_spans = _verify_spans(
        docs.join(paths.hint("shuffle_hash"), "key", "left"), window
    )
    return docs_with_spans.mapInArrow(
        make_slice_mapper(partial(_remove_spans, window, single_spaces)), output_schema
    )


def _find_repeated_segments(
    texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return segments of repeated edges, as ``[start, end)`` ranges of each edge's first word.

    A segment is a ``whole`` minimizer run or a single edge. ``multiplicity`` is its occurrence
    count, and ``merges`` is true if its occurrences have different predecessors.
    """
    multiplicity = F.count("*").alias("multiplicity")
    is_repeated = F.col("multiplicity") > 1

    def has_multiple_values(column: str, alias: str) -> Column:
        return (F.min(column) != F.max(column)).alias(alias)

    def find_repeats(
        df: DataFrame, counts: DataFrame, join_keys: list[str], whole: bool
    ) -> DataFrame:
        repeated = counts.filter(is_repeated).select(
            *join_keys, "multiplicity", "merges"
        )
        matched = lookup_join(
            df.select("key", "start", "end", *join_keys), repeated, join_keys, "inner"
        )
        return matched.drop(*join_keys).withColumn("whole", F.lit(whole))

    with Workspace(texts.sparkSession) as staging:
        run_schema = f"{_SPAN_SCHEMA}, minimizer bigint, spelling bigint, entry bigint"
        runs = staging.keep(
            texts.mapInArrow(
                make_slice_mapper(partial(_minimizer_runs, window)), run_schema
            )
        )
        shared_minimizers = runs.groupBy("minimizer").agg(
            multiplicity, has_multiple_values("spelling", "branches")
        )
        shared_minimizers = staging.keep(
            shared_minimizers.filter(is_repeated).drop("multiplicity")
        )
        runs = workspace.keep(
            lookup_join(runs, shared_minimizers, "minimizer", "inner")
        )

    run_keys = ["minimizer", "spelling"]
    distinct_runs = workspace.keep(
        runs.groupBy(*run_keys, "branches").agg(
            multiplicity,
            has_multiple_values("entry", "merges"),
            F.min(F.struct("key", "start", "end")).alias("place"),
        )
    )
    branching_spans = (
        distinct_runs.filter("branches")
        .select("place.*")
        .groupBy("key")
        .agg(_collect_spans())
    )
    edges = workspace.keep(
        texts.join(branching_spans.hint("shuffle_hash"), "key").mapInArrow(
            make_slice_mapper(partial(_extract_edges, window)),
            f"{_SPAN_SCHEMA}, edge bigint, entry bigint",
        )
    )
    edge_counts = (
        edges.groupBy("edge")
        .agg(multiplicity, has_multiple_values("entry", "merges"))
        .filter(is_repeated)
    )
    return find_repeats(runs, distinct_runs, run_keys, whole=True).union(
        find_repeats(edges, workspace.keep(edge_counts), ["edge"], whole=False)
    )


def _compact_paths(segments: DataFrame) -> DataFrame:
    """Merge each document's segments into maximal non-branching paths, returned as ``spans``.

    A segment extends its predecessor if every walk through either one passes through both. Every
    walk then covers the whole path, so its endpoints are the unmatched rows of the self-join.
    """

    def collect_unmatched(column: str, null_column: str) -> Column:
        endpoints = F.collect_list(
            F.when(F.col(null_column).isNull(), F.struct("whole", column))
        )
        return F.sort_array(endpoints)[column].alias(column)

    segments = segments.select("key.*", *segments.drop("key").columns).distinct()
    incoming = segments.withColumns(
        {"node": F.col("end"), "merges": F.lit(False)}
    ).drop("start")
    outgoing = segments.withColumn("node", F.col("start")).drop("end")
    join_keys = ["text_hash", "id", "node", "whole", "multiplicity", "merges"]
    return (
        incoming.join(outgoing, join_keys, "full")
        .filter(F.col("start").isNull() | F.col("end").isNull())
        .groupBy(F.struct("id", "text_hash").alias("key"))
        .agg(collect_unmatched("start", "end"), collect_unmatched("end", "start"))
        .select("key", F.arrays_zip("start", "end").alias("spans"))
    )


def _verify_spans(docs: DataFrame, window: int) -> DataFrame:
    """Drop false positives from ``spans``: those whose source words match no other span."""
    span_digests = docs.filter(F.col("spans").isNotNull()).mapInArrow(
        make_slice_mapper(partial(_hash_spans, window)),
        f"{_SPAN_SCHEMA}, digest binary",
    )
    location_aggs = (
        F.min(name).alias(name) for name in ("id", "text_hash", "start", "end")
    )
    false_positives = (
        span_digests.select("digest", "key.*", "start", "end")
        .groupBy("digest")
        .agg(F.count("*").alias("count"), *location_aggs)
        .filter(F.col("count") == 1)
        .groupBy(F.struct("id", "text_hash").alias("key"))
        .agg(_collect_spans("refuted"))
    )
    verified_spans = F.coalesce(F.array_except("spans", "refuted"), "spans")
    joined = docs.join(false_positives.hint("shuffle_hash"), "key", "left")
    return joined.withColumn("spans", verified_spans).drop("refuted")


def _collect_spans(alias: str = "spans") -> Column:
    return F.collect_set(F.struct("start", "end")).alias(alias)


def _minimizer_runs(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the runs of edges that share a minimizer, the smallest shingle hash in a window."""
    words = split_words(batch["text"])
    hasher = RunHasher(words.hashes())
    shingle_size = window // 3 + 1
    shingle_hashes = hasher.of_all(shingle_size)

    minima = shingle_hashes >> 32 << 32 | np.arange(
        len(shingle_hashes), dtype=np.uint64
    )
    covered = 1
    shingles_per_window = window - shingle_size + 1
    while step := min(covered, shingles_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    edges = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    minimizer_indices = minima[edges] & 0xFFFFFFFF
    bounds = run_bounds(minimizer_indices)
    starts = edges[bounds[:-1]]
    ends = starts + np.diff(bounds)
    run_hashes = hasher.of(starts, ends + window - 1)
    return _places(
        batch,
        words,
        starts,
        ends,
        minimizer=shingle_hashes[minimizer_indices[bounds[:-1]]].view(np.int64),
        spelling=run_hashes.view(np.int64),
        entry=_lag_fingerprints(run_hashes, np.searchsorted(starts, words.bounds)),
    )


def _extract_edges(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode the batch's spans into individual edges, treating adjacent spans as one walk."""
    words = split_words(batch["text"])
    edges = _covered_word_indices(words, *_locate_spans(batch, words))
    fingerprints = RunHasher(words.hashes()).of(edges, edges + window).view(np.int64)
    predecessors = _lag_fingerprints(
        fingerprints, _consecutive_run_bounds(words, edges)
    )
    return _places(
        batch, words, edges, edges + 1, edge=fingerprints, entry=predecessors
    )


def _lag_fingerprints(fingerprints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each fingerprint's predecessor in its walk, or 0 at the start of a walk."""
    lagged = np.append(0, fingerprints.view(np.int64))
    lagged[bounds] = 0
    return lagged[:-1]


def _hash_spans(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    # Deduplicate spans: a path of runs and a path of edges can coincide, and must count only once.
    starts, ends = _locate_spans(batch, words)
    starts, ends = np.divmod(count_distinct(starts << 32 | ends)[0], 1 << 32)
    covered = _covered_word_indices(words, starts, ends + window - 1)
    joined_words = pc.binary_join(
        to_lists([0, len(covered)], words.strings(covered)), " "
    )
    text = memoryview(joined_words[0].as_buffer())
    offsets = lengths_to_bounds(words.ends[covered] - words.starts[covered] + 1)
    byte_starts, byte_ends = offsets[
        np.searchsorted(covered, [starts, ends + window - 1])
    ].tolist()
    digests = [
        hashlib.sha256(text[a : b - 1]).digest()[:16]
        for a, b in zip(byte_starts, byte_ends)
    ]
    return _places(batch, words, starts, ends, digest=pa.array(digests, pa.binary()))


def _remove_spans(
    window: int, single_spaces: bool, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    starts, ends = _locate_spans(batch, words)
    covered = _covered_word_indices(words, starts, ends + window - 1)
    doc_indices = parent_indices(words.bounds)
    retained_indices = np.delete(np.arange(len(doc_indices)), covered)

    removed_bounds = _consecutive_run_bounds(words, covered)
    removed_starts = covered[removed_bounds[:-1]]
    relative_starts = removed_starts - words.bounds[doc_indices[removed_starts]]
    removed = to_struct(
        start=relative_starts, end=relative_starts + np.diff(removed_bounds)
    )

    if not single_spaces:
        is_first = np.arange(len(doc_indices)) == words.bounds[doc_indices]
        next_starts = np.append(words.starts, len(words.data))[1:]
        words = replace(
            words,
            starts=np.where(is_first, words.offsets[doc_indices], words.starts),
            ends=np.minimum(next_starts, words.offsets[doc_indices + 1] - 1),
        )
    retained_words = to_lists(
        np.searchsorted(retained_indices, words.bounds), words.strings(retained_indices)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(np.searchsorted(covered, words.bounds)),
            "removed": to_lists(np.searchsorted(removed_starts, words.bounds), removed),
            "text": pc.binary_join(retained_words, " " if single_spaces else ""),
        }
    )


def _locate_spans(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all spans as batch-relative word indices."""
    spans = batch["spans"].flatten()
    doc_starts = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return (
        doc_starts + spans.field("start").to_numpy(),
        doc_starts + spans.field("end").to_numpy(),
    )


def _places(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build one row per span with its document key, document-relative range and ``columns``."""
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    doc_starts = words.bounds[doc_indices]
    location = {
        "key": batch["key"].take(doc_indices),
        "start": starts - doc_starts,
        "end": ends - doc_starts,
    }
    return pa.record_batch(location | columns)


def _covered_word_indices(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the indices of the words covered by at least one range."""
    size = len(words.starts) + 1
    depth = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return np.flatnonzero(depth > 0)


def _consecutive_run_bounds(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs in sorted word indices, split by document."""
    doc_indices = np.searchsorted(words.bounds, word_indices, side="right")
    return run_bounds(word_indices - np.arange(len(word_indices)) + doc_indices)
