"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingles are ordered by ascending document frequency across the corpus. Two similar documents must
share a shingle in their prefixes (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), so a
document whose prefix shingles are all unique to it is pruned immediately. Each remaining document
is assigned to the cell of one of its prefix shingles. Cells are indexed in signature trees, which
are traversed in pairs within a cell and between cells that share a prefix shingle. Shingles are
identified by 64-bit fingerprints.
"""

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import (
    lengths_to_bounds,
    count_distinct,
    from_lists,
    concat_ranges,
    to_lists,
)
from ledger_lake.llm.linking import group_rows, link_classes, seniority
from ledger_lake.llm.signature_tree import (
    TokenSets,
    meets_jaccard_threshold,
    find_similar_sets,
)
from ledger_lake.llm.tally import Block, TokenisedCorpus
from ledger_lake.llm.texts import document_join_key
from ledger_lake.llm.words import RunHasher
from ledger_lake.llm.workspace import Workspace
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

_SHINGLES_PER_TREE = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    sets_per_tree: int = 1024,
) -> DataFrame:
    """Link documents whose similarity meets the threshold and group them into connected components.

    Only ASCII letters are lowercased for comparison. A text shorter than ``shingle_words`` forms a
    single shingle. A text that is null or has no words has no shingles and is never linked. Returns
    one row per input row, including duplicates, with its ``doc_id``, ``key`` (see
    :func:`document_join_key`), ``n_shingles``, ``n_links`` (links to other rows), ``component_id``
    (the smallest id in its component) and ``kept`` (whether the row has that id). If several texts
    share that id, only one is kept.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(str(threshold)).limit_denominator()
    docs = docs.select(
        F.col("doc_id").cast("bigint"), document_join_key().alias("key"), "text"
    )

    with Workspace(docs.sparkSession) as workspace:
        shingle_sets = _shingle_sets(docs, shingle_words, min_similarity, workspace)
        shingle_sets = shingle_sets.withColumn(
            "seniority", seniority("doc_id", F.col("key"))
        )

        overlap = F.size("shared").cast("bigint")
        copies = F.col("copies")
        is_similar = meets_jaccard_threshold(
            overlap, 2 * F.col("n_shingles") - overlap, min_similarity
        )
        classes = workspace.keep(
            shingle_sets.filter(F.col("class_id").isNotNull())
            .groupBy("class_id", "n_shingles", "n_probes", "shared")
            .agg(F.count("*").alias("copies"), F.min("seniority").alias("first"))
            .withColumn("inner_links", F.when(is_similar, copies - 1).otherwise(0))
        )

        members = _split_cliques(
            _assign_cells(classes, workspace), min_similarity, sets_per_tree, workspace
        )
        links = link_classes(
            workspace,
            members.drop("probes"),
            F.greatest(
                F.lit(1 / sets_per_tree), F.col("n_shingles") / _SHINGLES_PER_TREE
            ),
            partial(_compare_shingle_sets, min_similarity),
            _find_neighbour_cells(members),
            is_clique=F.col("cell.is_clique"),
        )

        return materialize(
            group_rows(workspace, shingle_sets, classes, links).select(
                "doc_id",
                "key",
                "n_shingles",
                "n_links",
                F.col("first.id").alias("component_id"),
                (F.col("first") == F.col("seniority")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    Ties on id and text are broken by keeping the row with the smallest row hash.
    """
    linked_docs = find_near_duplicate_groups(docs, **options).filter(
        F.col("n_links") > 0
    )
    key_counts = linked_docs.groupBy("key", "kept").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )

    keyed_docs = docs.select(
        document_join_key().alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        duplicate_keys.hint("shuffle_hash"), "key", "left_anti"
    )
    if not (tied_keys := duplicate_keys.filter("kept")).isEmpty():
        ties = keyed_docs.join(tied_keys, "key", "left_semi").groupBy("key")
        deduplicated = deduplicated.union(
            ties.agg(F.min_by("row", F.xxhash64(F.to_json("row"))))
        )
    return deduplicated.select("row.*")


def _shingle_sets(
    docs: DataFrame, size: int, least: Fraction, workspace: Workspace
) -> DataFrame:
    def count_doc_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, _, shingle_idx = _shingles(block, size)
        return fingerprints, np.bincount(shingle_idx)

    schema = (
        f"doc_id bigint, key {dict(docs.dtypes)['key']}, n_shingles bigint, n_probes bigint, "
        "shared array<bigint>, class_id binary"
    )
    with Workspace(docs.sparkSession) as count_workspace:
        corpus = TokenisedCorpus(docs, count_workspace)
        build_sets = partial(_build_prefix_filter_sets, size, least)
        return workspace.keep(
            corpus.with_totals(
                [corpus.tally(count_doc_frequencies)], build_sets, schema
            )
        )


def _shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct fingerprints and its distinct (document, shingle) index pairs."""
    n_words = np.diff(block.bounds)
    lengths = np.minimum(n_words, size)
    counts = np.where(n_words > 0, n_words - lengths + 1, 0)
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(block.bounds[:-1], counts)
    hashes = RunHasher(block.words).of(starts, starts + lengths[doc_idx])
    fingerprints, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs, _ = count_distinct(doc_idx << 32 | shingle_idx)
    return fingerprints, pairs >> 32, pairs & 0xFFFFFFFF


def _build_prefix_filter_sets(
    size: int, least: Fraction, block: Block, totals: list[np.ndarray]
) -> pa.RecordBatch:
    """List each candidate document's shingles that also occur in other documents, rarest first.

    Any matching document has one of the first ``n_probes`` shingles in its own prefix. Documents
    with the same shared shingles and set size differ only in shingles unique to them, so they form
    one equivalence class.
    """
    (doc_freqs,), (fingerprints, doc_idx, shingle_idx) = totals, _shingles(block, size)
    is_shared = doc_freqs[shingle_idx] > 1
    n_shingles = np.bincount(doc_idx, minlength=len(block.docs))
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(block.docs))
    min_overlap = np.maximum(-(-n_shingles * least.numerator // least.denominator), 1)
    n_probes = np.maximum(n_shared - min_overlap + 1, 0)

    is_candidate = is_shared & (n_probes[doc_idx] > 0)
    doc_idx = doc_idx[is_candidate]
    shingle_idx = shingle_idx[is_candidate]
    shared = fingerprints[
        shingle_idx[np.lexsort((doc_freqs[shingle_idx], doc_idx))]
    ].view(np.int64)
    bounds = lengths_to_bounds(np.where(n_probes > 0, n_shared, 0))
    class_ids = [
        (
            hashlib.sha256(np.append(shared[start:end], count)).digest()[:16]
            if end > start
            else None
        )
        for (start, end), count in zip(pairwise(bounds), n_shingles)
    ]
    return (
        block.docs.append_column("n_shingles", pa.array(n_shingles))
        .append_column("n_probes", pa.array(n_probes))
        .append_column("shared", to_lists(bounds, shared))
        .append_column("class_id", pa.array(class_ids, pa.binary()))
    )


def _assign_cells(classes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the classes that share ``probes`` with others, assigning each one as its ``cell``.

    Each class uses its most frequent probe, so the classes containing any probe span few cells.
    """
    probe = F.explode(F.slice("shared", 1, F.col("n_probes").cast("int"))).alias(
        "probe"
    )
    probes = classes.select("class_id", probe)
    shared_probes = workspace.keep(
        probes.groupBy("probe").count().filter(F.col("count") > 1)
    )
    assignments = (
        lookup_join(probes, shared_probes, "probe", "inner")
        .groupBy("class_id")
        .agg(
            F.max(F.struct("count", "probe"))["probe"].alias("cell"),
            F.collect_list("probe").alias("probes"),
        )
    )
    class_attributes = classes.select("class_id", "copies", "n_shingles", "shared")
    return workspace.keep(class_attributes.join(assignments, "class_id"))


def _split_cliques(
    members: DataFrame, least: Fraction, cell_size_threshold: int, workspace: Workspace
) -> DataFrame:
    """Split the classes guaranteed to match each other out of each oversized cell, as a new cell.

    A cell's core is the set of shingles present in most of its classes. Two classes share the whole
    core except the shingles either one lacks, which gives a lower bound on their overlap. A large
    clique of near-duplicates therefore needs no internal comparisons.
    """

    def split_cell(df: DataFrame, is_clique: Column) -> DataFrame:
        return df.withColumn("cell", F.struct("cell", is_clique.alias("is_clique")))

    oversized_cells = (
        members.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > cell_size_threshold)
    )
    oversized_cells, n_oversized = workspace.keep_and_measure(
        oversized_cells, F.count("*")
    )
    if not n_oversized:
        return split_cell(members, F.lit(False))
    core_shingles = workspace.keep(
        lookup_join(members, oversized_cells, "cell", "inner")
        .select("cell", "size", F.explode("shared").alias("shingle"))
        .groupBy("cell", "size", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("size"))
        .groupBy("cell")
        .agg(F.collect_list("shingle").alias("core"))
    )
    overlap = 2 * F.array_size(F.array_intersect("shared", "core")).cast("bigint")
    overlap -= F.array_size("core")
    in_clique = meets_jaccard_threshold(
        overlap, 2 * F.col("n_shingles") - overlap, least
    ).eqNullSafe(True)
    return workspace.keep(
        split_cell(lookup_join(members, core_shingles, "cell"), in_clique).drop("core")
    )


def _find_neighbour_cells(members: DataFrame) -> DataFrame:
    """Return the distinct (``cell``, ``other_cell``) pairs that share a probe."""
    cell_probes = members.select("cell", F.explode("probes").alias("probe")).distinct()
    cell_pairs = cell_probes.join(
        cell_probes.withColumnRenamed("cell", "other_cell"), "probe"
    ).drop("probe")
    return cell_pairs.filter(F.col("cell") < F.col("other_cell")).distinct()


def _compare_shingle_sets(
    least: Fraction, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    left_sets, right_sets = (
        TokenSets(
            side.field("n_shingles").to_numpy(), *from_lists(side.field("shared"))
        )
        for side in (left, right)
    )
    return find_similar_sets(left_sets, right_sets, least)
