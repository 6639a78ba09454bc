"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from ledger_lake.llm import linking, signature_tree
from ledger_lake.llm.arrays import lengths_to_bounds
from ledger_lake.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from ledger_lake.llm.signature_tree import TokenSets, find_similar_sets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    brute_force_components,
    edge_case_rows,
    generate_text,
    words_of,
)


def brute_force(rows, shingle_size=5, threshold=Fraction(3, 4)) -> Counter:
    def get_shingles(text):
        words = words_of(text, lower=True)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    grouped = zip(ids, shingle_sets, brute_force_components(ids, is_similar))
    return Counter(
        (doc_id, len(shingles), *group) for doc_id, shingles, group in grouped
    )


def collect_jaccard_groups(docs_df, **options) -> Counter:
    groups_df = find_near_duplicate_groups(docs_df, **options)
    columns = ("doc_id", "n_shingles", "n_links", "component_id")
    return Counter(map(tuple, groups_df.select(*columns).collect()))


def as_sets(sets) -> TokenSets:
    sizes = np.array([len(tokens) for tokens in sets])
    return TokenSets(
        sizes,
        lengths_to_bounds(sizes),
        np.array([token for tokens in sets for token in tokens]),
    )


def near_duplicate_texts() -> list[str]:
    """Return near and exact duplicates, a chain of edits, and short texts with a shared prefix."""
    texts = [
        apply_random_edits(generate_text(n % 8, 40 + 25 * (n % 8)), n, n % 7)
        for n in range(160)
    ]
    texts.append(generate_text(50, 150))
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 1000 + step, 3))
    texts += [generate_text(51, 30).upper(), *[generate_text(51, 30)] * 100]
    return texts + [
        f"{generate_text(52, 40)} {generate_text(2000 + n, n % 25)}" for n in range(80)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_dual_tree_traversal_matches_brute_force(seed):
    rng = random.Random(seed)
    base_sets = [set(rng.sample(range(300), rng.randint(1, 40))) for _ in range(6)]
    left, right = (
        [
            rng.choice(base_sets) | set(rng.sample(range(300), n % 6))
            for n in range(count)
        ]
        for count in (rng.randint(1, 150), rng.randint(1, 20))
    )
    expected = [[4 * len(a & b) >= 3 * len(a | b) for b in right] for a in left]
    assert (
        find_similar_sets(as_sets(left), as_sets(right), Fraction(3, 4)).tolist()
        == expected
    )


def test_whole_subtrees_are_pruned_or_accepted(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree._common_bits

    def common_bits_spy(left, right, i, j):
        comparison_counts.append(len(i))
        return original_common_bits(left, right, i, j)

    monkeypatch.setattr(signature_tree, "_common_bits", common_bits_spy)
    sets = as_sets(
        [{*range(n % 8 * 50, n % 8 * 50 + 40), 1000 + n} for n in range(512)]
    )
    assert find_similar_sets(sets, sets, Fraction(3, 4)).sum() == 8 * 64 * 64
    assert sum(comparison_counts) < 100


def test_groups_and_links_match_brute_force(spark):
    rows = [*enumerate(near_duplicate_texts()), *edge_case_rows()]
    assert collect_jaccard_groups(documents(spark, rows)) == brute_force(rows)


def test_matches_brute_force_with_small_trees_and_custom_settings(spark, no_broadcast):
    rows = list(enumerate(near_duplicate_texts()))
    actual = collect_jaccard_groups(
        documents(spark, rows), shingle_words=2, threshold=0.5, sets_per_tree=6
    )
    assert actual == brute_force(rows, 2, Fraction(1, 2))


def test_large_near_duplicate_cluster_avoids_quadratic_tile_pairing(spark, monkeypatch):
    pair_counts = []
    original_tile_pairs = linking._tile_pairs

    def tile_pairs_spy(*args):
        pair_counts.append(original_tile_pairs(*args).count())
        return original_tile_pairs(*args)

    monkeypatch.setattr(linking, "_tile_pairs", tile_pairs_spy)
    rows = [(n, apply_random_edits(generate_text(60, 300), n, 2)) for n in range(3000)]
    groups = collect_jaccard_groups(documents(spark, rows), sets_per_tree=20)
    assert {group[2:] for group in groups} == {(2999, 0)}
    assert pair_counts[0] < 1000 < (3000 // 20) ** 2 / 2


def test_similarity_threshold_is_inclusive(spark):
    # Document pairs (1, 2) and (1, 3) share 3 of 4 shingles; (2, 3) shares only 3 of 5.
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "A B C D E F G i"),
        (4, "a b c d e"),
    ]
    expected = [(1, 3, 2, 1), (2, 4, 1, 1), (3, 4, 1, 1), (4, 1, 0, 4)]
    assert sorted(collect_jaccard_groups(documents(spark, rows))) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    duplicates = [
        (9005, " ONE\n"),
        (9009, generate_text(9009, 60)),
        (None, generate_text(9011, 60)),
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        edge_case_rows()
    ) - Counter(duplicates)


def test_empty_input_returns_no_rows(spark):
    assert not collect_jaccard_groups(documents(spark, []))
