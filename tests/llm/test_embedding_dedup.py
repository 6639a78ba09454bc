"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np

from ledger_lake.llm.embedding_dedup import CollisionSearch, find_near_duplicate_vectors
from tests.llm.corpus import brute_force_components, with_conflicting_columns


def collect_near_duplicates(spark, rows, search=CollisionSearch()) -> list[tuple]:
    schema = "vec_id bigint, embedding array<double>, label int"
    embeddings_df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    return list(
        map(tuple, find_near_duplicate_vectors(embeddings_df, search).collect())
    )


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> list[float]:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def test_links_and_components_match_brute_force_with_bucketing_and_tiling(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 32))
    vectors = [
        make_vector_at_cosine(centroids[n % 40], rng.uniform(0.9, 1), rng)
        for n in range(400)
    ]
    vectors += [make_vector_at_cosine(centroids[0], 0.999, rng) for _ in range(100)] + [
        vectors[1]
    ] * 100
    rows = [(n, vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    similarities = np.array(vectors) @ np.array(vectors).T
    expected = brute_force_components(
        range(len(rows)),
        lambda i, j: rows[i][2] == rows[j][2] and similarities[i, j] >= 0.93,
    )

    search = CollisionSearch(recall=0.99999, tile_size=12)
    assert search.n_signs(400) > 0
    assert sorted(collect_near_duplicates(spark, rows, search)) == [
        (n, n_links, component_id, n == component_id)
        for n, (n_links, component_id) in enumerate(expected)
    ]


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((1500, 64))
    perturbed = [
        make_vector_at_cosine(v, 0.9301 if n < 1000 else 0.9299, rng)
        for n, v in enumerate(originals)
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(originals.tolist() + perturbed)]
    link_counts = [
        row[1]
        for row in sorted(
            collect_near_duplicates(spark, rows, CollisionSearch(tile_size=64))
        )
    ]
    assert sum(link_counts[:1000]) >= 995 and max(link_counts) == 1
    assert not any(link_counts[1000:1500])


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [
        (23, [1.0, 2.0, 0.0], 1),
        (24, [-1.0, -2.0], 1),
        (None, [2.0, -1.0], 1),
    ]
    duplicates = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    assert Counter(collect_near_duplicates(spark, singletons + duplicates)) == Counter(
        [(n, 0, n, True) for n, _, _ in singletons]
        + [(n, 3, 30, n == 30) for n, _, _ in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_near_duplicates(spark, []) == []


def test_comparisons_per_vector_are_sublinear_in_label_group_size():
    search = CollisionSearch()
    n_sign_bits = search.n_signs(10**9)
    assert search.n_tables(n_sign_bits) * 10**9 / 2**n_sign_bits < 200_000
