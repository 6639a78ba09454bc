"""Test toxicity scoring on held-out documents, and block-max search against brute force.

The abusive words in this module are invented test data.
"""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledger_lake.llm.arrays import lengths_to_bounds
from ledger_lake.llm.block_max import BlockMaxIndex, SparseRows
from ledger_lake.llm.toxicity import score_toxicity, train_toxicity_model
from ledger_lake.llm.words import split_normalised_words
from tests.llm.corpus import WORDS, documents, labels, edge_case_rows, generate_text

INSULTS = ["grobnak", "zibwort", "snarfle", "quoggle", "blerg"]


def post(n: int) -> str:
    """Generate the nth post, appending a few insults to every fifth one."""
    insults = random.Random(n).choices(INSULTS, k=3 + n % 3) if n % 5 == 0 else []
    return " ".join([generate_text(n, 60 + n % 140), *insults])


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    row_indices, term_indices = np.nonzero(dense)
    return SparseRows(
        lengths_to_bounds((dense > 0).sum(axis=1)),
        term_indices,
        dense[row_indices, term_indices],
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [(n, post(n)) for n in range(900)])
    return train_toxicity_model(
        docs_df, labels(spark, [(n, int(n % 5 == 0)) for n in range(600)])
    )


@pytest.mark.parametrize("size, block_size", [(500, 16), (37, 64), (3, 2)])
def test_search_matches_brute_force_with_ties(size, block_size):
    rng = np.random.default_rng(size)
    dense = rng.integers(1, 3, (size + 60, 12)) * (rng.random((size + 60, 12)) < 0.15)
    dense[:, 0] |= ~dense.any(axis=1)
    indexed, queries = np.split(
        dense / np.linalg.norm(dense, axis=1, keepdims=True), [size]
    )
    top_indices, cosines = BlockMaxIndex(
        to_sparse_rows(indexed), 12, block_size
    ).search(to_sparse_rows(queries), 7)
    dot_products = queries @ indexed.T
    assert np.array_equal(
        top_indices, np.argsort(-dot_products.round(9), kind="stable")[:, :7]
    )
    assert cosines == pytest.approx(
        np.take_along_axis(dot_products, top_indices, axis=1), abs=1e-10
    )


def test_search_prunes_blocks_that_cannot_improve_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.repeat(np.eye(20), 32, axis=0)), 20, block_size=16
    )
    blocks_read, original_read = [], index._read
    monkeypatch.setattr(
        index,
        "_read",
        lambda *args: blocks_read.extend(args[1]) or original_read(*args),
    )
    index.search(to_sparse_rows(np.eye(20)[[3]]), 7)
    assert blocks_read == [6]


def test_classifies_held_out_documents_with_calibrated_scores(model):
    scores = model.judge(pa.array(map(post, range(600, 900)))).field("score").to_numpy()
    is_toxic = np.arange(600, 900) % 5 == 0
    assert ((scores >= 0.7) == is_toxic).mean() >= 0.98
    assert scores.mean() == pytest.approx(is_toxic.mean(), abs=0.02)


def test_evidence_has_exact_cosine_similarities_using_full_corpus_idf(model):
    words = WORDS + INSULTS
    vocabulary_mask = np.isin(
        split_normalised_words(pa.array(words)).hashes().view(np.int64),
        model.vocabulary,
    )
    terms = {
        word for word, in_vocabulary in zip(words, vocabulary_mask) if in_vocabulary
    }
    assert terms >= set(INSULTS)
    term_counts = [
        Counter(w if w in terms else "" for w in [*post(n).split(), ""])
        for n in range(900)
    ]
    doc_frequencies = Counter(term for counts in term_counts for term in counts)

    def compute_tfidf_vector(doc_id):
        idf = {
            term: 1 + math.log(901 / (1 + count))
            for term, count in doc_frequencies.items()
        }
        weights = np.array(
            [
                math.sqrt(term_counts[doc_id][term]) * idf[term]
                for term in doc_frequencies
            ]
        )
        return weights / np.linalg.norm(weights)

    cosines = np.array(
        list(map(compute_tfidf_vector, range(600)))
    ) @ compute_tfidf_vector(605)
    evidence = model.judge(pa.array([post(605)]))[0]["evidence"].as_py()
    assert [neighbour["cosine"] for neighbour in evidence] == pytest.approx(
        np.sort(cosines)[::-1][:7]
    )
    assert all(
        neighbour["cosine"] == pytest.approx(cosines[neighbour["doc_id"]])
        for neighbour in evidence
    )


def test_edge_case_rows_get_valid_scores(spark, model):
    rows = [(1, post(605).upper().replace(" ", "!! ")), *edge_case_rows()]
    toxic_result, *edge_results = (
        row[0] for row in documents(spark, rows).select(score_toxicity(model)).collect()
    )
    assert toxic_result.score > 0.7
    assert len(edge_results) == len(edge_case_rows()) and all(
        0 < result.score < 0.1 for result in edge_results
    )
    assert edge_results[0] == edge_results[1]


def test_training_handles_empty_tables_and_edge_case_rows(spark):
    docs_df = documents(spark, edge_case_rows())
    empty_df = documents(spark, [])
    empty_model = train_toxicity_model(empty_df, labels(spark, []))
    assert all(
        tuple(row[0]) == (0.5, [])
        for row in docs_df.select(score_toxicity(empty_model)).collect()
    )
    assert empty_df.select(score_toxicity(empty_model)).collect() == []
    negative_only_model = train_toxicity_model(
        docs_df, labels(spark, [(n, 0) for n, _ in edge_case_rows()])
    )
    assert all(
        row[0].score < 0.2
        for row in docs_df.select(score_toxicity(negative_only_model)).collect()
    )
