"""Tests for the n-gram language model against a token-by-token reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_lake.llm.language_model import score_texts
from ledger_lake.llm.tally import PartitionSizes
from tests.llm.corpus import documents, edge_case_rows, generate_text, words_of

END = None


def is_training():
    return F.col("doc_id") % 10 != 0


def events(text, order):
    """Return the n-grams ending at each token, from shortest to longest."""
    tokens = [0] * order + words_of(text, lower=True) + [END]
    ends = range(order + 1, len(tokens) + 1)
    return [
        [tuple(tokens[end - size : end]) for size in range(1, order + 1)]
        for end in ends
    ]


def count(texts, order):
    ngrams = [
        ngram for text in texts for event in events(text, order) for ngram in event
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def brute_force(rows, order):
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 10]
    ngram_counts, context_counts = count(train_texts, order)
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def estimate_probs(event, excluded_ngrams, excluded_contexts):
        bucket, probs = None, [1 / (vocab_size + 1)]
        for ngram in event:
            if (
                context_total := context_counts[ngram[:-1]]
                - excluded_contexts[ngram[:-1]]
            ):
                probs.append(
                    (ngram_counts[ngram] - excluded_ngrams[ngram]) / context_total
                )
                bucket = (
                    (len(ngram), context_total.bit_length()) if len(ngram) > 1 else None
                )
        return bucket, probs

    held_out_probs, weights = defaultdict(list), {}
    for text in train_texts:
        doc_counts = count([text], order)
        for bucket, probs in (
            estimate_probs(event, *doc_counts) for event in events(text, order)
        ):
            held_out_probs[bucket].append(probs)
    for bucket, prob_matrix in held_out_probs.items():
        prob_matrix, mixture = np.array(prob_matrix), np.ones(len(prob_matrix[0]))
        for _ in range(200):
            soft_counts = (
                prob_matrix * mixture / (prob_matrix @ mixture)[:, None]
            ).sum(axis=0) + 1
            weights[bucket] = mixture = soft_counts / soft_counts.sum()

    for doc_id, text in rows:
        unigram_counts = [ngram_counts[event[0]] for event in events(text, order)]
        base_score = sum(
            math.log10((c + 0.1) / (n_tokens + 0.1 * (vocab_size + 1)))
            for c in unigram_counts
        )
        estimates = (
            estimate_probs(event, Counter(), Counter()) for event in events(text, order)
        )
        score = sum(
            math.log10(np.average(p, weights=weights.get(b))) for b, p in estimates
        )
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), n_tokens, base_score, score


def generate_phrase_texts():
    """Generate texts from a fixed set of phrases, so context strongly predicts the next word."""
    return [
        (n, " ".join(generate_text(n * k % 97, 4) for k in range(1, 15)))
        for n in range(1, 150)
    ]


@pytest.mark.parametrize(
    "order, sizes", [(3, PartitionSizes(2000, 500)), (2, PartitionSizes(5000, 2000, 3))]
)
def test_scores_match_brute_force_regardless_of_partitioning(spark, order, sizes):
    def sort_results(results):
        return sorted(results, key=lambda row: (str(row[0]), row[4]))

    rows = [*generate_phrase_texts(), *edge_case_rows()]
    scores = score_texts(documents(spark, rows), is_training(), order, sizes).collect()
    for actual, expected in zip(
        sort_results(scores), sort_results(brute_force(rows, order)), strict=True
    ):
        assert actual[:4] == expected[:4]
        assert actual.base_score == pytest.approx(expected[4], rel=1e-12)
        assert actual.score == pytest.approx(expected[5], rel=0.02)


def test_held_out_texts_score_above_baseline_and_reversed_text(spark):
    rows = generate_phrase_texts()
    rows.append((1000, " ".join(reversed(words_of(dict(rows)[10])))))
    scores = (
        score_texts(documents(spark, rows), is_training())
        .filter(~is_training())
        .collect()
    )
    scores_by_id = {row.doc_id: row for row in scores}
    reversed_row = scores_by_id.pop(1000)
    assert all(row.score > 0.6 * row.base_score for row in scores_by_id.values())
    assert reversed_row.base_score == pytest.approx(scores_by_id[10].base_score)
    assert reversed_row.score < 2 * scores_by_id[10].score


@pytest.mark.parametrize("rows", [[], [(10, "never seen")]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scores = score_texts(documents(spark, rows), is_training()).collect()
    assert list(map(tuple, scores)) == [(10, 3, 0, 0, 0.0, 0.0)] * len(rows)
