"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution and the maximum-likelihood estimate of
each order. The mixture weights are bucketed by the longest context seen in training and the log2
bin of its count. They are fitted by expectation-maximisation on leave-one-out counts: each training
document is removed from the counts in turn, and its tokens are predicted from all the others.

Counts are not pruned, and the model is never collected on a single node. N-grams are identified by
64-bit fingerprints.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import count_distinct, parent_indices, run_bounds
from ledger_lake.llm.tally import Block, PartitionSizes, TokenisedCorpus
from ledger_lake.llm.words import mix64
from ledger_lake.llm.workspace import Workspace
from ledger_lake.sources.scratch import materialize

# Additive smoothing constant for the baseline unigram model.
BASELINE_PSEUDOCOUNT = 0.1

_START, _END = np.uint64(1), np.uint64(2)
_LOG2_BINS = 64
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _TrainingStats:
    n_docs: int
    n_tokens: int
    n_distinct: int


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    A text is tokenised into words, with A to Z lowercased, followed by an end token. A null or
    empty text has only the end token. Each input row, including duplicates, is counted once and
    produces one output row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens), and the log10 probability under the baseline
    (``base_score``) and the model (``score``). With no training rows, every token maps to the
    unknown token and both scores are 0.
    """
    if order not in (1, 2, 3):
        raise ValueError("the order must be 1, 2 or 3")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("trains")
    observation = Observation()
    docs = docs.select(F.col("doc_id").cast("bigint"), training_flag, "text")
    docs = docs.observe(observation, F.count_if("trains").alias("n_docs"))

    with Workspace(docs.sparkSession) as workspace:
        corpus = TokenisedCorpus(docs, workspace, sizes)
        tallies = [
            corpus.tally(partial(_count_ngrams, size)) for size in range(1, order + 1)
        ]
        stats = _TrainingStats(
            observation.get["n_docs"], tallies[0].grand_total, tallies[0].n_keys
        )

        sum_cols = ["tokens", *(f"estimate_{size}" for size in range(order + 1))]
        schema = ", ".join(["cell bigint", *(f"{name} double" for name in sum_cols)])
        cells = corpus.with_totals(tallies, partial(_held_out_cells, stats), schema)
        weights = _fit_mixture_weights(
            cells.groupBy("cell").sum(*sum_cols).toArrow().sort_by("cell"), order
        )

        schema = (
            "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double"
        )
        return materialize(
            corpus.with_totals(tallies, partial(_score_block, stats, weights), schema)
        )


def _extract_ngrams(block: Block, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the documents' token offsets and, for each order, the n-gram ending at each token."""
    tokens = np.insert(block.words, block.bounds[1:], _END)
    bounds = block.bounds + np.arange(len(block.bounds))
    ngrams = [tokens]
    for _ in range(1, order):
        ngrams.append(mix64(_lag(ngrams[-1], bounds, _START)) + tokens)
    return bounds, ngrams


def _lag(values: np.ndarray, bounds: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[bounds[:-1]] = fill_value
    return shifted


def _training_token_mask(block: Block, bounds: np.ndarray) -> np.ndarray:
    return np.repeat(
        block.docs["trains"].to_numpy(zero_copy_only=False), np.diff(bounds)
    )


def _count_ngrams(size: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    bounds, ngrams = _extract_ngrams(block, size)
    keys, counts = count_distinct(ngrams[-1])
    eval_keys, eval_counts = count_distinct(
        ngrams[-1][~_training_token_mask(block, bounds)]
    )
    counts[np.searchsorted(keys, eval_keys)] -= eval_counts
    return keys, counts


def _estimate_probabilities(
    counts: list[np.ndarray], bounds: np.ndarray, n_docs: int, n_tokens, n_distinct: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimates, from uniform to highest order.

    A context's count is the count of the n-gram ending at the previous token.
    """
    bucket = np.zeros(bounds[-1], dtype=np.int64)
    uniform = np.full(bounds[-1], 1 / (n_distinct + 1))
    estimates = [
        uniform,
        np.divide(counts[0], n_tokens, out=uniform.copy(), where=n_tokens > 0),
    ]
    for length in range(1, len(counts)):
        context_counts = _lag(counts[length - 1], bounds, n_docs)
        estimates.append(counts[length] / np.maximum(context_counts, 1))
        bucket = np.where(
            context_counts > 0,
            length * _LOG2_BINS + np.frexp(context_counts)[1],
            bucket,
        )
    return bucket, estimates


def _held_out_cells(
    stats: _TrainingStats, block: Block, totals: list[np.ndarray]
) -> pa.RecordBatch:
    """Compute leave-one-document-out estimates for the training tokens and sum them by cell.

    Tokens share a cell if they have the same bucket and the same log2 bin for every estimate, so
    the number of cells grows only with the logarithm of the corpus size.
    """
    bounds, ngrams = _extract_ngrams(block, len(totals))
    doc_idx = parent_indices(bounds)
    train_mask = _training_token_mask(block, bounds)
    counts = []
    for keys, total in zip(ngrams, totals):
        _, ngram_idx = np.unique(keys, return_inverse=True)
        counts.append(
            np.maximum(total[ngram_idx] - _count_in_own_document(ngram_idx, doc_idx), 0)
        )
    n_other_tokens = stats.n_tokens - np.diff(bounds)[doc_idx]
    bucket, estimates = _estimate_probabilities(
        counts, bounds, stats.n_docs - 1, n_other_tokens, stats.n_distinct
    )

    cell = bucket
    for estimate in estimates[1:]:
        cell = cell * _LOG2_BINS + np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
    encoded = pa.array(cell[train_mask]).dictionary_encode()
    cell_idx = encoded.indices.to_numpy().astype(np.intp)
    sums = {"tokens": train_mask} | {
        f"estimate_{size}": probs for size, probs in enumerate(estimates)
    }
    sums = {
        name: np.bincount(cell_idx, values[train_mask]).astype(float)
        for name, values in sums.items()
    }
    return pa.record_batch({"cell": encoded.dictionary} | sums)


def _count_in_own_document(ngram_idx: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(ngram_idx << 32 | np.arange(len(ngram_idx)))
    position = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(run_bounds(sorted_keys - position + doc_idx[position]))
    counts = np.empty(len(ngram_idx), dtype=np.int64)
    counts[position] = np.repeat(run_lengths, run_lengths)
    return counts


def _fit_mixture_weights(cells: pa.Table, order: int) -> np.ndarray:
    """Fit each bucket's mixture weights to maximise the likelihood of its held-out tokens.

    Every component available in a bucket gets a pseudocount of 1, so its weight is never zero.
    """
    cell, tokens, *sums = (column.to_numpy() for column in cells.columns)
    bucket = cell // _LOG2_BINS**order
    estimates = np.column_stack(sums) / tokens[:, None]
    longest_context = np.arange(order * _LOG2_BINS) // _LOG2_BINS
    available = np.arange(order + 1) <= longest_context[:, None] + 1

    weights = available / available.sum(axis=1, keepdims=True)
    for _ in range(_MAX_ITERATIONS):
        joint = weights[bucket] * estimates
        expected_counts = joint * (tokens / joint.sum(axis=1))[:, None]
        bucket_counts = np.column_stack(
            [np.bincount(bucket, counts, len(weights)) for counts in expected_counts.T]
        )
        bucket_counts = bucket_counts + available
        prev_weights, weights = weights, bucket_counts / bucket_counts.sum(
            axis=1, keepdims=True
        )
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _score_block(
    stats: _TrainingStats, weights: np.ndarray, block: Block, totals: list[np.ndarray]
) -> pa.RecordBatch:
    bounds, ngrams = _extract_ngrams(block, len(totals))
    counts = [
        total[np.unique(keys, return_inverse=True)[1]]
        for keys, total in zip(ngrams, totals)
    ]
    bucket, estimates = _estimate_probabilities(
        counts, bounds, stats.n_docs, stats.n_tokens, stats.n_distinct
    )
    interpolated = sum(
        weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    smoothed_total = stats.n_tokens + BASELINE_PSEUDOCOUNT * (stats.n_distinct + 1)
    baseline = (counts[0] + BASELINE_PSEUDOCOUNT) / smoothed_total
    return pa.record_batch(
        {
            "doc_id": block.docs["doc_id"],
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(counts[0] > 0, bounds[:-1], dtype=np.int64),
            "train_tokens": np.full(len(block.docs), stats.n_tokens),
            "base_score": np.add.reduceat(np.log10(baseline), bounds[:-1]),
            "score": np.add.reduceat(np.log10(interpolated), bounds[:-1]),
        }
    )
