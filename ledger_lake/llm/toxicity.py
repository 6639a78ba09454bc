"""Score toxicity with a k-nearest-neighbours classifier using exact TF-IDF cosine similarity.

A few abusive words make a text toxic regardless of its topic, but over the full vocabulary the
other words would determine its neighbours. Terms are therefore limited to words associated with the
label by a likelihood-ratio test (Dunning, 1993). All other words share one out-of-vocabulary term,
so a vector also captures the density of abusive words. Neighbour votes are weighted by inverse
distance and converted to a probability by Platt scaling on cross-validated votes (Platt, 1999).

Training scans the corpus for document frequencies. Scoring is one more scan, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import (
    count_distinct,
    from_lists,
    parent_indices,
    to_lists,
    to_struct,
)
from ledger_lake.llm.block_max import BlockMaxIndex, SparseRows
from ledger_lake.llm.boosting import sigmoid
from ledger_lake.llm.examples import sample_labelled_examples
from ledger_lake.llm.texts import map_texts
from ledger_lake.llm.words import RunHasher, split_normalised_words
from ledger_lake.llm.workspace import Workspace
from ledger_lake.operators.dedup import top_n_per_group

_FOLDS = 5
_OOV_TERM = 0
# Added to every distance so that an identical example gets a large but finite weight.
_MIN_DISTANCE = 0.01
# A term must be at least this many times more likely in toxic examples than in non-toxic ones. With
# many examples even a weak association is significant, and common words would dominate the vectors.
_MIN_LIFT = 8
_DEDUP_SHINGLE_WORDS = 5

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id bigint, label int, cosine double>>"
)


class KnnClassifier:
    """A distance-weighted k-NN classifier over term counts, using ``size`` neighbours."""

    def __init__(
        self, counts: SparseRows, labels: np.ndarray, idf: np.ndarray, size: int
    ):
        self._labels = labels
        self._idf = idf
        self._size = size
        vectors = tf_idf(counts, idf)
        # Sort by rarest term, then by out-of-vocabulary weight, to tighten the block-max bounds.
        first = vectors.bounds[:-1]
        last = vectors.bounds[1:] - 1
        self._order = np.lexsort((vectors.weights[first], vectors.terms[last]))
        self._index = BlockMaxIndex(vectors.take(self._order), len(idf))

    def vote(self, counts: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's vote log odds, neighbour indices and cosine similarities."""
        positions, cosines = self._index.search(tf_idf(counts, self._idf), self._size)
        neighbours = self._order[positions]
        weights = 1 / (1 - cosines + _MIN_DISTANCE)
        # Additive smoothing: each class starts with the weight of one zero-similarity example.
        non_toxic, toxic = (
            1 + (weights * (self._labels[neighbours] == label)).sum(1)
            for label in (0, 1)
        )
        return np.log(toxic / non_toxic), neighbours, cosines


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: vocabulary fingerprints, labelled examples and calibration parameters."""

    vocabulary: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    jury: KnnClassifier
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's calibrated score, with its nearest neighbours as evidence."""
        log_odds, neighbours, cosines = self.jury.vote(
            count_terms(texts, self.vocabulary)
        )
        neighbour_indices = neighbours.ravel()
        evidence = to_struct(
            doc_id=self.doc_ids[neighbour_indices],
            label=self.labels[neighbour_indices],
            cosine=cosines.ravel(),
        )
        return to_struct(
            score=sigmoid(self.intercept + self.slope * log_odds),
            evidence=to_lists(
                np.arange(len(texts) + 1) * neighbours.shape[1], evidence
            ),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    n_neighbours: int = 7,
) -> ToxicityModel:
    """Train a model from ``labels``, which has columns ``doc_id`` and ``label`` (1 for toxic).

    The model stores up to ``max_terms`` weights for each of up to ``max_examples`` documents, which
    are selected by :func:`sample_labelled_examples` and then deduplicated. Document frequencies are
    computed over all of ``docs``. With no examples every text scores 0.5; with examples of only one
    class, every score is close to that class's label.
    """
    with Workspace(docs.sparkSession) as workspace:
        fold = F.pmod(F.hash("doc_id"), F.lit(_FOLDS))
        deduplicated = _deduplicate_examples(
            sample_labelled_examples(docs, labels, max_examples)
        )
        examples = workspace.keep(deduplicated.withColumn("fold", fold))
        vocabulary, selected_by_fold = _select_predictive_words(examples, max_terms)
        features = examples.select(
            "doc_id", "label", "fold", _term_counts(vocabulary).alias("row")
        )
        sample = (
            features.select("doc_id", "label", "fold", "row.*")
            .toArrow()
            .sort_by("doc_id")
        )

    bounds, terms = from_lists(sample["terms"].combine_chunks())
    counts = SparseRows(bounds, terms, from_lists(sample["counts"].combine_chunks())[1])
    sample_labels = sample["label"].to_numpy()
    folds = sample["fold"].to_numpy()
    idf = _inverse_document_frequencies(docs, vocabulary)

    log_odds = np.zeros(len(sample_labels))
    for fold in range(_FOLDS):
        test_indices = np.flatnonzero(folds == fold)
        train_indices = np.flatnonzero(folds != fold)
        fold_idf = idf * np.append(True, selected_by_fold[:, fold])
        classifier = KnnClassifier(
            counts.take(train_indices),
            sample_labels[train_indices],
            fold_idf,
            n_neighbours,
        )
        log_odds[test_indices], _, _ = classifier.vote(counts.take(test_indices))

    doc_ids = sample["doc_id"].to_numpy().astype(np.int64)
    classifier = KnnClassifier(counts, sample_labels, idf, n_neighbours)
    return ToxicityModel(
        vocabulary,
        doc_ids,
        sample_labels,
        classifier,
        *_calibrate(log_odds, sample_labels),
    )


def score_toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a struct of ``score`` (0 to 1) and ``evidence`` (the neighbours, nearest first).

    Ties are broken deterministically, so identical texts get identical results. Null or empty text
    scores the same as any other text with no vocabulary words.
    """
    return map_texts(model.judge, _PREDICTION_SCHEMA, text)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Count term occurrences in each text. Vocabulary word ``i`` maps to term ``i + 1``.

    Term 0 counts out-of-vocabulary words plus an end-of-text token, so no vector is empty.
    """
    words = split_normalised_words(texts)
    n_terms = len(vocabulary) + 1
    vocab_indices = pc.index_in(
        words.hashes().view(np.int64), value_set=pa.array(vocabulary, pa.int64())
    )
    term_ids = vocab_indices.fill_null(_OOV_TERM - 1).to_numpy() + 1
    row_offsets = np.arange(len(texts) + 1) * n_terms
    keys, counts = count_distinct(
        np.append(
            row_offsets[parent_indices(words.bounds)] + term_ids, row_offsets[:-1]
        )
    )
    return SparseRows(np.searchsorted(keys, row_offsets), keys % n_terms, counts)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors, using square-root term frequencies."""
    row_indices = parent_indices(counts.bounds)
    weights = np.sqrt(counts.weights) * idf[counts.terms]
    norms = np.sqrt(np.bincount(row_indices, weights**2))
    return SparseRows(counts.bounds, counts.terms, weights / norms[row_indices])


def _term_counts(vocabulary: np.ndarray) -> Column:
    def vectorise(texts: pa.Array) -> pa.Array:
        counts = count_terms(texts, vocabulary)
        return to_struct(
            terms=to_lists(counts.bounds, counts.terms),
            counts=to_lists(counts.bounds, counts.weights),
        )

    return map_texts(vectorise, "terms array<bigint>, counts array<bigint>", "text")


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    terms = docs.select(
        F.explode_outer(_term_counts(vocabulary)["terms"]).alias("term")
    )
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    for term, count in terms.groupBy("term").count().collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_frequencies[_OOV_TERM]) / (1 + doc_frequencies))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates by keeping one example per label and MinHash value.

    Otherwise every word of a heavily duplicated toxic text would appear to predict the label.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        doc_indices = parent_indices(words.bounds)
        starts = np.arange(len(words.starts))
        ends = np.minimum(starts + _DEDUP_SHINGLE_WORDS, words.bounds[doc_indices + 1])
        is_shingle = (ends - starts == _DEDUP_SHINGLE_WORDS) | (
            starts == words.bounds[doc_indices]
        )
        minhashes = np.full(len(texts), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(
            minhashes,
            doc_indices[is_shingle],
            RunHasher(words.hashes()).of(starts, ends)[is_shingle],
        )
        return pa.array(minhashes.view(np.int64))

    hashed_examples = examples.withColumn(
        "family", map_texts(compute_minhashes, "bigint", "text")
    )
    return top_n_per_group(hashed_examples, ["family", "label"], ["doc_id"], 1, "place")


def _select_predictive_words(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the words most strongly associated with toxic examples.

    Return their fingerprints and a word-by-fold mask of whether each word is still significant
    with that fold held out.
    """

    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        return to_lists(words.bounds, words.hashes().view(np.int64))

    # Count with each fold held out in turn. The last index matches no fold, so it covers all folds.
    count_aggs = [
        F.struct(
            F.count_if((F.col("fold") != fold) & (F.col("label") == 1)).alias("toxic"),
            F.count_if(F.col("fold") != fold).alias("all"),
        )
        for fold in range(_FOLDS + 1)
    ]
    totals = examples.agg(*count_aggs).first()
    fold_scores = [
        _significance(F.col("tallies")[fold], total)
        for fold, total in enumerate(totals)
    ]
    word = F.explode(F.array_distinct(map_texts(hash_words, "array<bigint>", "text")))
    selected = (
        examples.select("fold", "label", word.alias("word"))
        .groupBy("word")
        .agg(F.array(*count_aggs).alias("tallies"))
        .filter(F.col("tallies")[_FOLDS]["toxic"] > 1)
        .select("word", F.array(*fold_scores).alias("significance"))
        .filter(F.col("significance")[_FOLDS] > 0)
        .orderBy(F.col("significance")[_FOLDS].desc(), "word")
        .limit(max_terms)
        .toArrow()
    )
    _, significance = from_lists(selected["significance"].combine_chunks())
    return selected["word"].to_numpy(), significance.reshape(-1, _FOLDS + 1) > 0


def _significance(doc_counts: Column, totals: Row) -> Column:
    """Return the penalised log-likelihood gain of a higher toxic rate for examples with a word.

    The penalty, the log of the number of examples, filters out chance associations.
    """

    def log_likelihood(toxic: Column, size: Column) -> Column:
        terms = [
            count * F.log(F.try_divide(count, size)) for count in (toxic, size - toxic)
        ]
        return F.zeroifnull(terms[0]) + F.zeroifnull(terms[1])

    n_toxic = F.lit(totals["toxic"])
    n_examples = F.lit(totals["all"])
    gain = (
        log_likelihood(doc_counts["toxic"], doc_counts["all"])
        + log_likelihood(n_toxic - doc_counts["toxic"], n_examples - doc_counts["all"])
        - log_likelihood(n_toxic, n_examples)
    )
    non_toxic_with_word = doc_counts["all"] - doc_counts["toxic"]
    meets_min_lift = (
        doc_counts["toxic"] * (n_examples - n_toxic)
        >= _MIN_LIFT * non_toxic_with_word * n_toxic
    )
    return F.when(meets_min_lift & (gain > 0), gain - F.log(n_examples)).otherwise(0.0)


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope using Newton's method on smoothed labels."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([np.ones(len(log_odds)), log_odds])
    ridge = 1e-3
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (fitted * (1 - fitted))) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (fitted - targets) + ridge * coefficients
        )
        coefficients -= step / max(1.0, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])
