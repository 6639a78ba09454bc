"""A quality classifier that uses gradient-boosted trees over document-level text statistics.

The features are language-agnostic. They distinguish prose from all-caps text, symbol noise, keyword
lists and repeated words. Scoring takes a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledger_lake.llm.arrays import count_distinct, from_lists, parent_indices, to_lists
from ledger_lake.llm.boosting import BoostedTrees, fit_trees
from ledger_lake.llm.examples import sample_labelled_examples
from ledger_lake.llm.texts import map_texts
from ledger_lake.llm.words import RunHasher, Words, between, split_words

_FINGERPRINT_BITS = 40


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Train on ``labels``, which has a ``doc_id`` and a ``label`` that is 1 for good documents.

    The trees are fitted to the features of at most ``max_examples`` documents, selected by
    :func:`sample_labelled_examples`. With no examples, the model predicts 0.5 for every text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = text_statistics(texts)
        return to_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    examples = sample_labelled_examples(docs, labels, max_examples)
    statistics = map_texts(extract_features, "array<double>", "text").alias(
        "statistics"
    )
    sample = examples.select("doc_id", "label", statistics).toArrow().sort_by("doc_id")
    _, values = from_lists(sample["statistics"].combine_chunks())
    features = values.reshape(-1, text_statistics(pa.array([""])).shape[1])
    return fit_trees(
        features, sample["label"].to_numpy(), n_trees, depth, learning_rate
    )


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is good. Deterministic; null is treated as empty."""
    return map_texts(
        lambda texts: pa.array(model.probabilities(text_statistics(texts))),
        "double",
        text,
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite features per text, covering size, character mix and repetition."""
    words = split_words(texts)
    statistics = _character_statistics(words) | _word_statistics(words)
    return np.column_stack(list(statistics.values()))


def _character_statistics(words: Words) -> dict[str, np.ndarray]:
    data, size = words.data, np.diff(words.offsets)
    masks = {
        "lower": between(data, "a", "z"),
        "upper": between(data, "A", "Z"),
        "digit": between(data, "0", "9"),
        "non_ascii": data >= 0x80,
        "space": data == ord(" "),
        "newline": data == ord("\n"),
        "full_stop": data == ord("."),
        "comma": data == ord(","),
    }
    counts = {
        kind: np.add.reduceat(mask, words.offsets[:-1], dtype=np.int32)
        for kind, mask in masks.items()
    }
    counts["symbol"] = size - sum(counts.values())
    return {"bytes": size - 1} | {
        f"{kind}_share": count / size for kind, count in counts.items()
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    n_words = np.diff(words.bounds)
    word_doc_idx = parent_indices(words.bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    hasher = RunHasher(hashes)

    def mean_by_doc(doc_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(n_words)) / np.maximum(n_words, 1)

    def max_by_doc(doc_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(n_words), dtype=values.dtype)
        np.maximum.at(result, doc_idx, values)
        return result

    statistics = {
        "words": n_words,
        "mean_word_bytes": mean_by_doc(word_doc_idx, lengths),
        "longest_word_bytes": max_by_doc(word_doc_idx, lengths),
        "short_word_share": mean_by_doc(word_doc_idx, lengths <= 3),
        "capitalised_share": mean_by_doc(
            word_doc_idx, between(words.data[words.starts], "A", "Z")
        ),
    }
    for size in (1, 2, 5):
        ngrams = hasher.of_all(size)
        start_doc = word_doc_idx[: len(ngrams)]
        end_doc = word_doc_idx[size - 1 :]
        keys = start_doc << _FINGERPRINT_BITS | (ngrams >> 64 - _FINGERPRINT_BITS).view(
            np.int64
        )
        distinct_keys, counts = count_distinct(keys[start_doc == end_doc])
        doc_idx = distinct_keys >> _FINGERPRINT_BITS
        statistics[f"repeated_{size}_gram_share"] = mean_by_doc(doc_idx, counts - 1)
        statistics[f"top_{size}_gram_share"] = max_by_doc(doc_idx, counts) / np.maximum(
            n_words, 1
        )
    return statistics
