"""Tests for the quality classifier on held-out documents and against a reference tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from ledger_lake.llm.boosting import fit_trees, sigmoid
from ledger_lake.llm.examples import sample_labelled_examples
from ledger_lake.llm.quality import quality_score, text_statistics, train_quality_model
from tests.llm.corpus import documents, labels, edge_case_rows, generate_text


def make_labeled_text(seed: int) -> tuple[str, int]:
    """Return a clean text with label 1, or a text corrupted in one of three ways with label 0."""
    text = generate_text(seed, 30 + seed % 70)
    corrupted_texts = [text.upper(), text.replace(" ", " | "), f"{text[:20]} " * 30]
    return (corrupted_texts[seed % 7], 0) if seed % 7 < 3 else (text, 1)


def test_boosted_trees_match_reference_traversal_and_learn_feature_interaction():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 5))
    targets = ((rows[:, 0] > 0.3) ^ (rows[:, 3] > -0.2)).astype(int)
    model = fit_trees(
        rows[:2500], targets[:2500], n_trees=30, depth=3, learning_rate=0.3
    )

    def predict_by_traversal(row):
        logit = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return sigmoid(logit)

    predicted = model.probabilities(rows[2500:])
    assert predicted == pytest.approx(
        [predict_by_traversal(row) for row in rows[2500:]]
    )
    assert ((predicted > 0.5) == targets[2500:]).mean() > 0.97


def test_text_statistics_are_finite_and_independent_of_batching():
    texts = pa.array([text for _, text in edge_case_rows()])
    batch_stats = text_statistics(texts)
    assert np.isfinite(batch_stats).all()
    per_row_stats = [text_statistics(texts[i : i + 1])[0] for i in range(len(texts))]
    assert np.array_equal(batch_stats, per_row_stats)


def test_sampling_respects_limit_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = documents(
        spark, [(n, f"t{n}") for n in range(6)] + [(1, "z"), (6, None), (None, "")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (6, 0),
        (99, 1),
    ]
    examples_df = sample_labelled_examples(docs_df, labels(spark, label_rows), most=10)
    assert sorted(map(tuple, examples_df.collect())) == [(1, 1, "z"), (6, 0, "")]
    assert (
        sample_labelled_examples(
            docs_df, labels(spark, [(n, 1) for n in range(6)]), most=3
        ).count()
        == 3
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rows = [(n, make_labeled_text(n)[0]) for n in range(400)] + edge_case_rows()
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, labels(spark, [(n, make_labeled_text(n)[1]) for n in range(250)])
    )
    scores = [row[0] for row in docs_df.select(quality_score(model)).collect()]
    assert [score >= 0.3 for score in scores[250:400]] == [
        make_labeled_text(n)[1] for n in range(250, 400)
    ]
    assert all(0 <= score <= 1 for score in scores)
    text_score_pairs = {
        (text or "", score) for (_, text), score in zip(rows, scores, strict=True)
    }
    assert len(text_score_pairs) == len(dict(text_score_pairs))


def test_scores_are_constant_with_empty_or_single_class_training_data(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b b"), (3, None)])
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(empty_df, labels(spark, []))
    assert {
        row[0] for row in docs_df.select(quality_score(untrained_model)).collect()
    } == {0.5}
    assert empty_df.select(quality_score(untrained_model)).collect() == []
    single_class_model = train_quality_model(docs_df, labels(spark, [(1, 1), (2, 1)]))
    assert all(
        row[0] > 0.7
        for row in docs_df.select(quality_score(single_class_model)).collect()
    )
