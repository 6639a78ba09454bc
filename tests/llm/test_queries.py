"""Integration tests for the corpus queries on the sf0.01 dataset."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from ledger_lake.llm import queries, sql
from tests.comparison import assert_same_rows
from tests.llm.test_secrets import shaped_spans


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return read_column_by_id(folder, "documents", "text")


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.shingle_duplicates, sql.SHINGLE_DUPLICATES_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["shingles", "passages"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, folder).toArrow(), pa.table(connection.sql(statement))
        )


@pytest.mark.parametrize(
    ("query", "label", "held_out", "threshold"),
    [
        (queries.toxicity_scores, "toxic", (1, 3), 0.7),
        (queries.quality_scores, "quality", (0, 5), 0.3),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, folder, query, label, held_out, threshold
):
    true_labels = read_column_by_id(folder, "labels", label)
    scores = query(spark, folder).collect()
    assert all(
        row.held_out == (fold(row.doc_id, held_out[1]) == held_out[0]) for row in scores
    )
    assert all(row.predicted == (row.score >= threshold) for row in scores)
    eval_rows = [row for row in scores if row.held_out and row.doc_id in true_labels]
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in eval_rows)
        >= 0.95 * len(eval_rows)
        > 0
    )


def test_language_model_beats_baseline_on_held_out_texts(spark, folder, texts):
    scores = queries.language_model_scores(spark, folder).collect()
    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if fold(doc_id, 10) == 0
    }
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )


def test_token_digests_match_tiktoken(spark, folder, texts):
    vocabulary = queries.load_multilingual_vocabulary()
    reference = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    token_ids = {
        doc_id: reference.encode_ordinary(text) for doc_id, text in texts.items()
    }
    assert sorted(map(tuple, queries.token_round_trip(spark, folder).collect())) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha(",".join(map(str, token_ids[doc_id]))),
            sha(texts[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def test_secret_span_digests_match_reference_regexes(spark, folder, texts):
    for row in queries.secret_spans(spark, folder).collect():
        spans = [":".join(map(str, span)) for span in shaped_spans(texts[row.doc_id])]
        assert row.base_sha256 == sha(",".join(spans))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    items = [
        text.lower() for text in read_column_by_id(folder, "benchmark", "text").values()
    ]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.lower() for item in items)
    }
    results = queries.benchmark_leaks(spark, folder).collect()
    assert len(results) == len(texts)
    assert {row.doc_id for row in results if row.contaminated} == expected_ids != set()
