"""Pipeline tests on a corpus with injected cases. The low-quality text and secret are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ledger_lake.llm.bpe import decode
from ledger_lake.llm.queries import load_multilingual_vocabulary
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(700, 25)
CLEAN_DOCS = {n: generate_text(n, 80 + n) for n in range(120)}
LOW_QUALITY_DOCS = {
    n: f"{generate_text(n, 2).upper()}!! " * 50 for n in range(200, 260)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[7],
    301: apply_random_edits(CLEAN_DOCS[100], 1, 2),
    302: f"{generate_text(302, 60)} {apply_random_edits(BENCHMARK_ITEM, 2, 2)} {generate_text(303, 20)}",
    303: f"{generate_text(304, 120)} token={'9f3a' * 5} end",
}


def as_documents(spark, rows):
    rows = [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows]
    return spark.createDataFrame(rows, COLUMNS).coalesce(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    label_rows = [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    tables = {
        "documents": as_documents(
            spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ),
        "labels": spark.createDataFrame(
            label_rows, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_filters_redacts_and_keeps_clean_documents(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = tokens_df.select(
        "doc_id", decode("token_ids", load_multilingual_vocabulary()).cast("string")
    )
    expected = CLEAN_DOCS | {303: f"{generate_text(304, 120)} [REDACTED] end"}
    assert sorted(map(tuple, decoded_df.collect())) == sorted(expected.items())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_does_not_modify_edge_case_rows_and_handles_empty_input(
    spark, folder, name, stage
):
    docs_df = with_conflicting_columns(as_documents(spark, edge_case_rows()))
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    input_rows = Counter(docs_df.collect())
    output_rows = Counter(result_df.collect())
    assert output_rows <= input_rows
    if name != "quality_classifier":
        assert (input_rows - output_rows).total() == (
            3 if name == "ngram_jaccard_join" else 0
        )
    assert stage(spark, as_documents(spark, []), folder).collect() == []


def test_encode_tokens_handles_edge_case_rows_and_empty_input(spark, folder):
    for rows in (edge_case_rows(), []):
        docs_df = with_conflicting_columns(as_documents(spark, rows))
        tokens_df = corpus_pipeline.encode_tokens(spark, docs_df, folder).select(
            "doc_id", "n_bytes"
        )
        expected = Counter(
            (doc_id, len((text or "").encode())) for doc_id, text in rows
        )
        assert Counter(map(tuple, tokens_df.collect())) == expected
