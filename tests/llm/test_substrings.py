"""Test substring deduplication against a brute-force count of every word window."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_lake.llm import substrings
from ledger_lake.llm.substrings import remove_repeats
from ledger_lake.llm.texts import document_join_key
from ledger_lake.llm.workspace import Workspace
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    words_of,
)


def compute_brute_force_results(rows, window) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words_of(text))
    )
    results = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        removed_mask = np.zeros(len(words), dtype=bool)
        for start, ngram in enumerate(get_ngrams(words)):
            removed_mask[start : start + window] |= ngram_counts[ngram] > 1
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        results[doc_id, len(words), removed_mask.sum(), deduplicated_text] += 1
    return results


def passages() -> list[str]:
    """Generate texts with shared passages near the window size, near-duplicates and internal repeats."""
    texts = [
        f"{generate_text(n, n % 50)} {generate_text(500, 28 + n % 15)}\n{generate_text(99 + n, 9)}"
        for n in range(90)
    ]
    texts += [apply_random_edits(generate_text(501, 300), n, n % 5) for n in range(30)]
    texts += [
        "ha " * 35,
        "ho " * 36,
        "a b c " * 40,
        f"{generate_text(502, 40)} and {generate_text(502, 40)}",
    ]
    return (
        texts
        + [generate_text(503, 34)] * 2
        + [generate_text(504, 35)] * 2
        + [generate_text(504, 35).upper()]
    )


@pytest.mark.parametrize("window", [35, 3])
def test_deduplication_matches_brute_force(spark, setting, window):
    if window == 3:
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [*enumerate(passages()), *edge_case_rows()]
    deduplicated_df = remove_repeats(
        documents(spark, rows), window, single_spaces=True
    ).drop("removed")
    assert Counter(
        map(tuple, deduplicated_df.collect())
    ) == compute_brute_force_results(rows, window)


def test_preserves_whitespace_of_retained_words(spark):
    rows = [
        (1, "  keep\n\na b c\tthis  a b c"),
        (2, "a b c d\n"),
        (3, " all\tof it "),
        (4, None),
    ]
    result_rows = (
        remove_repeats(documents(spark, rows), window=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result_rows] == [
        "  keep\n\nthis  ",
        "d\n",
        " all\tof it ",
        "",
    ]
    assert [list(map(tuple, row.removed)) for row in result_rows] == [
        [(1, 4), (5, 8)],
        [(0, 3)],
        [],
        [],
    ]


def test_path_compaction_stops_at_graph_branches(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(1000)] for letter in "ab")
    rows = list(
        enumerate(map(" ".join, [words_a, words_a, words_b, words_b, words_b[300:700]]))
    )
    texts_df = documents(spark, rows).select(document_join_key().alias("key"), "text")
    with Workspace(spark) as workspace:
        paths = substrings._compact_paths(
            substrings._find_repeated_segments(texts_df, 35, workspace)
        ).collect()
    spans_by_doc = {row.key.id: list(map(tuple, row.spans)) for row in paths}
    assert spans_by_doc[0] == spans_by_doc[1] == [(0, 966)]
    long_path_counts = {
        doc_id: sum(end - start > 200 for start, end in spans_by_doc[doc_id])
        for doc_id in (2, 3, 4)
    }
    assert long_path_counts == {2: 3, 3: 3, 4: 1}
    assert max(map(len, spans_by_doc.values())) <= 5


def test_span_verification_rejects_hash_collisions(spark):
    rows = [(1, "a b c"), (2, "a\nb  c"), (3, "a b d")]
    texts_df = documents(spark, rows).select(document_join_key().alias("key"), "text")
    candidate_spans = F.array(F.struct(F.lit(0), F.lit(1))).cast(
        "array<struct<start bigint, end bigint>>"
    )
    verified_rows = substrings._verify_spans(
        texts_df.withColumn("spans", candidate_spans), 3
    ).collect()
    assert {row.key.id: len(row.spans) for row in verified_rows} == {1: 1, 2: 1, 3: 0}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    deduplicated_df = remove_repeats(documents(spark, rows))
    assert list(map(tuple, deduplicated_df.collect())) == [(1, 0, 0, [], "")] * len(
        rows
    )
