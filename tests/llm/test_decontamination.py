"""Tests for benchmark decontamination against a dynamic-programming edit distance."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from ledger_lake.llm.decontamination import BenchmarkIndex, drop_leaks, find_leaks
from ledger_lake.llm.edit_search import min_substring_edit_distance
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [(n, generate_text(7000 + n, 8 + 2 * n)) for n in range(30)] + [
    (30, generate_text(7030, 300))
]


def reference_edit_distance(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)
    )


@pytest.fixture(scope="module")
def index():
    return BenchmarkIndex(
        pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "text"]), 0.2, 0.95
    )


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (rng.choices(range(4), k=rng.randint(n, 90)) for n in (1, 0))
        assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("share, least_recall", [(0, 1), (0.1, 0.98), (0.2, 0.95)])
def test_finds_edited_items_with_exact_edit_distance(index, share, least_recall):
    injected_items = [BENCHMARK_ITEMS[n % len(BENCHMARK_ITEMS)] for n in range(400)]
    texts = [
        f"{generate_text(n, n % 20)} {apply_random_edits(item, n, int(share * len(item.split())))} {generate_text(n, n % 9)}"
        for n, (_, item) in enumerate(injected_items)
    ]
    leaks_per_text = index.find(pa.array(texts)).to_pylist()
    assert sum(map(bool, leaks_per_text)) >= least_recall * len(texts)
    for leaks, (item_id, item), text in zip(leaks_per_text, injected_items, texts):
        edits, end = reference_edit_distance(item.split(), text.split())
        assert leaks in ([], [{"item_id": item_id, "edits": edits, "end_word": end}])


def test_clean_texts_and_half_items_are_not_flagged(index):
    texts = [generate_text(n, 500) for n in range(200)]
    for _, item in BENCHMARK_ITEMS:
        texts += [item[: len(item) // 2], item[len(item) // 2 :]]
    assert not any(index.find(pa.array(texts)).to_pylist())


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_find_leaks_handles_edge_cases_with_single_or_sharded_index(spark, index_bytes):
    first_item = BENCHMARK_ITEMS[3][1]
    second_item = BENCHMARK_ITEMS[9][1]
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, "one"),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    contaminated_rows = [
        (1, first_item.upper().replace(" ", "!! ")),
        (2, f"{generate_text(1, 30_000)} {second_item}\n{first_item}"),
        (None, second_item),
        (None, second_item),
    ]
    docs_df = documents(spark, [*contaminated_rows, *edge_case_rows()])
    items = benchmark(spark, items)
    results = find_leaks(docs_df, items, index_bytes=index_bytes).collect()
    assert len(results) == docs_df.count()
    leaks = Counter(
        (row.doc_id, *(leak[0] for leak in row.leaks)) for row in results if row.leaks
    )
    assert leaks == {
        (1, 1): 1,
        (2, 1, 2): 1,
        (None, 2): 2,
        (9004, None): 1,
        (9005, None): 1,
    }


def test_drop_leaks_preserves_columns_and_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[5][1]), (2, "clean")])
    items_df = benchmark(spark, BENCHMARK_ITEMS[:6])
    assert (
        drop_leaks(docs_df, items_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )
    assert drop_leaks(docs_df, benchmark(spark, [])).count() == 2
    assert drop_leaks(documents(spark, []), items_df).count() == 0
