"""Tests that each query with a reference SQL definition matches it, including on edge cases."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import ledger_lake
from ledger_lake.crosscheck import definitions, build_relation_sql
from tests.awkward import write_edge_case_extract
from tests.comparison import assert_same_rows, run_sql

QUERIES = {
    name: query
    for path in sorted(Path(ledger_lake.__file__).parent.glob("*/sql"))
    for module in [importlib.import_module(f"ledger_lake.{path.parent.name}.queries")]
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in definitions()
}


@pytest.fixture(scope="module")
def extract(spark, data_root, tmp_path_factory) -> str:
    extract_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extract(data_root / "sf0.001", extract_dir)
    return str(extract_dir)


@pytest.fixture(scope="module")
def results(request, spark, extract):
    """Submit the selected queries and yield their futures by name.

    Queries run concurrently because a single query leaves most cores idle.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, extract).toArrow(), QUERIES[name])
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, extract):
    assert_same_rows(results[name].result(), run_sql(build_relation_sql(name), extract))
