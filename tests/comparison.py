"""Helpers for comparing Spark results with equivalent DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from ledger_lake.crosscheck import prepend_ctes
from ledger_lake.extract import TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a statement with an extract's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def query_reference_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a statement with the library's reference CTEs available and return its rows."""
    return _rows(run_sql(prepend_ctes(statement), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small float tolerance."""
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            "timestamp" if pa.types.is_timestamp(column.type) else str(column.type),
        )
        for column in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_cols = [
        column.name for column in table.schema if not pa.types.is_floating(column.type)
    ]
    return _rows(table.sort_by([(name, "ascending") for name in non_float_cols]))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
