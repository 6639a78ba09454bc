"""Builders for small test datasets. All people, accounts and keys are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
    to_ddl,
)

SECRET = "made-up secret"
NOW = datetime(2025, 11, 9, 6, tzinfo=UTC)
TODAY = NOW.date()

_DEFAULT_VALUES = {
    "customer_id": "1",
    "first_name": "Ada",
    "last_name": "Quill",
    "date_of_birth": date(1980, 5, 17),
    "address": "12 Mill Lane",
    "city": "Eastby",
    "state": "VT",
    "zip": "02555",
    "account_id": "001",
    "account_type": "Savings",
    "opening_date": "2020-01-01",
    "balance": 100,
    "transaction_id": "T1",
    "transaction_date": "2025-03-01",
    "transaction_type": "Purchase",
    "amount": -5,
    "description": "Corner shop",
    "source_file": "file_1.csv",
}


def march_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025, the month used for test loads."""
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def row(
    record_id: str | None, ingested_at: datetime = march_timestamp(2), **overrides
) -> dict:
    """Build a staged row for any feed. :func:`staged_table` fills omitted fields with defaults."""
    return {"record_id": record_id, "ingestion_timestamp": ingested_at, **overrides}


def arrow_table(ddl: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a Spark DDL schema. Decimals may be given as strings or integers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    decimal_cols = [
        column.name for column in schema if pa.types.is_decimal(column.type)
    ]
    converted_records = [
        record
        | {
            name: Decimal(record[name])
            for name in decimal_cols
            if record[name] is not None
        }
        for record in records
    ]
    return pa.Table.from_pylist(converted_records, schema)


def staged_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    """Build a feed's staging table from rows created by :func:`row`."""
    records = (
        _DEFAULT_VALUES | values | {feed.key: values["record_id"]} for values in rows
    )
    return arrow_table(to_ddl(feed.staged_columns), records)


class BankDataFactory:
    """Creates DataFrames from inline test rows."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def frame(self, ddl: str, rows: Iterable[tuple]) -> DataFrame:
        names = StructType.fromDDL(ddl).names
        return self._frame(ddl, (dict(zip(names, values)) for values in rows))

    def customers(self, *rows: dict) -> DataFrame:
        return self._staged(CUSTOMERS, rows)

    def accounts(self, *rows: dict) -> DataFrame:
        return self._staged(ACCOUNTS, rows)

    def transactions(self, *rows: dict) -> DataFrame:
        return self._staged(TRANSACTIONS, rows)

    def cleansed_transactions(self, *rows: dict) -> DataFrame:
        return cleanse.cleanse_transactions_with_details(self.transactions(*rows), NOW)

    def _staged(self, feed: Feed, rows: Iterable[dict]) -> DataFrame:
        return self._spark.createDataFrame(staged_table(feed, rows))

    def _frame(self, ddl: str, records: Iterable[dict]) -> DataFrame:
        return self._spark.createDataFrame(arrow_table(ddl, records))


class LandingFolder:
    """A landing directory for test CSV files."""

    def __init__(self, directory: Path):
        directory.mkdir()
        self.path = str(directory)

    def put(self, name: str, *lines: str, header: str | None = None) -> Path:
        fields = next((feed.fields for feed in FEEDS if feed.name in name.lower()), ())
        file = Path(self.path, name)
        header = ",".join(fields) if header is None else header
        file.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
        return file


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, or of scalars for one column. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [column.to_pylist() for column in table.columns]
    return Counter(values[0] if len(values) == 1 else zip(*values))


def expected_multiset(*rows) -> Counter:
    """Build a multiset of expected rows to compare with :func:`collect_multiset`."""
    return Counter(rows)


def data_files(table_path: str) -> dict[str, set[str]]:
    """Return a table's Parquet file names, grouped by relative directory."""
    files_by_dir: dict[str, set[str]] = {}
    for path in Path(table_path).rglob("*.parquet"):
        files_by_dir.setdefault(str(path.parent.relative_to(table_path)), set()).add(
            path.name
        )
    return files_by_dir


def find_tables_containing(root: str, *search_terms: str) -> set[str]:
    """Return the tables under ``root`` whose Parquet files contain any of the search terms."""
    return {
        "/".join(part for part in path.relative_to(root).parts[:-1] if "=" not in part)
        for path in Path(root).rglob("*.parquet")
        for content in [str(pq.ParquetFile(path).read().to_pylist())]
        if any(term in content for term in search_terms)
    }
