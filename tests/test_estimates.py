"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import bisect
import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from ledger_lake.estimates import distinct, distribution, queries
from ledger_lake.extract import Extract
from ledger_lake.sources.catalog import FEEDS
from tests.bank import collect_multiset, expected_multiset, row
from tests.comparison import query_reference_rows


@pytest.fixture(scope="module")
def extract(data_root) -> str:
    return str(data_root / "sf0.1")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, extract):
    result_rows = queries.approx_column_cardinality(spark, extract).collect()
    assert len(result_rows) == sum(len(feed.staged_columns) for feed in FEEDS)
    for table, column, non_null_count, estimate in result_rows:
        counts_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        [(exact_non_null_count, exact_distinct_count)] = query_reference_rows(
            counts_sql, extract
        )
        assert (non_null_count, estimate) == (
            exact_non_null_count,
            approx_count(exact_distinct_count),
        )


def test_cardinality_counts_empty_strings_but_not_nulls(bank):
    df = bank.frame("text string, nothing date", [("", None), ("", None), (" ", None)])
    actual = collect_multiset(
        distinct.estimate_column_cardinality("odd", df).drop("table_name")
    )
    assert actual == expected_multiset(("text", 3, 2), ("nothing", 0, 0))


def test_active_customers(spark, extract):
    customers_by_day = defaultdict(list)
    facts_sql = "SELECT transaction_date, dim_customer_id FROM fact_transactions"
    for day, customer_id in query_reference_rows(
        f"{facts_sql} WHERE dim_customer_id IS NOT NULL", extract
    ):
        customers_by_day[day].append(customer_id)

    def count_active_customers(end_date: date, days: int) -> int:
        return len(
            set().union(
                *(
                    customers_by_day.get(end_date - timedelta(offset), ())
                    for offset in range(days)
                )
            )
        )

    result_rows = queries.approx_active_customers(spark, extract).collect()
    assert sorted(day for day, *_ in result_rows) == sorted(customers_by_day)
    for day, transaction_count, *estimates in result_rows:
        assert transaction_count == len(customers_by_day[day])
        assert estimates == [
            approx_count(count_active_customers(day, days)) for days in (1, 7, 30)
        ]

    sketches_df = distinct.daily_customer_sketches(
        Extract(spark, extract).star.fact_transactions
    )
    quarter_estimate = distinct.estimate_active_customers(
        sketches_df, date(2025, 1, 1), date(2025, 3, 31)
    )
    assert quarter_estimate == approx_count(
        count_active_customers(date(2025, 3, 31), 90)
    )


def test_amount_quantiles(spark, extract):
    reference_rows = query_reference_rows(
        "SELECT date_trunc('month', transaction_date)::DATE AS month, transaction_type, "
        "list_sort(list(abs(amount))) AS sizes FROM int_transactions GROUP BY ALL",
        extract,
    )
    amounts_by_group = {
        (month, transaction_type): amounts
        for month, transaction_type, amounts in reference_rows
    }
    for month, transaction_type, count, *estimates in queries.approx_amount_quantiles(
        spark, extract
    ).collect():
        amounts = amounts_by_group.pop((month, transaction_type))
        assert count == len(amounts)
        for percentile, estimate in zip((50, 90, 99), estimates):
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect(amounts, estimate)
            target_rank = math.ceil(count * percentile / 100)
            tolerance = math.ceil(count / 1000)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_hot_accounts(spark, extract):
    counts_sql = "SELECT trim(account_id, ' ') AS id, count(*) FROM stg_transactions"
    exact_counts = dict(
        query_reference_rows(f"{counts_sql} WHERE id <> '' GROUP BY id", extract)
    )
    exact_total = sum(exact_counts.values())
    result_rows = queries.approx_hot_accounts(spark, extract).collect()
    hot_accounts = {
        account_id
        for account_id, count in exact_counts.items()
        if count >= 0.002 * exact_total
    }
    assert hot_accounts and hot_accounts <= {
        account_id for account_id, *_ in result_rows
    }
    for account_id, estimate, total_rows in result_rows:
        assert (
            total_rows == exact_total
            and exact_counts[account_id] >= 0.001 * exact_total
        )
        assert abs(estimate - exact_counts[account_id]) <= 0.001 * exact_total


def test_no_hot_accounts_when_all_account_ids_are_blank(bank):
    assert distribution.find_frequent_accounts(
        bank.transactions(row("T1", account_id=" "))
    ).isEmpty()
