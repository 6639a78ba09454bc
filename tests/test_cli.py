"""Test the CLI end to end, from CSV files to reports. All people and keys are fake test data."""

import pytest

from ledger_lake import cli
from ledger_lake.extract import TABLES
from ledger_lake.marts import MARTS
from ledger_lake.plans.load import validate_star
from ledger_lake.plans.star import StarSchema
from ledger_lake.privacy.erasure import erase_customers
from ledger_lake.sources.catalog import INT_CUSTOMERS
from ledger_lake.sources.tables import Table
from tests.bank import (
    NOW,
    SECRET,
    collect_multiset,
    expected_multiset,
    find_tables_containing,
)


@pytest.fixture
def run(lake, monkeypatch):
    monkeypatch.setenv(cli.SECRET_VARIABLE, SECRET)
    return lambda *args: cli.main(
        [*args, "--lake", lake.root, "--run-time", NOW.isoformat()]
    )


@pytest.fixture
def first_day(landing):
    landing.put(
        "customers_1.csv", "1,Ada,Quill,1980-05-17,12 Mill Lane,Eastby,VT,02555"
    )
    landing.put(
        "accounts_1.csv", "001,1,Savings,2020-01-01,100", "002,1,Credit,2020-01-01,-9"
    )
    landing.put(
        "transactions_1.csv",
        "T1,001,2025-03-01,Transfer,-5,Transfer to 002 ref 1",
        "T2,002,2025-03-02,Transfer,5,Transfer from 001 ref 1",
    )
    return landing


def get_transaction_owners(lake):
    star = StarSchema.read(lake)
    joined_df = star.fact_transactions.join(
        star.dim_customers, "dim_customer_id", "left"
    )
    return collect_multiset(joined_df, "transaction_id", "customer_id")


def test_all_marts_are_written_and_erasure_removes_customer_data(
    bank, lake, first_day, run
):
    first_day.put(
        "customers_2.csv", "2,Ada,Quil,1980-05-17,12 Mill Lane,Newby,VT,99999"
    )
    run("daily", "--landing", first_day.path, "--retries", "0")
    reviews_df = bank.frame(TABLES["fraud_reviews"], [(1, "T1", True, NOW)])
    lake.save("staging", "fraud_reviews", reviews_df)
    run("report", *MARTS)
    run("watch")

    overview_df = lake.open("marts", "customer_overview").filter("customer_id = '1'")
    assert collect_multiset(
        overview_df, "age", "current_balance", "money_out"
    ) == expected_multiset((45, 100, 5))
    assert collect_multiset(
        lake.open("marts", "transfer_reconciliation"), "status"
    ) == expected_multiset("matched")
    assert collect_multiset(
        lake.open("marts", "fraud_funds_tracing"), "account_id"
    ) == expected_multiset("001", "002")
    assert lake.open("marts", "monthly_account_balances").count() == 13
    assert lake.open("marts", "live_daily_totals").count() == 2

    erase_customers(lake, bank.frame(TABLES["erasure_requests"], [(1, "1", NOW)]))
    assert not find_tables_containing(lake.root, "Eastby", "'02555'")
    assert find_tables_containing(lake.root, "Newby") > {"marts/customer_history"}
    # Accounts are retained after erasure and still reference their owner, by ID only.
    tables_with_customer_id = find_tables_containing(
        lake.root, "customer_id': '1'", "person_id': '1'"
    )
    assert tables_with_customer_id - find_tables_containing(
        lake.root, "'account_id'"
    ) == {"control/erasure_receipts"}


def test_commands_exit_with_clear_error_on_missing_key_or_input(run, monkeypatch):
    with pytest.raises(SystemExit, match="int_customers is missing"):
        run("load")
    monkeypatch.delenv(cli.SECRET_VARIABLE)
    with pytest.raises(SystemExit, match=cli.SECRET_VARIABLE):
        run("cleanse")
