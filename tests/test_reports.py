"""Tests for reports, audits and alerts, using examples small enough to verify by hand."""

from datetime import date
from decimal import Decimal

from ledger_lake.history.accounts import owners_as_of, ownership_history
from ledger_lake.monitoring import patterns
from ledger_lake.plans.cleanse import cleanse_accounts
from ledger_lake.quality.sampling import monetary_unit_sample
from ledger_lake.reports import balances
from tests.bank import NOW, collect_multiset, expected_multiset, march_timestamp, row


def make_transactions(bank, *entries: tuple[str, int | str]):
    """Build cleansed transactions T00, T01, ... for one account from (MM-DD, amount) pairs."""
    rows = (
        row(f"T{i:02d}", transaction_date=f"2025-{month_day}", amount=amount)
        for i, (month_day, amount) in enumerate(entries)
    )
    return bank.cleansed_transactions(*rows)


def test_historical_balances_are_derived_from_reported_balance(bank):
    accounts = cleanse_accounts(bank.accounts(row("001", balance=-10)), NOW)
    transactions = make_transactions(
        bank, ("03-30", -30), ("04-01", -5), ("04-03", 25), ("04-29", -10)
    )
    period = date(2025, 3, 1), date(2025, 4, 30)

    lines = balances.build_statement_lines(transactions, accounts)
    assert collect_multiset(lines, "line_no", "balance_after") == expected_multiset(
        (1, -20), (2, -25), (3, 0), (4, -10)
    )
    monthly_balances = balances.compute_monthly_balances(
        transactions, accounts, *period
    )
    actual = collect_multiset(
        monthly_balances,
        "days_open",
        "closing_balance",
        "lowest_balance",
        "days_negative",
    )
    assert actual == expected_multiset((31, -20, -20, 2), (30, -10, -25, 4))
    assert collect_multiset(
        balances.find_overdrafts(transactions, accounts, *period)
    ) == expected_multiset(
        ("001", date(2025, 3, 30), date(2025, 4, 2), 4, -25, False),
        ("001", date(2025, 4, 29), date(2025, 4, 30), 2, -10, True),
    )


def test_resolves_account_owner_as_of_transaction_date(bank):
    owner_change = row("001", march_timestamp(9, 23), customer_id="2")
    staged = bank.accounts(row("001"), row("001", march_timestamp(4)), owner_change)
    assert collect_multiset(
        ownership_history(staged), "customer_id", "valid_from", "valid_to"
    ) == expected_multiset(
        ("1", march_timestamp(2), march_timestamp(9, 23)),
        ("2", march_timestamp(9, 23), None),
    )
    owners = owners_as_of(
        make_transactions(bank, ("03-01", 1), ("03-08", 1), ("03-09", 1)), staged
    )
    assert collect_multiset(
        owners, "transaction_id", "customer_id_then", "customer_id_now"
    ) == expected_multiset(("T00", None, "2"), ("T01", "1", "2"), ("T02", "2", "2"))


def test_monetary_unit_sample_uses_inclusive_upper_bound(bank):
    amounts = ["4.999", "-0.001", 0, "9.999", "20.001"]
    transactions = make_transactions(bank, *(("03-01", amount) for amount in amounts))
    sample = monetary_unit_sample(transactions, start=5, interval=10)
    assert collect_multiset(
        sample, "transaction_id", "running_amount", "hits"
    ) == expected_multiset(("T01", 5, 1), ("T04", 35, 3))


def test_outlier_detection_is_independent_of_rows_per_task(bank):
    amounts = [*range(1, 10), 36, "36.01"]
    transactions = make_transactions(bank, *(("03-01", amount) for amount in amounts))
    for rows_per_task in (5, 100):
        outliers = patterns.detect_amount_outliers(
            transactions, rows_per_task=rows_per_task
        )
        assert collect_multiset(
            outliers, "amount", "median_amount", "median_deviation"
        ) == expected_multiset((Decimal("36.01"), 6, 3))


def test_pass_through_alert_requires_near_total_outflow_within_three_days(bank):
    transactions = make_transactions(
        bank,
        *[("03-01", 1000), ("03-03", -900)],
        *[("04-01", 1000), ("04-04", -1000)],
        *[("05-01", 1000), ("05-01", "-899.99")],
        *[("06-01", 999), ("06-01", -999)],
    )
    alerts = patterns.detect_pass_through_activity(transactions)
    assert collect_multiset(alerts) == expected_multiset(
        ("001", date(2025, 3, 1), 1000, 900)
    )
