"""Edge-case tests for reports and alerts, using small inputs and hand-computed results."""

from datetime import date, timedelta
from itertools import accumulate

from ledger_lake.monitoring import queries as monitoring
from ledger_lake.reports import queries as reports
from tests.bank import expected_multiset, row

START_DATE = date(2025, 3, 1)


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def test_daily_totals_include_rows_with_missing_type_or_account(answer):
    transactions = [
        row("T1"),
        row("T2", amount=7),
        row("T3", account_id="?", amount=None),
    ]
    transactions.append(row("T4", transaction_type=None, account_id=None))
    actual = answer(
        reports.daily_type_totals, accounts=[row("001")], transactions=transactions
    )
    assert actual == expected_multiset(
        (START_DATE, "purchase", 3, 1, 7, 5), (START_DATE, None, 1, 0, 0, 5)
    )


def test_rollup_depth_distinguishes_null_keys_from_subtotals(answer):
    actual = answer(
        reports.star_rollup,
        customers=[row("1")],
        accounts=[row("001")],
        transactions=[row("T1"), row("T2"), row("T3", account_id=None, amount=3)],
    )
    assert actual == expected_multiset(
        (0, None, None, None, None, 3, 1, 3, 10),
        (1, 2025, None, None, None, 3, 1, 3, 10),
        (2, 2025, 3, None, None, 3, 1, 3, 10),
        (3, 2025, 3, "VT", None, 2, 1, 0, 10),
        (3, 2025, 3, None, None, 1, 0, 3, 0),
        (4, 2025, 3, "VT", "savings", 2, 1, 0, 10),
        (4, 2025, 3, None, None, 1, 0, 3, 0),
    )


def test_top_customers_breaks_ties_by_id_and_computes_share_of_full_state_total(answer):
    ids = [str(n) for n in range(1, 13)]
    actual = answer(
        reports.top_customers_by_state,
        *("place", "customer_id", "share"),
        customers=[row(id_, state="" if id_ == "12" else "VT") for id_ in ids],
        accounts=[row(id_, customer_id=id_) for id_ in ids],
        transactions=[
            row(id_, account_id=id_, amount=-6 if id_ == "7" else -1) for id_ in ids
        ],
    )
    tied_ids = ["1", "10", "11", "2", "3", "4", "5", "6", "8"]
    assert actual == expected_multiset(
        (1, "7", 6 / 16), *((n, id_, 1 / 16) for n, id_ in enumerate(tied_ids, 2))
    )


def test_balance_percentiles_use_nearest_rank(answer):
    accounts = [row(str(n), balance=n) for n in range(1, 102)]
    accounts += [row(f"L{n}", account_type="loan", balance=-n) for n in (0, 1)]
    actual = answer(reports.balance_distribution, accounts=accounts)
    assert actual == expected_multiset(
        ("savings", 101, 5151, 0, 11, 51, 91, 100, 201 / 5151),
        ("loan", 2, -1, 1, -1, -1, 0, 0, None),
    )


def test_account_becomes_dormant_at_90_idle_days(answer):
    actual = answer(
        reports.dormant_accounts,
        *("account_id", "last_activity", "idle_days", "owner_active"),
        accounts=[
            row("a"),
            row("b"),
            row("c", customer_id="2", opening_date="2025-07-01"),
        ],
        transactions=[
            row("T1", account_id="a", transaction_date="2025-07-02"),
            row(
                "T2",
                account_id="a",
                transaction_date="2025-09-30",
                transaction_type="Fee",
            ),
            row(
                "T3",
                account_id="b",
                transaction_date="2025-07-03",
                transaction_type=None,
            ),
            row("T4", account_id="c", transaction_date="2025-10-01"),
        ],
    )
    assert actual == expected_multiset(
        ("a", date(2025, 7, 2), 90, True), ("c", None, 91, False)
    )


def test_cohort_activity_includes_inactive_months_but_not_months_before_opening(answer):
    dates = ("2025-07-31", "2025-08-01", "2025-08-31", "2025-10-01")
    actual = answer(
        reports.opening_cohort_activity,
        accounts=[
            row(account_id, opening_date="2025-08-31") for account_id in ("001", "002")
        ],
        transactions=[row(date_str, transaction_date=date_str) for date_str in dates],
    )
    august = date(2025, 8, 1)
    assert actual == expected_multiset(
        (august, august, 0, 2, 1, 0.5), (august, date(2025, 9, 1), 1, 2, 0, 0)
    )


def test_cross_holding_counts_each_account_type_once_per_customer(answer):
    holdings = [
        "1 savings",
        "1 savings",
        "1 loan",
        "2 savings",
        "3 checking",
        "4 checking",
    ]
    accounts = [
        row(str(n), customer_id=customer_id, account_type=account_type)
        for n, (customer_id, account_type) in enumerate(map(str.split, holdings))
    ]
    assert answer(
        reports.product_cross_holding, accounts=accounts
    ) == expected_multiset(
        ("savings", "loan", 2, 1, 0.5, 2.0), ("loan", "savings", 1, 1, 1.0, 2.0)
    )


def test_velocity_windows_span_calendar_days_including_current_day(answer):
    amounts = {0: -1, 6: -10, 7: 50, 30: -100}
    transactions = [
        row(f"T{n}", transaction_date=str(day(n)), amount=amounts[n]) for n in amounts
    ]
    transactions.append(row("undated", transaction_date=None))
    assert answer(
        monitoring.account_velocity, transactions=transactions
    ) == expected_multiset(
        ("001", day(0), 1, 1, 1, 1, 1, 1),
        ("001", day(6), 1, 2, 2, 10, 11, 11),
        ("001", day(7), 1, 2, 3, 0, 10, 11),
        ("001", day(30), 1, 1, 3, 100, 100, 110),
    )


def test_three_deposits_just_under_threshold_within_seven_days_trigger_alert(answer):
    deposits = [
        (0, "a", 8000),
        (3, "b", "9999.99"),
        (4, "a", 10_000),
        (5, "a", "7999.99"),
    ]
    deposits += [(6, "a", "8000.01"), (10, "a", 9000)]
    overrides = {"transaction_type": "Deposit"}
    transactions = [
        row(
            f"T{n}",
            transaction_date=str(day(n)),
            account_id=account_id,
            amount=amount,
            **overrides,
        )
        for n, account_id, amount in deposits
    ]
    accounts = [row("a"), row("b")]
    actual = answer(
        monitoring.split_deposit_alerts, accounts=accounts, transactions=transactions
    )
    assert actual == expected_multiset(("1", day(6), day(0), 3, 2, 26_000))


def test_payments_are_recurring_when_75_percent_of_intervals_are_monthly(answer):
    intervals = {"Gym": (26, 0, 35, 30, 36), "Club": (25, 30, 30), "Twice": (30, 0)}
    transactions = [
        row(f"{payee}{n}", transaction_date=str(day(offset)), description=payee)
        for payee in intervals
        for n, offset in enumerate(accumulate(intervals[payee], initial=0))
    ]
    assert answer(
        monitoring.recurring_payments, transactions=transactions
    ) == expected_multiset(("001", "Gym", -5, 5, 3, day(0), day(127)))
