"""Edge-case tests for history and audit queries, using small inputs and hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest

from ledger_lake.history import queries as history
from ledger_lake.privacy import queries as privacy
from ledger_lake.quality import queries as quality
from tests.bank import expected_multiset, march_timestamp, row


def get_month_start(month: int) -> datetime:
    return datetime(2025, month, 1, tzinfo=UTC)


def test_generalizing_quasi_identifiers_increases_anonymity_group_size(answer):
    customers = [
        row("1"),
        row("2", zip="02555-1234"),
        row("3", date_of_birth=date(1980, 12, 31), zip="025"),
        row("4", date_of_birth=date(1989, 12, 31), zip=None),
    ]
    assert answer(
        privacy.reidentification_risk, customers=customers
    ) == expected_multiset(
        ("date_zip5", 1, 2, 2, 0.5),
        ("date_zip5", 2, 1, 2, 1.0),
        ("year_zip3", 1, 1, 1, 0.25),
        ("year_zip3", 3, 1, 3, 1.0),
        ("decade_state", 4, 1, 4, 1.0),
    )


def test_customer_history_adds_version_for_reverted_address_but_not_name_change(answer):
    customers = [
        row("1", march_timestamp(1)),
        row("1 ", march_timestamp(2), city=" Eastby", last_name="Wed"),
        row("1", march_timestamp(3), city="Zed", source_file="a.csv"),
        row("1", march_timestamp(3), city=None, source_file="b.csv"),
        row("1", march_timestamp(4)),
    ]
    columns = ("version_no", "city", "valid_from", "valid_to", "is_current")
    assert answer(
        history.customer_history, *columns, customers=customers
    ) == expected_multiset(
        (1, "Eastby", march_timestamp(1), march_timestamp(3), False),
        (2, None, march_timestamp(3), march_timestamp(4), False),
        (3, "Eastby", march_timestamp(4), None, True),
    )


def test_snapshots_assign_load_at_month_boundary_to_new_month(answer):
    accounts = [
        row("001", get_month_start(7)),
        row("001", get_month_start(8), balance=None),
        row("001", get_month_start(9), balance=70),
        row("001", get_month_start(10), balance=0),
    ]
    columns = ("month_start", "balance", "reported_at", "balance_change")
    assert answer(
        history.account_month_end_snapshots, *columns, accounts=accounts
    ) == expected_multiset(
        (date(2025, 7, 1), 100, get_month_start(7), None),
        (date(2025, 8, 1), 100, get_month_start(7), 0),
        (date(2025, 9, 1), 70, get_month_start(9), -30),
    )


def test_restatement_is_split_into_additions_moves_and_corrections(answer):
    transactions = [
        row("T1", amount=10),
        row("T2", amount=20),
        row("T1", get_month_start(7), amount=13),
        row("T2", get_month_start(7), amount=25, transaction_date="2025-04-01"),
        row("T3", get_month_start(7), amount=100, transaction_date="2025-03-31"),
    ]
    assert answer(
        history.monthly_restatements, transactions=transactions
    ) == expected_multiset(
        (date(2025, 3, 1), 30, 100, 0, 20, 3, 113),
        (date(2025, 4, 1), 0, 0, 25, 0, 0, 25),
    )


def test_account_rejects_list_all_failed_rules(answer):
    invalid_row = row(
        " ", customer_id="", account_type="credit", opening_date=None, balance=None
    )
    accounts = [row("1", account_type=" LOAN "), row("1 ", opening_date=" 2020-01-01")]
    all_reasons = "account_id,customer_id,account_type,opening_date,balance"
    actual = answer(
        quality.account_rejects,
        "reasons",
        "account_survives",
        accounts=accounts + [invalid_row] * 2,
    )
    assert actual == {("opening_date", True): 1, (all_reasons, False): 2}


def test_duplicate_key_audit_flags_tie_only_for_conflicting_payloads_in_latest_file(
    answer,
):
    accounts = [row("1"), row(" 1"), row("1", source_file="a.csv", balance=None)]
    accounts += [
        row("2"),
        row("2", account_type="savings"),
        row("3"),
        row(" "),
        row(" "),
    ]
    assert answer(quality.duplicate_key_audit, accounts=accounts) == expected_multiset(
        ("stg_accounts", "1", 3, 2, 2, False), ("stg_accounts", "2", 2, 1, 2, True)
    )


def test_defaults_audit_includes_values_from_earlier_loads(answer):
    transactions = [
        row("T1", march_timestamp(1), amount=3),
        row("T1", march_timestamp(2), amount=4, transaction_date=None),
        row("T1", march_timestamp(3), amount=None, transaction_date="2025-02-30"),
        row("T2", amount=None),
        row("T3", amount=0, transaction_date="2025-11-09"),
    ]
    assert answer(
        quality.transaction_defaults_audit, transactions=transactions
    ) == expected_multiset(
        ("T1", "file_1.csv", "2025-02-30", True, True, date(2025, 3, 1), 4),
        ("T2", "file_1.csv", "2025-03-01", False, True, None, None),
    )


def test_fact_orphans_report_first_matching_reason(answer):
    actual = answer(
        quality.fact_orphans,
        customers=[row("1")],
        accounts=[row("a"), row("b", account_type="credit"), row("c", customer_id="9")],
        transactions=[
            row(f"T{n}", account_id=account_id)
            for n, account_id in enumerate([" a", " ", "a\t", *"bc"])
        ],
    )
    assert actual == expected_multiset(
        ("T1", None, None, -5, "no_account_id"),
        ("T2", "a\t", None, -5, "unknown_account"),
        ("T3", "b", None, -5, "rejected_account"),
        ("T4", "c", "9", -5, "unknown_customer"),
    )


def test_date_checks_allow_equal_dates_nulls_and_unmatched_rows(answer):
    actual = answer(
        quality.cleansed_quality_checks,
        customers=[
            row("1", date_of_birth=date(2020, 1, 1), zip="12345-6789"),
            row("2", date_of_birth=date(2025, 11, 9), zip=None),
            row("3", date_of_birth=date(2025, 11, 10), zip="none"),
        ],
        accounts=[row("001"), row("002", customer_id="2"), row("003", customer_id="9")],
        transactions=[
            row("T1", transaction_date="2020-01-01"),
            row("T2", transaction_date="2019-12-31"),
            row("T3", transaction_date="2025-11-09", account_id=None),
        ],
    )
    failed_checks = (
        "customer_without_account customer_born_in_future customer_zip_length"
    )
    failed_checks += " account_without_customer account_before_birth"
    failed_checks += " transaction_without_account transaction_before_opening"
    assert actual == expected_multiset(
        *((name, 3, 1, False) for name in failed_checks.split()),
        ("transaction_in_future", 3, 0, True),
    )


def test_reconciliation_counts_one_duplicate_as_kept_and_rest_as_superseded(answer):
    transactions = [row("T1", amount=2)] * 3 + [
        row(" ", amount=7),
        row(None, amount=None),
    ]
    transactions.append(row("T1", amount=50, source_file="earlier.csv"))
    assert answer(
        quality.layer_reconciliation, transactions=transactions
    ) == expected_multiset(
        ("file_1.csv", 5, 13, 2, 7, 2, 4, 1, 2),
        ("earlier.csv", 1, 50, 0, 0, 1, 50, 0, 0),
    )


def test_delivery_audit_allows_one_day_grace_period_and_counts_sequence_gaps(answer):
    loads = [
        ("20250301_0002", 3),
        ("20250301_0005", 2),
        ("20250301_0005", 4),
        ("20250399_0001", 2),
    ]
    accounts = [
        row("1", march_timestamp(day, 23), source_file=f"a_{name}.csv")
        for name, day in loads
    ]
    columns = ("loads", "first_loaded", "out_of_order", "days_late", "missing_before")
    assert answer(
        quality.file_delivery_audit, *columns, accounts=accounts
    ) == expected_multiset(
        (1, march_timestamp(3, 23), True, 1, 1),
        (2, march_timestamp(2, 23), False, 0, 2),
        (1, march_timestamp(2, 23), False, None, None),
    )


def test_correction_does_not_count_as_late_arrival(answer):
    transactions = [
        row("T1", march_timestamp(2, 23)),
        row("T1", march_timestamp(20), amount=-8),
        row("T2", transaction_date="2025-03-03", amount=1),
        row("T3", transaction_date="soon"),
    ]
    assert answer(
        quality.late_arrival_lag, transactions=transactions
    ) == expected_multiset((-1, 1, 1, 0.5), (1, 1, 8, 1.0))


def test_drift_includes_types_missing_from_a_week(answer):
    # A purchase on Sunday night and a null type on Monday give smoothed shares of 3/4 and 1/4 vs. a 1/2 baseline.
    transactions = [
        row("T1", march_timestamp(2, 23)),
        row("T2", march_timestamp(3), transaction_type=None),
    ]
    expected_psi = pytest.approx(0.25 * math.log(1.5) - 0.25 * math.log(0.5))
    actual = answer(quality.transaction_mix_drift, transactions=transactions)
    assert sorted(actual) == [
        (date(2025, 2, 24), 1, expected_psi),
        (date(2025, 3, 3), 1, expected_psi),
    ]


def test_double_postings_require_distinct_ids_and_equal_values(answer):
    transactions = [
        row(transaction_id, description=None) for transaction_id in ("T9", "T10", "T11")
    ]
    transactions += [row("T1"), row("T1"), row("T2", description="corner shop")]
    transactions += [row(f"Z{n}", amount=0) for n in range(2)]
    transactions += [row(f"D{n}", transaction_date=None) for n in range(2)]
    assert answer(
        quality.double_postings, transactions=transactions
    ) == expected_multiset(
        ("T10", "001", date(2025, 3, 1), "purchase", -5, None, 3, -10)
    )
