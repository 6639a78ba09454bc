"""Test customer identity resolution. All people and misspellings are fake test data."""

import random
import string
from datetime import date, timedelta

from ledger_lake.extract import TABLES
from ledger_lake.identity import queries
from ledger_lake.identity.linkage import link_customers
from ledger_lake.identity.reviews import evaluate_linkage
from ledger_lake.identity.rules import cluster_identities, find_similar_customers
from tests.bank import collect_multiset, expected_multiset, march_timestamp, row


def test_fuzzy_match_requires_same_known_birth_date_and_similar_name(bank):
    staged_df = bank.customers(
        row("1"),
        row("2", first_name=" ADA", zip="99999"),
        row("3", last_name="Quilts"),
        row("4", last_name="Mills", first_name="Ida"),
        row("5", date_of_birth=date(1980, 5, 18)),
        *(row(customer_id, date_of_birth=date(1900, 1, 1)) for customer_id in "67"),
    )
    assert collect_multiset(find_similar_customers(staged_df)) == expected_multiset(
        ("1", "2", 0, False), ("1", "3", 2, True), ("2", "3", 2, False)
    )


def test_clusters_identities_across_address_and_name_changes(bank):
    staged_df = bank.customers(
        row("9", address="Old Road"),
        row("10", address="New Road"),
        row("10", march_timestamp(3), address="Third Road", last_name="Other"),
        row("11", address="new road ", last_name="Married"),
        row("12", first_name="Twin"),
        *(
            row(customer_id, last_name=" ", address=None)
            for customer_id in ("13", "14")
        ),
    )
    assert collect_multiset(cluster_identities(staged_df)) == expected_multiset(
        *((customer_id, "10", 3) for customer_id in ("9", "10", "11")),
        *((customer_id, customer_id, 1) for customer_id in ("12", "13", "14")),
    )


def test_linkage_finds_injected_duplicates_without_merging_household_members(bank, key):
    rng = random.Random(3)

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def generate_person() -> dict:
        return {
            "first_name": generate_word(),
            "last_name": generate_word(),
            "date_of_birth": date(1950, 1, 1) + timedelta(days=rng.randrange(18_000)),
            "address": f"{generate_word()} Street",
            "zip": str(rng.randrange(10_000, 99_999)),
        }

    def generate_duplicate(index: int, original: dict) -> dict:
        birth_date = original["date_of_birth"]
        edits = [
            {"last_name": original["last_name"][:-1]},
            {"date_of_birth": birth_date.replace(day=birth_date.day % 28 + 1)},
            {"address": f"{generate_word()} Road"},
        ]
        selected_edits = edits if index % 2 else [rng.choice(edits)]
        return (
            original
            | {"city": "Newby"}
            | {k: v for edit in selected_edits for k, v in edit.items()}
        )

    people = [generate_person() for _ in range(400)]
    household_fields = ("last_name", "address", "zip")
    relatives = [
        generate_person() | {field: person[field] for field in household_fields}
        for person in people[:50]
    ]
    staged_df = bank.customers(
        *(
            row(f"a{index}", **person)
            for index, person in enumerate(people + relatives)
        ),
        *(
            row(f"b{n}", march_timestamp(3), **generate_duplicate(n, people[n]))
            for n in range(40)
        ),
        row("a0", march_timestamp(4), **generate_person()),
    )
    linked = {
        record.customer_id: record
        for record in link_customers(staged_df, key).collect()
    }

    assert len(linked) == 490
    assert all(
        record.person_id == f"a{customer_id[1:]}"
        for customer_id, record in linked.items()
    )
    assert linked["a1"].match_probability > 0.9 and linked["a1"].city == "Newby"
    assert people[1]["first_name"] not in str(linked["a1"])


def test_linkage_scores_all_same_name_pairs_regardless_of_id_order(bank, key):
    addresses = ["7 Far Road", "12 Mill Lane", "12 Mill Ln"]
    unrelated_rows = [
        row(
            text,
            date_of_birth=date(1940 + n, 1, 1),
            first_name=text,
            last_name=text,
            address=text,
        )
        for n, text in enumerate(letter * 6 for letter in string.ascii_lowercase)
    ]

    def link_with_ids(ids: str) -> list[tuple]:
        same_name_rows = (
            row(customer_id, address=address, zip=address)
            for customer_id, address in zip(ids, addresses)
        )
        staged_df = bank.customers(*same_name_rows, *unrelated_rows)
        linked = {
            record.customer_id: record
            for record in link_customers(staged_df, key).collect()
        }
        return [
            (linked[customer_id].match_probability, linked[customer_id].cluster_size)
            for customer_id in ids
        ]

    other_address_match, full_address_match, abbreviated_match = link_with_ids("123")
    assert (
        full_address_match == abbreviated_match
        and full_address_match >= other_address_match
    )
    assert link_with_ids("312") == [
        other_address_match,
        full_address_match,
        abbreviated_match,
    ]


def test_linkage_on_extract_includes_all_deterministic_matches(spark, data_root):
    extract_path = str(data_root / "sf0.01")
    linked_df = queries.customer_record_linkage(spark, extract_path)
    person_by_customer = dict(
        collect_multiset(linked_df, "customer_id", "person_id").keys()
    )
    exact_matches = collect_multiset(
        queries.customer_identity_clusters(spark, extract_path),
        "customer_id",
        "person_id",
    )
    assert linked_df.count() == len(person_by_customer) == len(exact_matches)
    assert all(
        person_by_customer[left_id] == person_by_customer[right_id]
        for left_id, right_id in exact_matches
    )
    assert len(set(person_by_customer.values())) > 0.85 * len(person_by_customer)


def test_linkage_handles_missing_accents_and_swapped_names(bank, key):
    unrelated_rows = [
        row(
            text,
            date_of_birth=date(1940 + n, 1, 1),
            first_name=text,
            last_name=text,
            address=text,
        )
        for n, text in enumerate(letter * 6 for letter in string.ascii_lowercase)
    ]
    staged_df = bank.customers(
        row("1", first_name="Zøéñá", last_name="Brümøñt"),
        row("2", first_name="Zoena", last_name="Brumont"),
        row("3", first_name="Brumont", last_name="Zoena"),
        *unrelated_rows,
    )
    linked_df = link_customers(staged_df, key).filter("cluster_size > 1")
    assert collect_multiset(linked_df, "customer_id", "person_id") == expected_multiset(
        *((customer_id, "1") for customer_id in "123")
    )


def test_linkage_evaluation_uses_latest_decided_review_per_pair(bank):
    linked_df = bank.frame(
        "customer_id string, person_id string", list(zip("12345", "11145"))
    )
    reviews = [
        ("1", "2", False, march_timestamp(1)),
        ("2", "1", True, march_timestamp(2)),
        ("1", "2", None, march_timestamp(3)),
        ("1", "3", False, march_timestamp(1)),
        *(
            ("4", other_id, True, march_timestamp(1))
            for other_id in ("1", "2", "3", "4", "unknown")
        ),
        ("4", "5", False, march_timestamp(1)),
    ]
    reviews = bank.frame(
        TABLES["match_reviews"], [(n, *review) for n, review in enumerate(reviews)]
    )
    assert collect_multiset(evaluate_linkage(linked_df, reviews)) == expected_multiset(
        (6, 1, 1, 3, 0.5, 0.25)
    )
    assert collect_multiset(
        evaluate_linkage(linked_df, reviews.limit(0))
    ) == expected_multiset((0, 0, 0, 0, None, None))
