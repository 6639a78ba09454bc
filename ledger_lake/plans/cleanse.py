"""Cleansing rules that validate, standardize and deduplicate staged records.

Transformations only return DataFrames; :mod:`ledger_lake.plans.transform` writes the results.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import parse_day, get_run_date
from ledger_lake.functions.money import coalesce_zero
from ledger_lake.functions.pii import SecretKey
from ledger_lake.functions.text import digits_only, trim_to_null
from ledger_lake.operators.dedup import (
    greatest_per_key,
    reduce_duplicates,
    split_duplicate_candidates,
)
from ledger_lake.operators.gather import parts_in_place, split_scattered
from ledger_lake.operators.lookup import fits_broadcast
from ledger_lake.operators.protect import (
    ProtectionPolicy,
    ProtectionMethod,
    protect_columns,
)
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    TRANSACTIONS,
    Feed,
)
from ledger_lake.sources.scratch import Scratch

# Account types accepted by the warehouse. Credit is intentionally excluded.
ALLOWED_ACCOUNT_TYPES = ("savings", "checking", "loan", "investment")

CUSTOMER_POLICY: ProtectionPolicy = {
    "first_name": ProtectionMethod.HASH,
    "last_name": ProtectionMethod.HASH,
    "address": ProtectionMethod.MASK,
}


def processed_at(run_time: datetime) -> Column:
    """Return the ``processed_timestamp`` column, which is constant within a run."""
    return F.lit(run_time).alias("processed_timestamp")


def has_id(feed: Feed) -> Column:
    """Return a predicate that is true when the feed's key is neither null nor blank."""
    return trim_to_null(feed.key).isNotNull()


def filter_with_record_id(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Keep staged rows that have an id, and add the trimmed id as ``record_id``."""
    return staged_df.filter(has_id(feed)).withColumn("record_id", F.trim(feed.key))


def delivery_order(staged_df: DataFrame, feed: Feed) -> list[str]:
    """Return the ordering columns used to select the latest version of a record.

    Load time and file name take precedence. Raw values only break ties, which keeps the result
    deterministic regardless of read order.
    """
    return [
        *LINEAGE_COLUMNS,
        *(name for name in feed.fields if name in staged_df.columns),
    ]


def get_latest_records(
    staged_df: DataFrame, feed: Feed, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest raw row for each combination of ``record_id`` and any ``per`` columns."""
    order_by = delivery_order(staged_df, feed)
    return deduplicate_records(
        filter_with_record_id(staged_df, feed), feed, ["record_id", *per], order_by
    )


def deduplicate_records(
    records: DataFrame, feed: Feed, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a feed's records, keeping the last row per key according to ``order_by``."""
    keep_latest = partial(greatest_per_key, key=key, by=order_by)
    # Customers and accounts are resent on every change, but duplicate transactions are rare.
    if feed.name == TRANSACTIONS.name:
        return reduce_duplicates(records, key, keep_latest)
    return keep_latest(records)


def customer_columns() -> list[Column]:
    """Return the cleansed customer columns, with PII still in plaintext. Requires ``record_id``."""
    return [
        F.col("record_id").alias("customer_id"),
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        F.col("date_of_birth"),
        F.trim("address").alias("address"),
        F.trim("city").alias("city"),
        F.trim("state").alias("state"),
        digits_only("zip").alias("zip_code"),
    ]


def cleanse_customers_unprotected(staged_df: DataFrame) -> DataFrame:
    """Return one cleansed row per customer with plaintext PII. Do not store outside staging."""
    return get_latest_records(staged_df, CUSTOMERS).select(*customer_columns())


def cleanse_customers(
    staged_df: DataFrame,
    run_time: datetime,
    key: SecretKey,
    policy: ProtectionPolicy = CUSTOMER_POLICY,
) -> DataFrame:
    """Return one row per customer, with names hashed and the address masked by default."""
    return protect_columns(
        cleanse_customers_unprotected(staged_df), policy, key
    ).select("*", processed_at(run_time))


def account_rules(
    allowed_types: Collection[str] = ALLOWED_ACCOUNT_TYPES,
) -> dict[str, Column]:
    """Return the validation rule for each staged account field. Rules never evaluate to null."""
    is_allowed_type = F.lower(F.trim("account_type")).isin(list(allowed_types))
    return {
        "account_id": trim_to_null("account_id").isNotNull(),
        "customer_id": trim_to_null("customer_id").isNotNull(),
        "account_type": F.coalesce(is_allowed_type, F.lit(False)),
        "opening_date": parse_day("opening_date").isNotNull(),
        "balance": F.col("balance").isNotNull(),
    }


def is_valid_account(allowed_types: Collection[str] = ALLOWED_ACCOUNT_TYPES) -> Column:
    """Return a predicate that is true when a staged account passes every validation rule."""
    return reduce(and_, account_rules(allowed_types).values())


def account_columns() -> list[Column]:
    """Return the cleansed account columns. Requires ``record_id``."""
    return [
        F.col("record_id").alias("account_id"),
        F.trim("customer_id").alias("customer_id"),
        F.lower(F.trim("account_type")).alias("account_type"),
        parse_day("opening_date").alias("opening_date"),
        F.col("balance"),
    ]


def cleanse_accounts(
    staged_df: DataFrame,
    run_time: datetime,
    allowed_types: Collection[str] = ALLOWED_ACCOUNT_TYPES,
) -> DataFrame:
    """Return the latest valid row for each account, even if a later row is invalid."""
    latest_df = get_latest_records(
        staged_df.filter(is_valid_account(allowed_types)), ACCOUNTS
    )
    return latest_df.select(*account_columns(), processed_at(run_time))


def parse_date_or_default(column: Column | str, run_time: datetime) -> Column:
    """Parse a transaction date, defaulting to the run date if it is missing or malformed."""
    return F.coalesce(parse_day(column), F.lit(get_run_date(run_time)))


def type_column() -> Column:
    """Return the lowercased transaction type. Whitespace and accents are not normalized."""
    return F.lower("transaction_type").alias("transaction_type")


def transaction_columns(run_time: datetime) -> list[Column]:
    """Return the cleansed transaction columns, with null amounts as 0. Requires ``record_id``."""
    return [
        F.col("record_id").alias("transaction_id"),
        trim_to_null("account_id").alias("account_id"),
        type_column(),
        coalesce_zero("amount").alias("amount"),
        parse_date_or_default("transaction_date", run_time).alias("transaction_date"),
    ]


def without_description(staged_df: DataFrame) -> DataFrame:
    """Drop ``description``, the widest transaction column, for jobs that do not output it.

    It is the final deduplication tie-breaker, so dropping it does not affect any other column.
    """
    return staged_df.drop("description")


def cleanse_transactions(staged_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return one cleansed row per transaction, taking every field from its latest version."""
    latest_df = get_latest_records(without_description(staged_df), TRANSACTIONS)
    return latest_df.select(*transaction_columns(run_time), processed_at(run_time))


def cleanse_transactions_by_day(
    staged_df: DataFrame, run_time: datetime, scratch: Scratch
) -> DataFrame:
    """Return the rows of :func:`cleanse_transactions`, clustered by date for a partitioned write.

    For large inputs, only duplicate candidates and rows not already clustered by date are shuffled.
    """
    if fits_broadcast(staged_df):
        return cleanse_transactions(staged_df, run_time).hint(
            "rebalance", "transaction_date"
        )
    records = filter_with_record_id(without_description(staged_df), TRANSACTIONS)
    records = records.withColumn(
        "day", parse_date_or_default("transaction_date", run_time)
    )
    duplicate_candidates, unique_df = split_duplicate_candidates(records, ["record_id"])
    latest_df = greatest_per_key(
        duplicate_candidates, ["record_id"], delivery_order(records, TRANSACTIONS)
    )
    clustered_parts = parts_in_place(records, ["day"], "source_file", scratch)
    clustered_df, unclustered_df = split_scattered(unique_df, clustered_parts)

    columns = transaction_columns(run_time)
    rebalanced_df = (
        latest_df.unionByName(unclustered_df)
        .select(*columns)
        .hint("rebalance", "transaction_date")
    )
    return (
        clustered_df.select(*columns)
        .unionByName(rebalanced_df)
        .select("*", processed_at(run_time))
    )


def cleanse_transactions_with_details(
    staged_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return cleansed transactions with a ``date_defaulted`` flag, and ``description`` if present."""
    return get_latest_records(staged_df, TRANSACTIONS).select(
        *transaction_columns(run_time),
        parse_day("transaction_date").isNull().alias("date_defaulted"),
        *(name for name in staged_df.columns if name == "description"),
    )
