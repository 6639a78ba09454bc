"""Build the star schema's four dimensions and transaction fact table from cleansed data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import date_key
from ledger_lake.functions.text import surrogate_key
from ledger_lake.operators.lookup import (
    fits_broadcast,
    lookup_join,
    clustered_lookup_join,
)
from ledger_lake.plans.cleanse import processed_at
from ledger_lake.sources.catalog import DIM_ACCOUNTS, DIM_CUSTOMERS, STAR_TABLES
from ledger_lake.sources.lake import Lake


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, adding a surrogate key and dropping the masked address."""
    keyed_df = customers.withColumn("dim_customer_id", surrogate_key("customer_id"))
    return keyed_df.select(*DIM_CUSTOMERS.columns)


def account_dimension(accounts: DataFrame) -> DataFrame:
    """Build the account dimension with a surrogate key, including accounts of unknown customers."""
    keyed_df = accounts.withColumn("dim_account_id", surrogate_key("account_id"))
    return keyed_df.select(*DIM_ACCOUNTS.columns)


def build_date_dimension(transactions: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct transaction date."""
    dates = (
        transactions.select(F.col("transaction_date").alias("date")).dropna().distinct()
    )
    return dates.select(
        date_key("date").alias("dim_date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.day("date").alias("day"),
    )


def build_type_dimension(transactions: DataFrame) -> DataFrame:
    """Build the type dimension with one row per distinct transaction type."""
    types = transactions.select("transaction_type").dropna().distinct()
    return types.select(
        surrogate_key("transaction_type").alias("dim_transaction_type_id"), "*"
    )


def build_account_links(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a lookup from ``account_id`` to the natural keys of its matching dimension rows."""
    customer_ids = customers.select(
        "customer_id", F.col("customer_id").alias("linked_customer")
    )
    return lookup_join(
        accounts.select("account_id", "customer_id"), customer_ids, "customer_id"
    ).select(
        "account_id", F.col("account_id").alias("linked_account"), "linked_customer"
    )


def with_party_keys(df: DataFrame) -> DataFrame:
    """Add account and customer surrogate keys from the :func:`build_account_links` columns."""
    return df.withColumns(
        {
            "dim_account_id": surrogate_key("linked_account"),
            "dim_customer_id": surrogate_key("linked_customer"),
        }
    )


def build_transaction_fact(
    transactions: DataFrame,
    links: DataFrame,
    run_time: datetime,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build exactly one fact row per transaction, using links from :func:`build_account_links`.

    The account and customer keys are null if the account is missing, unknown or rejected. The date
    and type dimensions derive from the same transactions, so their keys are computed instead of
    looked up, and only one join is needed. ``carry`` lists input columns to pass through.
    """
    keyed_df = lookup_join(transactions, with_party_keys(links), "account_id")
    return keyed_df.select(*_fact_columns(run_time), *carry)


def build_fact_by_day(
    transactions: DataFrame,
    links: DataFrame,
    run_time: datetime,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of :func:`build_transaction_fact`, clustered by date for a partitioned write.

    Four hash keys make up most of a fact row, so they are added only after the shuffle and sort.
    """
    if fits_broadcast(links):
        return build_transaction_fact(by_day(transactions), links, run_time, carry)
    joined_df = clustered_lookup_join(
        transactions, links, "account_id", "transaction_date"
    )
    # Sorting makes equal keys adjacent, which improves compression in downstream shuffles.
    keyed_df = with_party_keys(
        joined_df.sortWithinPartitions("transaction_date", "linked_account")
    )
    return keyed_df.select(*_fact_columns(run_time), *carry)


def by_day(df: DataFrame) -> DataFrame:
    """Rebalance and sort rows for a write partitioned by ``transaction_date``."""
    return df.hint("rebalance", "transaction_date").sortWithinPartitions(
        "transaction_date"
    )


def _fact_columns(run_time: datetime) -> list[Column | str]:
    return [
        surrogate_key("transaction_id").alias("fact_transaction_id"),
        "transaction_id",
        surrogate_key("transaction_type").alias("dim_transaction_type_id"),
        "dim_account_id",
        "dim_customer_id",
        date_key("transaction_date").alias("dim_date_id"),
        "amount",
        "transaction_date",
        processed_at(run_time),
    ]


@dataclass(frozen=True)
class StarSchema:
    """The five star schema tables used for reporting. Field names match the table names."""

    dim_customers: DataFrame
    dim_accounts: DataFrame
    dim_date: DataFrame
    dim_transaction_type: DataFrame
    fact_transactions: DataFrame

    @classmethod
    def read(cls, lake: Lake) -> Self:
        """Read all tables from the same release, even while a new one is being published."""
        release_lake = lake.star_home()
        return cls(
            **{spec.name: release_lake.table(spec).read() for spec in STAR_TABLES}
        )

    @classmethod
    def derive(
        cls,
        customers: DataFrame,
        accounts: DataFrame,
        transactions: DataFrame,
        run_time: datetime,
    ) -> Self:
        """Build the star schema lazily from cleansed data, without writing any tables."""
        return cls(
            customer_dimension(customers),
            account_dimension(accounts),
            build_date_dimension(transactions),
            build_type_dimension(transactions),
            build_transaction_fact(
                transactions, build_account_links(accounts, customers), run_time
            ),
        )
