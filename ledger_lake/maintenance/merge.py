"""Incrementally merge batches of staged rows into the cleansed tables and the fact table.

Each stored row has a version identifying its source delivery, so a merge never rereads earlier
staged rows. The result matches a full rebuild regardless of batch boundaries or order.
"""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.maintenance import repair
from ledger_lake.operators import upsert
from ledger_lake.operators.upsert import VERSION
from ledger_lake.plans import cleanse, star
from ledger_lake.sources import catalog
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    TRANSACTIONS,
    Feed,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch
from ledger_lake.sources.tables import Table

# A target table and the transform that builds its rows from cleansed rows.
_Target = tuple[Table, Callable[[DataFrame], DataFrame]]


def _version_type(feed: Feed) -> str:
    fields = (LINEAGE_COLUMNS | feed.fields).items()
    return f"struct<{','.join(f'{name}:{dtype}' for name, dtype in fields if name != 'description')}>"


ACCOUNT_VERSION = _version_type(ACCOUNTS)
TRANSACTION_VERSION = _version_type(TRANSACTIONS)

VERSIONED_ACCOUNTS = catalog.INT_ACCOUNTS.with_columns(version=ACCOUNT_VERSION)
VERSIONED_FACT = catalog.FACT_TRANSACTIONS.with_columns(version=TRANSACTION_VERSION)

# Customer versions contain raw PII (names and address), used to break ties within a load.
# They therefore stay in staging, under the same restricted access, and never enter int_customers.
CUSTOMER_VERSIONS = catalog.TableSpec(
    catalog.STAGING,
    "customer_versions",
    {"customer_id": "string", VERSION: _version_type(CUSTOMERS)},
    bucket_by="customer_id",
)


def initialise_customers(
    lake: Lake, staged_df: DataFrame, run_time: datetime, key: SecretKey
) -> None:
    """Overwrite ``int_customers`` and the version table that later batches are compared against."""
    cleansed_df = cleanse.cleanse_customers(staged_df, run_time, key)
    lake.write_all(
        [
            partial(lake.table(catalog.INT_CUSTOMERS).overwrite, cleansed_df),
            partial(
                lake.table(CUSTOMER_VERSIONS).overwrite, customer_versions(staged_df)
            ),
        ]
    )


def merge_customers(
    lake: Lake, batch: DataFrame, run_time: datetime, key: SecretKey
) -> int:
    """Upsert staged customers, also into the dimension if it exists. Return the upsert count."""
    version_table = lake.table(CUSTOMER_VERSIONS)
    updates = customer_versions(batch)
    with Scratch(lake.spark) as scratch:
        # Only ids and PII-protected rows are written to scratch storage.
        cleansed_df = scratch.keep(cleanse.cleanse_customers(batch, run_time, key))
        newer_df = upsert.filter_newer_updates(
            version_table, updates, cleansed_df.select(CUSTOMERS.key)
        )
        return _upsert_targets(
            lake,
            cleansed_df.join(newer_df, CUSTOMERS.key, "left_semi"),
            (lake.table(catalog.INT_CUSTOMERS), lambda df: df),
            (lake.table(catalog.DIM_CUSTOMERS), star.customer_dimension),
            last=(
                version_table,
                lambda df: updates.join(df, CUSTOMERS.key, "left_semi"),
            ),
        )


def initialise_accounts(
    lake: Lake,
    staged_df: DataFrame,
    run_time: datetime,
    allowed_types: Collection[str] = cleanse.ALLOWED_ACCOUNT_TYPES,
) -> None:
    """Overwrite ``int_accounts`` with versioned rows as the baseline for incremental merges."""
    lake.table(VERSIONED_ACCOUNTS).overwrite(
        versioned_accounts(staged_df, run_time, allowed_types)
    )


def merge_accounts(
    lake: Lake,
    batch: DataFrame,
    run_time: datetime,
    allowed_types: Collection[str] = cleanse.ALLOWED_ACCOUNT_TYPES,
) -> int:
    """Upsert valid accounts, also into the dimension if it exists. Return the upsert count."""
    table = lake.table(VERSIONED_ACCOUNTS)
    with Scratch(lake.spark) as scratch:
        updates = scratch.keep(versioned_accounts(batch, run_time, allowed_types))
        return _upsert_targets(
            lake,
            upsert.filter_newer_updates(table, updates, updates.select(ACCOUNTS.key)),
            (lake.table(catalog.DIM_ACCOUNTS), star.account_dimension),
            last=(table, lambda df: df),
        )


def start_fact(
    lake: Lake, staged_df: DataFrame, links: DataFrame, run_time: datetime
) -> None:
    """Overwrite the fact table and its date and type dimensions as the baseline for merges."""
    with Scratch(lake.spark) as scratch:
        transactions = scratch.keep(versioned_transactions(staged_df, run_time))
        fact_df = star.build_fact_by_day(transactions, links, run_time, carry=[VERSION])
        dimensions = derive_transaction_dimensions(lake, transactions)
        lake.write_all(
            [
                *(partial(table.overwrite, df) for table, df in dimensions),
                partial(lake.table(VERSIONED_FACT).overwrite, fact_df, rebalance=False),
            ]
        )


def merge_fact(
    lake: Lake, batch: DataFrame, links: DataFrame, run_time: datetime
) -> list[str]:
    """Merge staged transactions into the fact table and return the rewritten date partitions."""
    with Scratch(lake.spark) as scratch:
        return FactMerge(lake, batch, run_time, scratch).write(links)


class FactMerge:
    """Compute and apply a batch's changes to the fact table. Only the write needs account data.

    New dates and types are added to their dimensions on construction, so the fact table never
    contains orphaned foreign keys.
    """

    def __init__(
        self, lake: Lake, batch: DataFrame, run_time: datetime, scratch: Scratch
    ):
        self._table = table = lake.table(VERSIONED_FACT)
        self._run_time, self._scratch = run_time, scratch
        self._stored, (transactions, self.named_days) = lake.write_all(
            [
                table.read,
                partial(self._with_days, versioned_transactions(batch, run_time)),
            ]
        )

        def compute_changes() -> tuple[DataFrame, list[str]]:
            key = TRANSACTIONS.key
            matched_df = upsert.find_existing_rows(
                table, self._stored, transactions.select(key)
            )
            matched_df = matched_df.select(key, VERSION, *table.spec.partition_by)
            return self._with_days(
                upsert.compute_upsert_changes(transactions, matched_df, key)
            )

        dim_inserts = (
            partial(_insert_missing_members, *dim)
            for dim in derive_transaction_dimensions(lake, transactions)
        )
        (self._changes, self._changed_days), *_ = lake.write_all(
            [compute_changes, *dim_inserts]
        )

    def write(
        self, links: DataFrame, repair_candidates: DataFrame | None = None
    ) -> list[str]:
        """Rewrite the changed date partitions and return them.

        ``repair_candidates`` are cleansed transactions whose null foreign keys are filled in the
        same write where possible.
        """
        days = set(self._changed_days)
        apply_repairs = None
        repairs = None
        if repair_candidates is not None:
            repairs, repair_days = self._with_days(
                repair.find_repairs(self._stored, repair_candidates, links)
            )
            if repair_days:
                days.update(repair_days)
                apply_repairs = partial(
                    repair.with_repairs, repairs=repairs, run_time=self._run_time
                )
        deletes, inserts = (
            self._changes.filter(pred) for pred in ("outgoing", "NOT outgoing")
        )
        inserts = star.build_transaction_fact(
            inserts, links, self._run_time, carry=[VERSION]
        )
        deletes = deletes.select(TRANSACTIONS.key, *self._table.spec.partition_by)
        upsert.replace_rows(
            self._table, self._stored, deletes, inserts, days, apply_repairs, repairs
        )
        return sorted(days)

    def _with_days(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        return self._scratch.keep_and_measure(
            df, F.collect_set(self._table.partition())
        )


def customer_versions(staged_df: DataFrame) -> DataFrame:
    """Return the latest ``version`` for each ``customer_id``. Versions contain plaintext PII."""
    latest_df = cleanse.get_latest_records(staged_df, CUSTOMERS)
    return latest_df.select(
        F.col("record_id").alias(CUSTOMERS.key), delivery_version(staged_df, CUSTOMERS)
    )


def versioned_accounts(
    staged_df: DataFrame,
    run_time: datetime,
    allowed_types: Collection[str] = cleanse.ALLOWED_ACCOUNT_TYPES,
) -> DataFrame:
    """Return cleansed accounts with the ``version`` of their source delivery."""
    valid_df = staged_df.filter(cleanse.is_valid_account(allowed_types))
    return cleanse.get_latest_records(valid_df, ACCOUNTS).select(
        *cleanse.account_columns(),
        cleanse.processed_at(run_time),
        delivery_version(valid_df, ACCOUNTS),
    )


def versioned_transactions(staged_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return cleansed transactions with the ``version`` of their source delivery."""
    staged_df = cleanse.without_description(staged_df)
    return cleanse.get_latest_records(staged_df, TRANSACTIONS).select(
        *cleanse.transaction_columns(run_time),
        delivery_version(staged_df, TRANSACTIONS),
    )


def delivery_version(staged_df: DataFrame, feed: Feed) -> Column:
    """Build a sortable ``version`` struct from the delivery ordering columns."""
    return F.struct(*cleanse.delivery_order(staged_df, feed)).alias(VERSION)


def _upsert_targets(
    lake: Lake, updates: DataFrame, *targets: _Target, last: _Target
) -> int:
    """Upsert rows into the bucketed ``targets`` that exist, then into ``last``.

    ``last`` stores the versions, so until it is written a retry picks up the same updates.
    """
    targets = [*(target for target in targets if target[0].exists()), last]
    bucket_sets = F.array(*(F.collect_set(table.partition()) for table, _ in targets))
    with Scratch(lake.spark) as scratch:
        updates, (count, buckets) = scratch.keep_and_measure(
            updates, F.struct(F.count("*"), bucket_sets)
        )
        if count:
            *data_writes, write_versions = (
                partial(
                    upsert.put_in_buckets, table, transform(updates), affected_buckets
                )
                for (table, transform), affected_buckets in zip(targets, buckets)
            )
            lake.write_all(data_writes)
            write_versions()
    return count


def derive_transaction_dimensions(
    lake: Lake, transactions: DataFrame
) -> list[tuple[Table, DataFrame]]:
    """Return the date and type dimension tables, each with its members from ``transactions``."""
    return [
        (lake.table(catalog.DIM_DATE), star.build_date_dimension(transactions)),
        (
            lake.table(catalog.DIM_TRANSACTION_TYPE),
            star.build_type_dimension(transactions),
        ),
    ]


def _insert_missing_members(dimension: Table, members: DataFrame) -> None:
    missing_df = members.join(dimension.read(), dimension.spec.key, "left_anti")
    if not missing_df.isEmpty():
        dimension.append(missing_df)
