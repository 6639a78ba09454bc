"""Process customer erasure requests. Accounts and transactions are retained but unlinked."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.errors import OutputValidationError
from ledger_lake.functions.text import surrogate_key, trim_to_null
from ledger_lake.maintenance.merge import CUSTOMER_VERSIONS
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import fits_broadcast, lookup_join
from ledger_lake.operators.upsert import rewrite_rows
from ledger_lake.plans.publish import release_folders
from ledger_lake.plans.quarantine import MALFORMED_LINES, extract_customer_id
from ledger_lake.privacy.receipts import RECEIPTS
from ledger_lake.sources.catalog import (
    CUSTOMER_MARTS,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    INT_CUSTOMERS,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch, materialize
from ledger_lake.sources.tables import Table

# Maps each receipt count column to the table whose rows it counts.
_RECEIPT_COUNT_TABLES = {
    "staged_rows_deleted": CUSTOMERS.staging,
    "dimension_rows_deleted": DIM_CUSTOMERS,
    "facts_unlinked": FACT_TRANSACTIONS,
}


@dataclass(frozen=True)
class _CustomerTable:
    """A table with customer data, and the surrogate key expressions for each row's data subjects."""

    table: Table
    subjects: Sequence[Column]

    def mentions(self) -> DataFrame:
        """Return one row per ``subject`` reference, with its ``partition`` and table ``path``."""
        subject = F.explode(F.array(*self.subjects)).alias("subject")
        location_cols = self.table.partition().alias("partition"), F.lit(
            self.table.path
        ).alias("path")
        return self.table.read().select(subject, *location_cols)

    def erase(self, erased: DataFrame, partitions: Sequence[str]) -> None:
        """Rewrite the given partitions without the erased subjects."""
        df = self.table.read(partitions)
        if self.table.spec.name == FACT_TRANSACTIONS.name and not fits_broadcast(
            erased
        ):
            df = df.withColumn("subject", *self.subjects)
            rewrite_rows(
                self.table,
                df,
                erased,
                partial(self._without, erased=erased),
                partitions,
            )
            return
        for subject in self.subjects:
            df = self._without(df.withColumn("subject", subject), erased)
        # A broadcast join preserves the input partitioning, so it needs no rebalance.
        self.table.replace_partitions(
            df, partitions, rebalance=not fits_broadcast(erased)
        )

    def _without(self, df: DataFrame, erased: DataFrame) -> DataFrame:
        if self.table.spec.name == FACT_TRANSACTIONS.name:
            flagged_df = lookup_join(
                df, erased.withColumn("erased", F.lit(True)), "subject"
            )
            retained_key = F.when(F.isnull("erased"), F.col("subject"))
            return flagged_df.withColumn("dim_customer_id", retained_key)
        if "person_id" in df.columns:
            # A person's data is merged from all of their customer ids, so delete all of their rows.
            person_ids = (
                lookup_join(df, erased, "subject", "left_semi")
                .select("person_id")
                .distinct()
            )
            return lookup_join(df, person_ids, "person_id", "left_anti")
        return lookup_join(df, erased, "subject", "left_anti")


def erase_customers(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase the requested customers, and return one receipt for each.

    This covers staging, quarantine, the cleansed layer, all star schema releases and the customer
    marts. ``requests`` must have ``customer_id`` and ``requested_at``. A failed write leaves its
    table unchanged. Receipts are stored before any deletion and never overwritten, so a retry or a
    duplicate request returns the original counts.
    """
    customer_tables = _find_customer_tables(lake)
    earliest_requests = materialize(_get_earliest_requests(requests))
    subjects = earliest_requests.select("subject")
    with Scratch(lake.spark) as scratch:
        subject_counts = scratch.keep(_count_subject_rows(customer_tables, subjects))
        receipts = _issue_receipts(lake, earliest_requests, subject_counts)
        affected_tables = (
            subject_counts.groupBy("path").agg(F.collect_set("partition")).collect()
        )

    lake.write_all(
        partial(customer_tables[path].erase, subjects, partitions)
        for path, partitions in affected_tables
    )
    if not _count_subject_rows(customer_tables, subjects).isEmpty():
        raise OutputValidationError(
            "some of the requested customers are still in the lake"
        )
    return receipts


def _find_customer_tables(lake: Lake) -> dict[str, _CustomerTable]:
    """Return customer staging and the other existing tables with customer data, keyed by path."""
    derived_key = surrogate_key(F.trim("customer_id"))
    stored_key = F.col("dim_customer_id")
    star_tables = (
        Table(lake.spark, location.path(spec.layer, spec.name), spec, lake.on_write)
        for location in (lake, *release_folders(lake))
        for spec in (DIM_CUSTOMERS, FACT_TRANSACTIONS)
    )
    candidates = [
        (lake.table(MALFORMED_LINES), [surrogate_key(F.trim(extract_customer_id()))]),
        (lake.table(CUSTOMER_VERSIONS), [derived_key]),
        (lake.table(INT_CUSTOMERS), [derived_key]),
        *((table, [stored_key]) for table in star_tables),
        *(
            (lake.table(spec), _customer_key_columns(spec.columns))
            for spec in CUSTOMER_MARTS.values()
        ),
    ]
    targets = [(lake.table(CUSTOMERS.staging), [derived_key])]
    targets += [(table, subjects) for table, subjects in candidates if table.exists()]
    tables = lake.write_all(table.as_stored for table, _ in targets)
    return {
        table.path: _CustomerTable(table, target[1])
        for table, target in zip(tables, targets)
    }


def _customer_key_columns(columns: Iterable[str]) -> list[Column]:
    return [
        surrogate_key(F.trim(name)) for name in columns if name.endswith("customer_id")
    ]


def _get_earliest_requests(requests: DataFrame) -> DataFrame:
    return (
        requests.groupBy(trim_to_null("customer_id").alias("customer_id"))
        .agg(F.min("requested_at").alias("first_requested_at"))
        .filter(F.col("customer_id").isNotNull())
        .withColumn("subject", surrogate_key("customer_id"))
    )


def _count_subject_rows(
    customer_tables: dict[str, _CustomerTable], subjects: DataFrame
) -> DataFrame:
    """Count each data subject's rows by table ``path`` and ``partition``."""
    references = union_all(table.mentions() for table in customer_tables.values())
    return (
        lookup_join(references, subjects, "subject", "left_semi")
        .groupBy(*references.columns)
        .count()
    )


def _issue_receipts(
    lake: Lake, requests: DataFrame, subject_counts: DataFrame
) -> DataFrame:
    receipt_counts = subject_counts.groupBy("subject").agg(
        *(
            F.sum(F.when(F.col("path") == lake.table(spec).path, F.col("count"))).alias(
                name
            )
            for name, spec in _RECEIPT_COUNT_TABLES.items()
        )
    )
    receipt_log = lake.log(RECEIPTS)
    new_requests = requests.join(receipt_log.read(), "customer_id", "left_anti")
    new_receipts = new_requests.join(receipt_counts, "subject", "left").fillna(
        0, list(_RECEIPT_COUNT_TABLES)
    )
    receipt_log.add_load(f"erasure-{len(receipt_log.loads()):06d}", new_receipts)
    return (
        receipt_log.read()
        .drop(*RECEIPTS.partition_by)
        .join(requests, "customer_id", "left_semi")
    )
