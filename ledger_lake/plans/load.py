"""Stage three: load the star schema from the cleansed tables and validate referential integrity."""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.errors import OutputValidationError
from ledger_lake.functions.money import total
from ledger_lake.operators.frames import labels, union_all
from ledger_lake.operators.lookup import fits_broadcast
from ledger_lake.plans import star
from ledger_lake.session import run_concurrently
from ledger_lake.sources.catalog import (
    CLEANSED_TABLES,
    CONTROL,
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_TRANSACTION_TYPE,
    DIMENSIONS,
    FACT_TRANSACTIONS,
    STAR_TABLES,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import Scratch

log = logging.getLogger(__name__)


def load_star(lake: Lake, run_time: datetime) -> DataFrame:
    """Overwrite the star schema in place, validate it and return its integrity report."""
    write_star(lake, *(lake.table(spec).read() for spec in CLEANSED_TABLES), run_time)
    return validate_star(lake)


def write_star(
    lake: Lake,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    run_time: datetime,
) -> None:
    """Overwrite the four dimensions, then the fact table that references them."""
    dimensions = [
        (DIM_CUSTOMERS, star.customer_dimension(customers)),
        (DIM_ACCOUNTS, star.account_dimension(accounts)),
        (DIM_DATE, star.build_date_dimension(transactions)),
        (DIM_TRANSACTION_TYPE, star.build_type_dimension(transactions)),
    ]
    lake.write_all(partial(lake.table(spec).overwrite, df) for spec, df in dimensions)
    write_fact(lake, transactions, read_account_links(lake), run_time)


def read_account_links(lake: Lake) -> DataFrame:
    """Build the account lookup from the stored account and customer dimensions."""
    return star.build_account_links(
        lake.table(DIM_ACCOUNTS).read(), lake.table(DIM_CUSTOMERS).read()
    )


def write_fact(
    lake: Lake, transactions: DataFrame, links: DataFrame, run_time: datetime
) -> None:
    """Overwrite the fact table, and raise if its row count differs from the transaction count."""
    with Scratch(lake.spark) as scratch:
        # The links are much smaller than their sources. Materialize them so that Spark chooses
        # the join strategy from their actual size.
        fact_df = star.build_fact_by_day(transactions, scratch.keep(links), run_time)
        write = partial(
            lake.table(FACT_TRANSACTIONS).overwrite, fact_df, rebalance=False
        )
        written_count, expected_count = run_concurrently(
            lake.spark, [write, transactions.count]
        )
    if written_count != expected_count:
        raise OutputValidationError(
            f"the fact has {written_count} rows for {expected_count} transactions"
        )
    log.info("%s: wrote %d rows", FACT_TRANSACTIONS.name, written_count)


def validate_star(lake: Lake) -> DataFrame:
    """Save and return the star schema's integrity report. Raise on duplicate or orphaned keys."""
    with Scratch(lake.spark) as scratch:
        report = _build_prechecked_report(star.StarSchema.read(lake), scratch)
        return _require_valid_keys(lake.save(CONTROL, "star_links", report))


def validate_days(lake: Lake, days: Collection[str]) -> None:
    """Raise on duplicate dimension keys, or duplicate or orphaned keys in given fact partitions."""
    dimensions = {spec.name: lake.table(spec).read() for spec in DIMENSIONS}
    fact_df = lake.table(FACT_TRANSACTIONS).read(days)
    with Scratch(lake.spark) as scratch:
        _require_valid_keys(
            _build_prechecked_report(
                star.StarSchema(**dimensions, fact_transactions=fact_df), scratch
            )
        )


def _require_valid_keys(report: DataFrame) -> DataFrame:
    violation_cols = ["repeated_keys", "dangling_keys"]
    if (
        violations := report.filter(F.greatest(*violation_cols) > 0)
        .select("table_name", *violation_cols)
        .collect()
    ):
        raise OutputValidationError(
            f"the star has faulty keys: {[row.asDict() for row in violations]}"
        )
    return report.drop(*violation_cols)


def build_integrity_report(tables: star.StarSchema) -> DataFrame:
    """Return one row per star table with its row count, fact references and key violations.

    For a dimension, ``used_rows`` counts the rows referenced by the fact table, and ``linked_facts``
    and ``linked_amount`` cover the referencing fact rows. For the fact table, the latter two cover
    the rows that have all four foreign keys.
    """
    # The fact's primary key is a hash of the transaction id. The id is far cheaper to read and shuffle.
    primary_key_dfs = (
        getattr(tables, spec.name).select(
            F.lit(spec.name).alias("table_name"),
            _pack_key(
                F.col(spec.key if spec in DIMENSIONS else "transaction_id")
            ).alias("key"),
            F.lit(1).alias("members"),
        )
        for spec in STAR_TABLES
    )
    # Union primary keys with reference counts to replace four joins with one skew-free aggregation.
    key_stats = (
        union_all([_aggregate_key_usage(tables.fact_transactions), *primary_key_dfs])
        .groupBy("table_name", "key")
        .agg(*(F.sum(name).alias(name) for name in ("members", "uses", "amount")))
    )
    table_names_df = labels(
        key_stats.sparkSession, "table_name", (spec.name for spec in STAR_TABLES)
    )

    is_fact = F.col("table_name") == FACT_TRANSACTIONS.name
    is_referenced = F.isnotnull("uses") | is_fact
    key_exists = F.isnotnull("members") | is_fact
    return (
        union_all([key_stats, table_names_df])
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.sum("members")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_referenced, F.col("members")))).alias(
                "used_rows"
            ),
            F.zeroifnull(F.sum(F.when(key_exists, F.col("uses")))).alias(
                "linked_facts"
            ),
            total(F.when(key_exists, F.col("amount"))).alias("linked_amount"),
            F.count_if(F.col("members") > 1).alias("repeated_keys"),
            F.count_if(is_referenced & ~key_exists).alias("dangling_keys"),
        )
    )


def _aggregate_key_usage(fact_df: DataFrame) -> DataFrame:
    """Count fact rows and sum ``amount`` per dimension key, and for rows with all four keys."""
    keys = {spec.name: F.col(spec.key) for spec in DIMENSIONS}
    keys[FACT_TRANSACTIONS.name] = F.when(
        reduce(and_, map(F.isnotnull, keys.values())), ""
    )
    # Grouping sets stay small: an account almost always has one customer, and date/type pairs are few.
    party_dims = [DIM_ACCOUNTS.name, DIM_CUSTOMERS.name]
    return (
        fact_df.withColumns({name: _pack_key(key) for name, key in keys.items()})
        .groupingSets(
            [party_dims, [name for name in keys if name not in party_dims]], *keys
        )
        .agg(F.count("*").alias("uses"), F.sum("amount").alias("amount"))
        .unpivot(["uses", "amount"], list(keys), "table_name", "key")
        .dropna(subset="key")
    )


def _pack_key(key: Column) -> Column:
    """Encode a key as binary, halving hex hashes. A suffix byte prevents hash/text collisions."""
    hash_bytes = F.concat(F.unhex(key), F.lit(b"h"))
    text_bytes = F.concat(key.cast("binary"), F.lit(b"t"))
    return F.when(key.rlike(r"\A[0-9a-f]{64}\z"), hash_bytes).otherwise(text_bytes)


def _build_prechecked_report(tables: star.StarSchema, scratch: Scratch) -> DataFrame:
    """Build the integrity report, shuffling a large fact's full keys only if a precheck fails."""
    if not fits_broadcast(tables.fact_transactions):
        report, is_valid = scratch.keep_and_measure(
            _build_optimistic_report(tables), F.every("is_sound")
        )
        if is_valid:
            return report.drop("is_sound")
    return build_integrity_report(tables)


def _build_optimistic_report(tables: star.StarSchema) -> DataFrame:
    """Build the integrity report assuming valid keys; ``is_sound`` flags tables where that holds.

    Foreign keys are matched to dimension rows by a 64-bit fingerprint. To detect collisions, a
    second hash is summed over the fact's foreign keys without shuffling them, and that checksum
    must equal the one computed from the matched dimension rows.
    """
    fact_df = tables.fact_transactions
    primary_key_dfs = (
        getattr(tables, spec.name).select(
            F.lit(spec.name).alias("table_name"),
            _fingerprint(spec.key).alias("key"),
            F.lit(1).alias("members"),
            F.hash(spec.key).alias("proof"),
        )
        for spec in DIMENSIONS
    )
    dim_names = [spec.name for spec in DIMENSIONS]
    party_dims = [DIM_ACCOUNTS.name, DIM_CUSTOMERS.name]
    reference_counts = (
        fact_df.select(
            *(_fingerprint(spec.key).alias(spec.name) for spec in DIMENSIONS)
        )
        .groupingSets(
            [party_dims, [name for name in dim_names if name not in party_dims]],
            *dim_names,
        )
        .agg(F.count("*").alias("uses"))
        .unpivot("uses", dim_names, "table_name", "key")
        .dropna(subset="key")
    )
    key_stats = (
        union_all([reference_counts, *primary_key_dfs])
        .groupBy("table_name", "key")
        .agg(*(F.sum(name).alias(name) for name in ("members", "uses", "proof")))
    )
    transaction_id_counts = fact_df.groupBy("transaction_id").agg(
        F.lit(FACT_TRANSACTIONS.name).alias("table_name"), F.count("*").alias("members")
    )
    table_names_df = labels(
        fact_df.sparkSession, "table_name", (spec.name for spec in STAR_TABLES)
    )

    is_referenced = F.isnotnull("uses") | (
        F.col("table_name") == FACT_TRANSACTIONS.name
    )
    matched_checksum = F.sum(
        F.col("proof").cast("decimal(18,0)") * F.col("uses").cast("decimal(18,0)")
    )
    duplicate_count = F.count_if(F.col("members") > 1)
    orphan_count = F.count_if(F.isnotnull("uses") & F.isnull("members"))
    is_valid = (duplicate_count + orphan_count == 0) & matched_checksum.eqNullSafe(
        F.sum("proofs")
    )
    return (
        union_all(
            [
                key_stats,
                transaction_id_counts,
                _compute_linked_totals(fact_df),
                table_names_df,
            ]
        )
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.sum("members")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_referenced, F.col("members")))).alias(
                "used_rows"
            ),
            F.zeroifnull(F.sum("facts")).alias("linked_facts"),
            total("amount").alias("linked_amount"),
            duplicate_count.alias("repeated_keys"),
            orphan_count.alias("dangling_keys"),
            is_valid.alias("is_sound"),
        )
    )


def _compute_linked_totals(fact_df: DataFrame) -> DataFrame:
    """Compute subtotals for fact rows that have each foreign key, and for those with all four."""
    has_key = {spec.name: F.isnotnull(spec.key) for spec in DIMENSIONS}
    has_key[FACT_TRANSACTIONS.name] = reduce(and_, has_key.values())
    checksums = F.map_from_arrays(
        F.lit([spec.name for spec in DIMENSIONS]),
        F.array(*(F.try_sum(F.hash(spec.key)) for spec in DIMENSIONS)),
    )
    table_checksum = F.try_element_at("proofs", F.col("table_name")).cast(
        "decimal(20,0)"
    )
    return (
        fact_df.groupBy(*(flag.alias(name) for name, flag in has_key.items()))
        .agg(
            F.count("*").alias("facts"),
            F.sum("amount").alias("amount"),
            checksums.alias("proofs"),
        )
        .unpivot(["facts", "amount", "proofs"], list(has_key), "table_name", "has_key")
        .filter("has_key")
        .select("table_name", "facts", "amount", table_checksum.alias("proofs"))
    )


def _fingerprint(key: str) -> Column:
    return F.when(F.isnotnull(key), F.xxhash64(key))
