"""Repair null foreign keys in the fact table for late-arriving accounts and customers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.text import first_matching_label
from ledger_lake.operators.lookup import (
    fits_broadcast,
    lookup_join,
    bloom_split_by_keys,
)
from ledger_lake.operators.upsert import rewrite_rows
from ledger_lake.plans import cleanse, star
from ledger_lake.plans.load import read_account_links
from ledger_lake.sources.catalog import FACT_TRANSACTIONS
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import materialize


def repair_missing_keys(
    lake: Lake, transactions: DataFrame, run_time: datetime
) -> DataFrame:
    """Fill null foreign keys in the fact table from the dimensions and return the repaired rows.

    The cleansed ``transactions`` supply the account id, which the fact table does not store. Rows
    that already have both keys are not modified, even if account ownership has since changed.
    """
    table = lake.table(FACT_TRANSACTIONS).as_stored()
    fact_df = table.read()
    repairs = materialize(find_repairs(fact_df, transactions, read_account_links(lake)))
    if days := table.partitions_of(repairs):
        affected_df = fact_df.filter(table.in_partitions(days))
        apply_repairs = partial(with_repairs, repairs=repairs, run_time=run_time)
        if fits_broadcast(repairs):
            # A broadcast join preserves the original file clustering, so no rebalance is needed.
            table.replace_partitions(apply_repairs(affected_df), days, rebalance=False)
        else:
            rewrite_rows(
                table,
                affected_df,
                repairs.select("transaction_id"),
                apply_repairs,
                days,
            )
    return repairs


def with_repairs(
    fact_df: DataFrame, repairs: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply the keys from the materialized result of :func:`find_repairs` to the fact rows."""
    update_struct = F.struct(
        "dim_account_id", "dim_customer_id", cleanse.processed_at(run_time)
    )
    updates = repairs.select("transaction_id", update_struct.alias("fix"))
    updates = F.broadcast(updates) if fits_broadcast(updates) else updates
    repaired_cols = {
        name: F.coalesce(f"fix.{name}", name)
        for name in updates.select("fix.*").columns
    }
    return (
        fact_df.join(updates, "transaction_id", "left")
        .withColumns(repaired_cols)
        .drop("fix")
    )


def find_repairs(
    fact_df: DataFrame, transactions: DataFrame, links: DataFrame
) -> DataFrame:
    """Return new keys for transactions whose fact row has a null key that ``links`` can resolve."""
    unresolved_df = fact_df.filter(F.isnull("dim_customer_id")).select(
        "transaction_id", "transaction_date", F.isnull("dim_account_id").alias("lacked")
    )
    account_ids = transactions.select("transaction_id", "account_id")
    if not fits_broadcast(account_ids):
        account_ids, _ = bloom_split_by_keys(
            account_ids, unresolved_df.select("transaction_id")
        )
    unresolved_df = unresolved_df.join(account_ids, "transaction_id")
    found_account = F.col("lacked")
    found_customer = F.col("linked_customer").isNotNull()
    repair_type = first_matching_label(
        [
            ("both", found_account & found_customer),
            ("account", found_account),
            ("customer", found_customer),
        ]
    ).alias("repaired")
    return (
        star.with_party_keys(lookup_join(unresolved_df, links, "account_id", "inner"))
        .filter(found_account | found_customer)
        .select(
            "transaction_id",
            "transaction_date",
            "dim_account_id",
            "dim_customer_id",
            repair_type,
        )
    )
