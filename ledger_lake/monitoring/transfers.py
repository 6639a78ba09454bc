"""Transfers between accounts, identified by the descriptions of their two legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.money import abs_amount
from ledger_lake.functions.text import first_matching_label
from ledger_lake.operators.dedup import greatest_per_key
from ledger_lake.operators.graphs import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

# Captures the direction, counterparty account and transfer reference from a leg's description.
_TRANSFER_LEG_PATTERN = r"\ATransfer (to|from) ([0-9]+) ref ([0-9]+)\z"

SETTLEMENT_DAYS = 3


def extract_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Filter to transfer legs and add ``is_out``, ``partner`` and ``transfer_ref``."""
    direction, partner, transfer_ref = (
        F.regexp_extract("description", _TRANSFER_LEG_PATTERN, index)
        for index in (1, 2, 3)
    )
    return transactions.filter(
        F.col("description").rlike(_TRANSFER_LEG_PATTERN)
    ).withColumns(
        {"is_out": direction == "to", "partner": partner, "transfer_ref": transfer_ref}
    )


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per inter-account payment, with amount as ``weight`` and date as ``time``."""
    is_payment = (
        F.col("is_out")
        & (F.col("amount") < 0)
        & (F.col("account_id") != F.col("partner"))
    )
    return (
        extract_transfer_legs(transactions)
        .filter(is_payment)
        .select(
            F.col("account_id").alias("source"),
            F.col("partner").alias("target"),
            abs_amount("amount").alias("weight"),
            F.col("transaction_date").alias("time"),
        )
    )


def reconcile_transfers(transactions: DataFrame) -> DataFrame:
    """Return one row per transfer, with the first failed check or ``matched`` as its status."""
    is_out = F.col("is_out")

    def select_leg(condition: Column) -> Column:
        return F.max(
            F.when(condition, F.struct("account_id", "partner", "transaction_date"))
        )

    transfers = (
        extract_transfer_legs(transactions)
        .groupBy("transfer_ref")
        .agg(
            F.count_if(is_out).alias("out_legs"),
            F.count_if(~is_out).alias("in_legs"),
            F.sum("amount").alias("net_amount"),
            select_leg(is_out).alias("sent"),
            select_leg(~is_out).alias("received"),
        )
    )
    sent, received = F.col("sent"), F.col("received")
    days_to_settle = F.datediff(received.transaction_date, sent.transaction_date)
    status = first_matching_label(
        [
            ("doubled", F.greatest("out_legs", "in_legs") > 1),
            ("no_out", sent.isNull()),
            ("no_in", received.isNull()),
            ("wrong_account", ~sent.account_id.eqNullSafe(received.partner)),
            ("wrong_account", ~received.account_id.eqNullSafe(sent.partner)),
            ("unequal", F.col("net_amount") != 0),
            ("off_date", ~days_to_settle.between(0, SETTLEMENT_DAYS)),
        ],
        otherwise="matched",
    )
    return transfers.withColumn("status", status).drop("sent", "received")


def find_account_networks(transactions: DataFrame) -> DataFrame:
    """Assign each account in the transfer graph to its network (connected component)."""
    edges = materialize(
        build_transfer_edges(transactions).groupBy("source", "target").count()
    )
    members = connected_components(edges)
    outgoing_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("count").alias("paid")
    )
    transfer_counts = (
        members.join(outgoing_counts, "node")
        .groupBy("component")
        .agg(F.sum("paid").alias("transfers"))
    )
    return lookup_join(members, transfer_counts, "component").select(
        F.col("node").alias("account_id"),
        F.col("component").alias("network_id"),
        F.col("component_size").alias("network_accounts"),
        F.col("transfers").alias("network_transfers"),
    )


def rank_accounts(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each account's amount-weighted PageRank and its number of distinct payers."""
    ranks = page_rank(build_transfer_edges(transactions), iterations, damping)
    return ranks.withColumnsRenamed({"node": "account_id", "sources": "payers"})


def fraud_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each ``transaction_id``."""
    decided = reviews.filter(F.col("is_fraud").isNotNull())
    latest = greatest_per_key(decided, ["transaction_id"], ["reviewed_at", "review_id"])
    return latest.select("transaction_id", "is_fraud")


def trace_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find accounts reachable by transfer from confirmed fraud, with their first exposure date."""
    dated = transactions.filter(
        ~F.col("date_defaulted") & F.col("account_id").isNotNull()
    )
    description = F.col("description")
    fraud_or_transfers = materialize(
        dated.withColumn(
            "description", F.when(description.rlike(_TRANSFER_LEG_PATTERN), description)
        )
        .join(fraud_verdicts(reviews).filter("is_fraud"), "transaction_id", "left")
        .filter(F.col("is_fraud") | description.isNotNull())
    )
    origins = (
        fraud_or_transfers.filter("is_fraud")
        .groupBy(F.col("account_id").alias("node"))
        .agg(F.min("transaction_date").alias("time"))
    )
    exposed = earliest_arrivals(build_transfer_edges(fraud_or_transfers), origins)
    return exposed.join(
        origins.withColumnRenamed("time", "first_fraud"), "node", "left"
    ).select(
        F.col("node").alias("account_id"),
        F.col("time").alias("exposed_on"),
        F.col("first_fraud").isNotNull().alias("has_fraud"),
    )
