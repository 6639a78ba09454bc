"""Build the report, audit and scoring tables and write them to the marts layer of a live lake.

The ``queries`` modules run the same functions on an extract with fixed dates. Here they read the
daily job's output tables, and their dates are derived from the run time.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.estimates import distinct, distribution
from ledger_lake.functions.dates import month_start, get_run_date
from ledger_lake.functions.pii import SecretKey
from ledger_lake.history.accounts import (
    month_end_snapshots,
    owners_as_of,
    ownership_history,
)
from ledger_lake.history.customers import residence_history
from ledger_lake.history.restatements import restate_months
from ledger_lake.identity.linkage import link_customers
from ledger_lake.identity.rules import cluster_identities, find_similar_customers
from ledger_lake.models.attrition import score_attrition
from ledger_lake.models.forecast import forecast_volumes
from ledger_lake.models.fraud import fit_and_score
from ledger_lake.models.next_product import recommend_products
from ledger_lake.models.segments import segment_customers
from ledger_lake.models.transaction_types import infer_types
from ledger_lake.monitoring import patterns, transfers
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.protect import protect_columns
from ledger_lake.plans import cleanse
from ledger_lake.plans.star import StarSchema
from ledger_lake.privacy.risk import compute_k_anonymity
from ledger_lake.quality import consistency, deliveries, duplicates, losses, sampling
from ledger_lake.reports import activity, balances, products
from ledger_lake.sources import catalog, files
from ledger_lake.sources.catalog import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS
from ledger_lake.sources.lake import Lake


class Warehouse:
    """Access to a lake's tables for one run. Each table is loaded lazily on first use."""

    def __init__(self, lake: Lake, run_time: datetime, key: SecretKey | None = None):
        self.lake = lake
        self.run_time = run_time
        self.key = key
        self.staged = lake.staged
        self.today = get_run_date(run_time)
        self.yesterday = self.today - timedelta(days=1)
        self.this_month = self.yesterday.replace(day=1)

    @property
    def past_year(self) -> tuple[date, date]:
        """The date range from the start of this month a year ago to the last complete day."""
        return self.this_month.replace(year=self.this_month.year - 1), self.yesterday

    @cached_property
    def customers(self) -> DataFrame:
        """The cleansed customers."""
        return self.lake.table(catalog.INT_CUSTOMERS).read()

    @cached_property
    def accounts(self) -> DataFrame:
        """The cleansed accounts."""
        return self.lake.table(catalog.INT_ACCOUNTS).read()

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleansed transactions."""
        return self.lake.table(catalog.INT_TRANSACTIONS).read()

    @cached_property
    def flagged(self) -> DataFrame:
        """The cleansed transactions with ``date_defaulted``, which must be derived from staging."""
        staged = cleanse.without_description(self.staged(TRANSACTIONS))
        return cleanse.cleanse_transactions_with_details(staged, self.run_time)

    @cached_property
    def described(self) -> DataFrame:
        """The cleansed transactions with ``date_defaulted`` and ``description``."""
        return cleanse.cleanse_transactions_with_details(
            self.staged(TRANSACTIONS), self.run_time
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """The manual fraud reviews, which are delivered to staging as Parquet."""
        return self.lake.open(catalog.STAGING, "fraud_reviews")

    @cached_property
    def advised(self) -> DataFrame | None:
        """The accounts opened through advisers, if they are delivered to staging as Parquet."""
        table = catalog.STAGING, "account_openings"
        table_exists = files.exists(self.lake.spark, self.lake.path(*table))
        return self.lake.open(*table) if table_exists else None

    @cached_property
    def star(self) -> StarSchema:
        """The star schema."""
        return StarSchema.read(self.lake)


@dataclass(frozen=True)
class Mart:
    """A mart table's build function and partition columns."""

    build: Callable[[Warehouse], DataFrame]
    partition_by: tuple[str, ...] = ()


def _build_statements(w: Warehouse) -> DataFrame:
    lines = balances.build_statement_lines(w.transactions, w.accounts)
    return lines.withColumn("month", month_start("transaction_date"))


def _build_restatements(w: Warehouse) -> DataFrame:
    last_close_time = datetime.combine(w.this_month, time(), UTC)
    return restate_months(w.staged(TRANSACTIONS), last_close_time, w.run_time)


def _run_quality_checks(w: Warehouse) -> DataFrame:
    return consistency.check_cleansed(w.customers, w.accounts, w.transactions, w.today)


def _find_orphaned_transactions(w: Warehouse) -> DataFrame:
    return losses.find_orphaned_transactions(
        w.transactions, w.staged(ACCOUNTS), w.accounts, w.customers
    )


def _find_duplicate_keys(w: Warehouse) -> DataFrame:
    return union_all(duplicates.repeated_keys(w.staged(feed), feed) for feed in FEEDS)


def _audit_deliveries(w: Warehouse) -> DataFrame:
    staged_dfs = (
        w.staged(feed).withColumn("table_name", F.lit(feed.staging.name))
        for feed in FEEDS
    )
    return deliveries.audit_files(union_all(staged_dfs))


def _estimate_cardinality(w: Warehouse) -> DataFrame:
    tables = {feed.staging.name: w.staged(feed) for feed in FEEDS}
    return union_all(
        distinct.estimate_column_cardinality(name, df) for name, df in tables.items()
    )


def _build_active_customers(w: Warehouse) -> DataFrame:
    sketches = distinct.daily_customer_sketches(w.star.fact_transactions)
    saved_sketches = w.lake.save(catalog.MARTS, "daily_customer_sketches", sketches)
    return distinct.rolling_active_customers(saved_sketches)


def _build_fraud_scores(w: Warehouse) -> DataFrame:
    model_path = w.lake.path(catalog.MODELS, f"fraud-{datetime.now(UTC):%Y%m%d-%H%M%S}")
    return fit_and_score(w.described, w.reviews, w.this_month, model_path)


MARTS = {
    "daily_type_totals": Mart(lambda w: activity.totals_by_day_and_type(w.star)),
    "star_rollup": Mart(lambda w: activity.activity_rollup(w.star)),
    "customer_overview": Mart(
        lambda w: activity.build_customer_overview(w.star, w.today)
    ),
    "top_customers_by_state": Mart(lambda w: activity.top_spenders(w.star)),
    "account_statements": Mart(_build_statements, ("month",)),
    "monthly_account_balances": Mart(
        lambda w: balances.compute_monthly_balances(
            w.transactions, w.accounts, *w.past_year
        )
    ),
    "overdraft_episodes": Mart(
        lambda w: balances.find_overdrafts(w.transactions, w.accounts, *w.past_year)
    ),
    "balance_distribution": Mart(lambda w: balances.balances_by_type(w.accounts)),
    "dormant_accounts": Mart(
        lambda w: products.find_dormant_accounts(w.transactions, w.accounts, w.today)
    ),
    "opening_cohort_activity": Mart(
        lambda w: products.compute_cohort_activity(
            w.transactions, w.accounts, *w.past_year
        )
    ),
    "product_cross_holding": Mart(
        lambda w: products.compute_product_associations(w.accounts)
    ),
    "customer_history": Mart(lambda w: residence_history(w.staged(CUSTOMERS))),
    "account_history": Mart(lambda w: ownership_history(w.staged(ACCOUNTS))),
    "account_month_end_snapshots": Mart(
        lambda w: month_end_snapshots(w.staged(ACCOUNTS), *w.past_year),
        ("month_start",),
    ),
    "fact_owner_as_of": Mart(
        lambda w: owners_as_of(w.transactions, w.staged(ACCOUNTS))
    ),
    "monthly_restatements": Mart(_build_restatements),
    "cleansed_quality_checks": Mart(_run_quality_checks),
    "account_rejects": Mart(lambda w: losses.rejected_accounts(w.staged(ACCOUNTS))),
    "transaction_defaults_audit": Mart(
        lambda w: losses.find_defaulted_transactions(w.staged(TRANSACTIONS))
    ),
    "fact_orphans": Mart(_find_orphaned_transactions),
    "layer_reconciliation": Mart(
        lambda w: losses.reconcile_files(w.staged(TRANSACTIONS))
    ),
    "duplicate_key_audit": Mart(_find_duplicate_keys),
    "double_postings": Mart(lambda w: duplicates.find_duplicate_postings(w.described)),
    "file_delivery_audit": Mart(_audit_deliveries),
    "late_arrival_lag": Mart(
        lambda w: deliveries.compute_arrival_lags(w.staged(TRANSACTIONS))
    ),
    "transaction_mix_drift": Mart(
        lambda w: deliveries.compute_type_drift(w.staged(TRANSACTIONS))
    ),
    "audit_sample": Mart(lambda w: sampling.monetary_unit_sample(w.transactions)),
    "account_velocity": Mart(lambda w: patterns.compute_rolling_activity(w.flagged)),
    "amount_outliers": Mart(lambda w: patterns.detect_amount_outliers(w.transactions)),
    "split_deposit_alerts": Mart(
        lambda w: patterns.detect_structuring(w.flagged, w.accounts)
    ),
    "pass_through_alerts": Mart(
        lambda w: patterns.detect_pass_through_activity(w.flagged)
    ),
    "recurring_payments": Mart(
        lambda w: patterns.detect_recurring_payments(w.described)
    ),
    "transfer_reconciliation": Mart(
        lambda w: transfers.reconcile_transfers(w.described)
    ),
    "transfer_networks": Mart(lambda w: transfers.find_account_networks(w.described)),
    "transfer_account_rank": Mart(lambda w: transfers.rank_accounts(w.described)),
    "fraud_funds_tracing": Mart(
        lambda w: transfers.trace_fraud(w.described, w.reviews)
    ),
    "pii_protect_history": Mart(
        lambda w: protect_columns(w.staged(CUSTOMERS), cleanse.CUSTOMER_POLICY, w.key)
    ),
    "reidentification_risk": Mart(lambda w: compute_k_anonymity(w.customers)),
    "similar_customer_pairs": Mart(
        lambda w: find_similar_customers(w.staged(CUSTOMERS))
    ),
    "customer_identity_clusters": Mart(
        lambda w: cluster_identities(w.staged(CUSTOMERS))
    ),
    "customer_record_linkage": Mart(
        lambda w: link_customers(w.staged(CUSTOMERS), w.key)
    ),
    "approx_column_cardinality": Mart(_estimate_cardinality),
    "approx_active_customers": Mart(_build_active_customers),
    "approx_amount_quantiles": Mart(
        lambda w: distribution.amount_quantiles(w.transactions)
    ),
    "approx_hot_accounts": Mart(
        lambda w: distribution.find_frequent_accounts(w.staged(TRANSACTIONS))
    ),
    "fraud_scores": Mart(_build_fraud_scores),
    "transaction_type_inference": Mart(
        lambda w: infer_types(w.described, w.this_month)
    ),
    "customer_segments": Mart(lambda w: segment_customers(w.star)),
    "attrition_scores": Mart(lambda w: score_attrition(w.star, w.today)),
    "daily_volume_forecast": Mart(
        lambda w: forecast_volumes(w.transactions, *w.past_year)
    ),
    "next_product_scores": Mart(
        lambda w: recommend_products(w.star, w.today, advised=w.advised)
    ),
}


def write_marts(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Overwrite the named tables of :data:`MARTS`."""

    def write_mart(name: str, mart: Mart) -> None:
        customer_mart = catalog.CUSTOMER_MARTS.get(name)
        layout = mart.partition_by, customer_mart.bucket_by if customer_mart else None
        warehouse.lake.save(catalog.MARTS, name, mart.build(warehouse), *layout)

    warehouse.lake.write_all(
        [partial(write_mart, name, MARTS[name]) for name in dict.fromkeys(names)]
    )
