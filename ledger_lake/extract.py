"""Access to a bank data extract, and the settings used to run the named queries on it.

Each package has a ``queries`` module of ``(spark, data_dir) -> DataFrame`` functions. Each runs
one job end to end on an extract: a read-only directory of ``<table>.parquet`` datasets. Job output
is written to a new scratch lake in the session's shared checkpoint directory.
"""

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.operators.lookup import fits_broadcast
from ledger_lake.plans import cleanse
from ledger_lake.plans.load import read_account_links
from ledger_lake.plans.star import (
    StarSchema,
    account_dimension,
    build_account_links,
    customer_dimension,
    build_type_dimension,
)
from ledger_lake.session import size_tasks, tune_session
from ledger_lake.sources import files
from ledger_lake.sources.archive import LandingArchive
from ledger_lake.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
    TableSpec,
    to_ddl,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.scratch import materialize, new_scratch_path

RUN_TIME = datetime(2025, 11, 9, 12, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()

# The financial year covered by the extract. The start of its last quarter is the cutoff for
# point-in-time comparisons and for training data.
YEAR_START = date(2024, 10, 1)
YEAR_END = date(2025, 9, 30)
LAST_QUARTER_START = datetime(2025, 7, 1, tzinfo=UTC)

# A dummy key for synthetic extracts. The jobs themselves have no default key.
SAMPLE_SECRET = "test_salt"

TABLES = {
    **{feed.staging.name: to_ddl(feed.staged_columns) for feed in FEEDS},
    "landing_files": "file_name string, arrived_at timestamp, header_line string",
    "landing_lines": "line_id bigint, file_name string, line string",
    "ingest_marks": "table_name string, last_file string",
    "fraud_reviews": (
        "review_id bigint, transaction_id string, is_fraud boolean, reviewed_at timestamp"
    ),
    "erasure_requests": "request_id bigint, customer_id string, requested_at timestamp",
    "branch_customers": to_ddl({"form_id": "bigint"} | CUSTOMERS.staged_columns),
    "match_reviews": (
        "review_id bigint, customer_id string, other_customer_id string, same_person boolean, "
        "reviewed_at timestamp"
    ),
    "account_openings": (
        "opening_id bigint, customer_id string, account_type string, opened_on date"
    ),
}


class Extract:
    """The tables in an extract directory, with downstream layers exposed as lazy DataFrames.

    If ``before`` is set, only staged rows ingested before that timestamp are included.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, before: datetime | None = None
    ):
        self.spark = tune_session(spark)
        self.data_dir = data_dir
        self.before = before
        size_tasks(
            spark,
            sum(files.size(spark, f"{data_dir}/{name}.parquet") for name in TABLES),
        )

    def table(self, name: str) -> DataFrame:
        """Read an extract table using its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def staged(self, feed: Feed) -> DataFrame:
        """Read a feed's staging table, applying the ``before`` cutoff if set."""
        df = self.table(feed.staging.name)
        return (
            df.filter(F.col("ingestion_timestamp") < self.before) if self.before else df
        )

    def staging_tables(self) -> dict[str, DataFrame]:
        """Return the three staging tables, keyed by name."""
        return {feed.staging.name: self.staged(feed) for feed in FEEDS}

    def landing_archive(self) -> LandingArchive:
        """Return the files pending ingestion, ready to replay into a new landing directory."""
        return LandingArchive(self.table("landing_files"), self.table("landing_lines"))

    def write_dimensions(self) -> DataFrame:
        """Write the account and customer dimensions to the scratch lake and return their links."""
        self.lake.write_all(
            partial(self.lake.table(spec).overwrite, df)
            for spec, df in (
                (DIM_ACCOUNTS, account_dimension(self.accounts)),
                (DIM_CUSTOMERS, customer_dimension(self.customers)),
            )
        )
        return read_account_links(self.lake)

    def written(self, spec: TableSpec) -> DataFrame:
        """Read a table from the scratch lake, dropping ``processed_timestamp``."""
        return self.lake.table(spec).read().drop("processed_timestamp")

    @cached_property
    def lake(self) -> Lake:
        """The scratch lake, initially empty."""
        return Lake(self.spark, new_scratch_path(self.spark))

    @cached_property
    def key(self) -> SecretKey:
        """The secret key used to hash names."""
        return SecretKey(self.spark, SAMPLE_SECRET)

    @cached_property
    def customers(self) -> DataFrame:
        """The cleansed customers, with PII hashed or masked."""
        return cleanse.cleanse_customers(self.staged(CUSTOMERS), RUN_TIME, self.key)

    @cached_property
    def accounts(self) -> DataFrame:
        """The cleansed accounts."""
        return cleanse.cleanse_accounts(self.staged(ACCOUNTS), RUN_TIME)

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleansed transactions, with ``date_defaulted``."""
        staged = cleanse.without_description(self.staged(TRANSACTIONS))
        return cleanse.cleanse_transactions_with_details(staged, RUN_TIME)

    @cached_property
    def described_transactions(self) -> DataFrame:
        """The cleansed transactions, with ``date_defaulted`` and ``description``."""
        return cleanse.cleanse_transactions_with_details(
            self.staged(TRANSACTIONS), RUN_TIME
        )

    @cached_property
    def stored_transactions(self) -> DataFrame:
        """The cleansed transactions, materialized for jobs that read them several times."""
        return materialize(self.transactions)

    @cached_property
    def joinable_transactions(self) -> DataFrame:
        """The cleansed transactions, materialized if a salted account join will read them twice."""
        return (
            self.transactions
            if fits_broadcast(self.links)
            else self.stored_transactions
        )

    @cached_property
    def links(self) -> DataFrame:
        """The lookup table that links transactions to their account and customer."""
        customer_ids = cleanse.filter_with_record_id(
            self.staged(CUSTOMERS), CUSTOMERS
        ).select("record_id")
        return build_account_links(
            self.accounts, customer_ids.distinct().toDF("customer_id")
        )

    @cached_property
    def star(self) -> StarSchema:
        """The star schema for reports, which look up transaction types by key but never list them.

        Types are read directly from staging to avoid deduplicating twice, so some may be unused.
        """
        types = self.staged(TRANSACTIONS).select(cleanse.type_column())
        star = StarSchema.derive(
            self.customers, self.accounts, self.joinable_transactions, RUN_TIME
        )
        return replace(star, dim_transaction_type=build_type_dimension(types))
