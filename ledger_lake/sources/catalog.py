"""The lake's layers, the three CSV feeds and the declared schemas of the core tables."""

from dataclasses import dataclass, field, replace
from typing import Self

from ledger_lake.functions.money import MONEY_TYPE

STAGING = "staging"
CLEANSED = "cleansed"
CURATED = "curated"
MARTS = "marts"
MODELS = "models"
QUARANTINE = "quarantine"
CONTROL = "control"
RELEASES = "releases"

LOAD = "load"
LINEAGE_COLUMNS = {"ingestion_timestamp": "timestamp", "source_file": "string"}
_PROCESSED_COLUMNS = {"processed_timestamp": "timestamp"}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema and partitioning.

    A table with no natural partition column can set ``bucket_by``. Rows are then hash-partitioned
    on that column, so the table can still be updated one partition at a time.
    """

    layer: str
    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def key(self) -> str:
        """The first column, which is the primary key of a cleansed or star schema table."""
        return next(iter(self.columns))

    def with_columns(self, **columns: str) -> Self:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, columns=self.columns | columns)


@dataclass(frozen=True)
class Feed:
    """A set of CSV files named ``<name>*.csv``, whose fields are mapped by position.

    ``day_folders`` maps a partition column of the staging table to the string field it is parsed
    from. The raw string is staged unchanged, and all malformed dates share one partition.
    """

    name: str
    fields: dict[str, str]
    day_folders: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The field that identifies a record."""
        return next(iter(self.fields))

    @property
    def file_pattern(self) -> str:
        """The case-sensitive glob pattern for the feed's file names."""
        return f"{self.name}*.csv"

    @property
    def staged_columns(self) -> dict[str, str]:
        """The staging schema: raw fields followed by lineage columns."""
        return self.fields | LINEAGE_COLUMNS

    @property
    def staging(self) -> TableSpec:
        """The spec of the staging table, which is partitioned by load."""
        partition_cols = {LOAD: "string"} | dict.fromkeys(self.day_folders, "date")
        return TableSpec(
            STAGING,
            f"stg_{self.name}",
            self.staged_columns | partition_cols,
            tuple(partition_cols),
        )

    def with_fields(self, **fields: str) -> Self:
        """Return a copy of the feed with additional trailing fields."""
        return replace(self, fields=self.fields | fields)


# The fields of each feed, in file order.
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
    },
)
ACCOUNTS = Feed(
    "accounts",
    {
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "opening_date": "string",
        "balance": MONEY_TYPE,
    },
)
TRANSACTIONS = Feed(
    "transactions",
    {
        "transaction_id": "string",
        "account_id": "string",
        "transaction_date": "string",
        "transaction_type": "string",
        "amount": MONEY_TYPE,
        "description": "string",
    },
    day_folders={"transaction_day": "transaction_date"},
)
FEEDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

INT_CUSTOMERS = TableSpec(
    CLEANSED,
    "int_customers",
    {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        **_PROCESSED_COLUMNS,
    },
    bucket_by="customer_id",
)
INT_ACCOUNTS = TableSpec(
    CLEANSED,
    "int_accounts",
    {
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "opening_date": "date",
        "balance": MONEY_TYPE,
        **_PROCESSED_COLUMNS,
    },
    bucket_by="account_id",
)
INT_TRANSACTIONS = TableSpec(
    CLEANSED,
    "int_transactions",
    {
        "transaction_id": "string",
        "account_id": "string",
        "transaction_type": "string",
        "amount": MONEY_TYPE,
        "transaction_date": "date",
        **_PROCESSED_COLUMNS,
    },
    partition_by=("transaction_date",),
)

DIM_CUSTOMERS = TableSpec(
    CURATED,
    "dim_customers",
    {
        "dim_customer_id": "string",
        **{
            name: dtype
            for name, dtype in INT_CUSTOMERS.columns.items()
            if name != "address"
        },
    },
    bucket_by="customer_id",
)
DIM_ACCOUNTS = TableSpec(
    CURATED,
    "dim_accounts",
    {"dim_account_id": "string", **INT_ACCOUNTS.columns},
    bucket_by="account_id",
)
DIM_DATE = TableSpec(
    CURATED,
    "dim_date",
    {
        "dim_date_id": "string",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
    },
)
DIM_TRANSACTION_TYPE = TableSpec(
    CURATED,
    "dim_transaction_type",
    {"dim_transaction_type_id": "string", "transaction_type": "string"},
)
FACT_TRANSACTIONS = TableSpec(
    CURATED,
    "fact_transactions",
    {
        "fact_transaction_id": "string",
        "transaction_id": "string",
        "dim_transaction_type_id": "string",
        "dim_account_id": "string",
        "dim_customer_id": "string",
        "dim_date_id": "string",
        "amount": MONEY_TYPE,
        "transaction_date": "date",
        **_PROCESSED_COLUMNS,
    },
    partition_by=("transaction_date",),
)

CLEANSED_TABLES = (INT_CUSTOMERS, INT_ACCOUNTS, INT_TRANSACTIONS)
DIMENSIONS = (DIM_CUSTOMERS, DIM_ACCOUNTS, DIM_DATE, DIM_TRANSACTION_TYPE)
STAR_TABLES = (*DIMENSIONS, FACT_TRANSACTIONS)
CORE_TABLES = (*(feed.staging for feed in FEEDS), *CLEANSED_TABLES, *STAR_TABLES)


def _customer_mart_entry(name: str, *id_cols: str) -> tuple[str, TableSpec]:
    columns = dict.fromkeys((*id_cols, "customer_id"), "string")
    return name, TableSpec(MARTS, name, columns, bucket_by=next(iter(columns)))


# Marts whose rows must be deleted when a customer is erased, with their ID columns.
CUSTOMER_MARTS = dict(
    [
        _customer_mart_entry("attrition_scores"),
        _customer_mart_entry("customer_history"),
        _customer_mart_entry("customer_identity_clusters", "person_id"),
        _customer_mart_entry("customer_overview"),
        _customer_mart_entry("customer_record_linkage", "person_id"),
        _customer_mart_entry("customer_segments"),
        _customer_mart_entry("next_product_scores"),
        _customer_mart_entry("pii_protect_history"),
        _customer_mart_entry("similar_customer_pairs", "other_customer_id"),
        _customer_mart_entry("top_customers_by_state"),
    ]
)
