"""Customer address history as a slowly changing dimension."""

from pyspark.sql import DataFrame

from ledger_lake.history.versions import build_scd2_history
from ledger_lake.plans.cleanse import customer_columns, get_latest_records
from ledger_lake.sources.catalog import CUSTOMERS

TRACKED_COLUMNS = ("city", "state", "zip_code")


def residence_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history. Rows are valid from first load to the next change."""
    latest_per_load = get_latest_records(staged, CUSTOMERS, per=["ingestion_timestamp"])
    versions = latest_per_load.select(*customer_columns(), "ingestion_timestamp")
    return build_scd2_history(versions, "customer_id", TRACKED_COLUMNS)
