"""Audits of the records that cleansing dropped, defaulted or left orphaned, with reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.dates import parse_day
from ledger_lake.functions.money import coalesce_zero, subtract, total
from ledger_lake.functions.text import first_matching_label, trim_to_null
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import TRANSACTIONS
from ledger_lake.sources.scratch import materialize


def rejected_accounts(staged: DataFrame) -> DataFrame:
    """Return the raw invalid rows, with their ``reasons`` and whether the account has a valid row."""
    is_valid = cleanse.is_valid_account()
    failed_rules = (
        F.when(~rule, name) for name, rule in cleanse.account_rules().items()
    )
    keyed = staged.withColumn("record_id", trim_to_null("account_id"))
    valid_ids = (
        keyed.filter(is_valid)
        .select("record_id", F.lit(True).alias("survives"))
        .distinct()
    )
    return lookup_join(keyed.filter(~is_valid), valid_ids, "record_id").select(
        *staged.columns,
        F.concat_ws(",", *failed_rules).alias("reasons"),
        F.col("survives").isNotNull().alias("account_survives"),
    )


def find_defaulted_transactions(staged: DataFrame) -> DataFrame:
    """Find transactions whose date or amount was defaulted, with the last valid value received."""
    staged = cleanse.without_description(staged)
    delivery = F.struct(*cleanse.delivery_order(staged, TRANSACTIONS))
    has_date = parse_day("transaction_date").isNotNull()
    has_amount = F.col("amount").isNotNull()
    keyed = cleanse.filter_with_record_id(staged, TRANSACTIONS)
    # Few transactions ever lack a valid date or amount, and only their deliveries need ordering.
    incomplete_ids = materialize(
        keyed.filter(~has_date | ~has_amount).select("record_id").distinct()
    )
    latest_deliveries = (
        lookup_join(
            keyed, incomplete_ids, "record_id", "left_semi", spread_by=staged.columns
        )
        .groupBy("record_id")
        .agg(
            F.max(F.when(~has_date | ~has_amount, delivery)).alias("faulty"),
            F.max(F.when(has_date, delivery)).alias("dated"),
            F.max(F.when(has_amount, delivery)).alias("priced"),
        )
    )
    date_missing = parse_day("faulty.transaction_date").isNull()
    amount_missing = F.isnull("faulty.amount")
    return latest_deliveries.filter(
        F.col("faulty") == F.greatest("faulty", "dated", "priced")
    ).select(
        F.col("record_id").alias("transaction_id"),
        "faulty.source_file",
        F.col("faulty.transaction_date").alias("raw_date"),
        date_missing.alias("date_defaulted"),
        amount_missing.alias("amount_defaulted"),
        F.when(date_missing, parse_day("dated.transaction_date")).alias("older_date"),
        F.when(amount_missing, F.col("priced.amount")).alias("older_amount"),
    )


def find_orphaned_transactions(
    transactions: DataFrame,
    staged_accounts: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Find transactions that do not join to a customer, with the ``reason`` the lookup fails."""
    known_owners = customers.select("customer_id", F.lit(True).alias("owner_known"))
    account_owners = lookup_join(
        accounts.select("account_id", "customer_id"), known_owners, "customer_id"
    )
    staged_ids = staged_accounts.select(
        trim_to_null("account_id").alias("account_id"), F.lit(True).alias("was_staged")
    )
    account_status = staged_ids.distinct().join(account_owners, "account_id", "left")
    reason = first_matching_label(
        [
            ("no_account_id", F.isnull("account_id")),
            ("unknown_account", F.isnull("was_staged")),
            ("rejected_account", F.isnull("customer_id")),
        ],
        otherwise="unknown_customer",
    )
    return (
        lookup_join(transactions, account_status, "account_id")
        .filter(F.isnull("owner_known"))
        .select(
            "transaction_id",
            "account_id",
            "customer_id",
            "amount",
            reason.alias("reason"),
        )
    )


def reconcile_files(staged: DataFrame) -> DataFrame:
    """Compute control totals per transaction file: ``staged = no_id + superseded + kept``."""
    id_missing = ~cleanse.has_id(TRANSACTIONS)
    staged_totals = staged.groupBy("source_file").agg(
        F.count("*").alias("staged_rows"),
        total("amount").alias("staged_amount"),
        F.count_if(id_missing).alias("no_id_rows"),
        total(F.when(id_missing, F.col("amount"))).alias("no_id_amount"),
    )
    deduplicated_totals = (
        cleanse.get_latest_records(cleanse.without_description(staged), TRANSACTIONS)
        .groupBy("source_file")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    kept_rows = F.zeroifnull("rows")
    kept_amount = coalesce_zero("amount")
    return staged_totals.join(deduplicated_totals, "source_file", "left").select(
        *staged_totals.columns,
        (F.col("staged_rows") - F.col("no_id_rows") - kept_rows).alias(
            "superseded_rows"
        ),
        subtract(subtract("staged_amount", "no_id_amount"), kept_amount).alias(
            "superseded_amount"
        ),
        kept_rows.alias("kept_rows"),
        kept_amount.alias("kept_amount"),
    )
