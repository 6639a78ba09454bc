"""Consistency checks across the cleansed tables, run before publishing the star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import lookup_join

ZIP_LENGTHS = (5, 9)


def check_cleansed(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, today: date
) -> DataFrame:
    """Return one row per check, with ``checked`` and ``failed`` row counts and a ``passed`` flag.

    A comparison against a null value or an unmatched join row does not count as a failure.
    """
    owners = accounts.select("customer_id", F.lit(True).alias("has_account")).distinct()
    birth_dates = customers.select(
        "customer_id", "date_of_birth", F.lit(True).alias("has_customer")
    )
    opening_dates = accounts.select("account_id", "opening_date")
    birth_date = F.col("date_of_birth")
    opening_date = F.col("opening_date")
    txn_date = F.col("transaction_date")
    return union_all(
        [
            _count_failures(
                customers.join(owners, "customer_id", "left"),
                customer_without_account=F.isnull("has_account"),
                customer_born_in_future=birth_date > today,
                customer_zip_length=~F.length("zip_code").isin(*ZIP_LENGTHS),
            ),
            _count_failures(
                lookup_join(accounts, birth_dates, "customer_id"),
                account_without_customer=F.isnull("has_customer"),
                account_before_birth=opening_date < birth_date,
            ),
            _count_failures(
                lookup_join(transactions, opening_dates, "account_id"),
                transaction_without_account=opening_date.isNull(),
                transaction_before_opening=txn_date < opening_date,
                transaction_in_future=txn_date > today,
            ),
        ]
    )


def _count_failures(df: DataFrame, **failure_conditions: Column) -> DataFrame:
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("checked"),
            F.count_if(condition).alias("failed"),
            (F.count_if(condition) == 0).alias("passed"),
        )
        for name, condition in failure_conditions.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
