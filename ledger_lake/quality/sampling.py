"""Audit sampling of transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.money import abs_amount, subtract
from ledger_lake.operators.running import add_running_totals


def monetary_unit_sample(
    transactions: DataFrame, start: int = 12_500, interval: int = 25_000
) -> DataFrame:
    """Sample transactions at evenly spaced points on the running total of absolute amounts.

    Transactions are ordered by id, with sampling points at ``start`` and every ``interval`` after
    it. Selection probability grows with the amount, and amounts of at least one interval are
    always selected.
    """
    if not all(isinstance(value, int) and value > 0 for value in (start, interval)):
        raise ValueError("start and interval must be positive whole units of money")

    def count_points_up_to(amount: Column) -> Column:
        # Sampling points fall on whole units, so integer arithmetic is exact and much cheaper.
        shifted_amount = F.greatest(amount.cast("bigint") - start + interval, F.lit(0))
        return F.call_function("div", shifted_amount, F.lit(interval))

    population = transactions.select(
        "transaction_id", "account_id", "amount", abs_amount("amount").alias("size")
    )
    running_amount = F.col("running_size")
    hits = count_points_up_to(running_amount) - count_points_up_to(
        subtract(running_amount, "size")
    )
    return (
        add_running_totals(population, [], ["transaction_id"], ["size"])
        .select(
            *population.columns[:3],
            running_amount.alias("running_amount"),
            hits.alias("hits"),
        )
        .filter(F.col("hits") > 0)
    )
