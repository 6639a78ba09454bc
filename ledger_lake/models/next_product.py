"""Recommend the account type that a customer is most likely to open next."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledger_lake.functions.dates import month_start
from ledger_lake.functions.text import surrogate_key
from ledger_lake.models.classifier import predict_probabilities, fit_classifier
from ledger_lake.operators.frames import union_all
from ledger_lake.plans.cleanse import ALLOWED_ACCOUNT_TYPES
from ledger_lake.plans.star import StarSchema
from ledger_lake.sources.scratch import materialize

_RECENT_DAYS = 92


def recommend_products(
    star: StarSchema,
    as_of: date,
    account_types: Sequence[str] = ALLOWED_ACCOUNT_TYPES,
    advised: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's top ``account_type``, its ``score`` and an ``already_held`` flag.

    Each past account opening is a training example, with the customer's holdings, age and recent
    activity before that month as features. The score is the probability of the type, conditional
    on the customer opening an account. Data from the month of ``as_of`` onwards is excluded.

    ``advised`` has the ``customer_id``, ``account_type`` and ``opened_on`` of accounts opened
    through an adviser, which are not in the star schema. If provided, these are deduplicated, used
    as the only training examples, and added to the holdings.
    """
    current_month = F.lit(as_of.replace(day=1))
    openings = _get_account_openings(star, advised)
    snapshots = materialize(
        _build_customer_snapshots(star, openings, current_month, account_types)
    )
    feature_cols = [
        *(f"holds_{account_type}" for account_type in account_types),
        *("last_opened", "age", "recent_transactions", "recent_money_in"),
    ]
    examples = snapshots.select(
        *feature_cols, F.posexplode("chosen").alias("label", "weight")
    )
    model = fit_classifier(
        examples.filter(F.col("weight") > 0), feature_cols, len(account_types)
    )

    score = F.array_max("probabilities")
    best_index = (F.array_position("probabilities", score) - 1).cast("int")
    holdings = F.array(*(f"holds_{account_type}" for account_type in account_types))
    return predict_probabilities(
        model, snapshots.filter(F.col("month") == current_month)
    ).select(
        "customer_id",
        F.get(F.lit(list(account_types)), best_index).alias("account_type"),
        score.alias("score"),
        (F.get(holdings, best_index) > 0).alias("already_held"),
    )


def _get_account_openings(star: StarSchema, advised: DataFrame | None) -> DataFrame:
    """Return each opening's customer, month and type, with ``is_example`` marking training rows."""
    accounts = star.dim_accounts.select(
        "customer_id",
        "opening_date",
        "account_type",
        F.lit(advised is None).alias("is_example"),
    )
    if advised is not None:
        columns = (
            F.trim("customer_id"),
            "opened_on",
            F.lower(F.trim("account_type")),
            F.lit(True),
        )
        accounts = accounts.union(advised.select(*columns).distinct())
    return accounts.select(
        surrogate_key("customer_id").alias("dim_customer_id"),
        month_start("opening_date").alias("month"),
        "account_type",
        "is_example",
    )


def _build_customer_snapshots(
    star: StarSchema,
    openings: DataFrame,
    current_month: Column,
    account_types: Sequence[str],
) -> DataFrame:
    """Build start-of-month customer features for months with an opening and the current month."""
    activity = star.fact_transactions.filter(
        F.col("dim_customer_id").isNotNull()
    ).select(
        "dim_customer_id",
        month_start("transaction_date").alias("month"),
        F.greatest(F.col("amount").cast("double"), F.lit(0.0)).alias("money_in"),
    )
    scoring_rows = star.dim_customers.select(
        "dim_customer_id", current_month.alias("month")
    )
    type_filters = [
        F.col("account_type") == account_type for account_type in account_types
    ]
    monthly = (
        union_all(
            [
                union_all([openings, activity]).filter(F.col("month") < current_month),
                scoring_rows,
            ]
        )
        .groupBy("dim_customer_id", "month")
        .agg(
            F.array(*map(F.count_if, type_filters)).alias("opened"),
            F.array(
                *(F.count_if(is_type & F.col("is_example")) for is_type in type_filters)
            ).alias("chosen"),
            F.count("money_in").alias("transactions"),
            F.sum("money_in").alias("money_in"),
        )
        .withColumn("day_no", F.unix_date("month"))
    )

    # The windows see one row per customer and month, regardless of account or transaction volume.
    customer_window = Window.partitionBy("dim_customer_id").orderBy("day_no")
    history_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = customer_window.rangeBetween(-_RECENT_DAYS, -1)
    max_opened = F.array_max("opened")
    top_type = F.when(
        max_opened > 0, F.array_position("opened", max_opened).cast("string")
    )
    birth_dates = star.dim_customers.select(
        "dim_customer_id", "customer_id", "date_of_birth"
    )
    age_bucket = F.floor(F.months_between("month", "date_of_birth") / 120).cast(
        "string"
    )

    def log1p_sum(value: Column | str, window: WindowSpec) -> Column:
        return F.log1p(F.zeroifnull(F.sum(value).over(window)))

    return (
        monthly.select(
            "dim_customer_id",
            "month",
            "opened",
            "chosen",
            *(
                log1p_sum(F.col("opened")[index], history_window).alias(
                    f"holds_{account_type}"
                )
                for index, account_type in enumerate(account_types)
            ),
            F.last(top_type, ignorenulls=True)
            .over(history_window)
            .alias("last_opened"),
            log1p_sum("transactions", recent_window).alias("recent_transactions"),
            log1p_sum("money_in", recent_window).alias("recent_money_in"),
        )
        .filter((max_opened > 0) | (F.col("month") == current_month))
        .join(birth_dates, "dim_customer_id")
        .withColumn("age", age_bucket)
        .drop("dim_customer_id", "date_of_birth")
    )
