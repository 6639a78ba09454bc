"""Tests that evaluate the models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledger_lake.extract import LAST_QUARTER_START, Extract
from ledger_lake.models import fraud, queries
from ledger_lake.models.attrition import score_attrition
from ledger_lake.models.forecast import forecast_volumes
from ledger_lake.models.next_product import recommend_products
from ledger_lake.models.transaction_types import infer_types
from ledger_lake.plans import cleanse
from ledger_lake.plans.star import StarSchema
from tests.bank import NOW, TODAY, collect_multiset, expected_multiset, row
from tests.comparison import query_reference_rows

CUTOFF = LAST_QUARTER_START.date()


@pytest.fixture(scope="module")
def extract(data_root) -> str:
    return str(data_root / "sf0.01")


def get_scores_by_key(key: str, scored_df) -> dict[str, float]:
    scores = dict(scored_df.select(key, "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    return scores


def area_under_curve(scores: dict[str, float], labels: dict[str, bool]) -> float:
    positive, negative = (
        np.array([score for key, score in scores.items() if labels.get(key) is label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_fraud_model_meets_holdout_auc_without_label_leakage(spark, extract, tmp_path):
    holdout_sql = f"SELECT transaction_id FROM int_transactions WHERE transaction_date >= '{CUTOFF}'"
    labels = dict(
        query_reference_rows(
            "SELECT transaction_id, is_fraud FROM fraud_verdicts", extract
        )
    )
    scored_df = queries.fraud_scores(spark, extract)
    scores = get_scores_by_key("transaction_id", scored_df)
    assert sorted(scores) == sorted(
        key for (key,) in query_reference_rows(holdout_sql, extract)
    )
    assert area_under_curve(scores, labels) >= 0.8

    tables = Extract(spark, extract)
    model_path = str(tmp_path / "model")
    training_reviews = tables.table("fraud_reviews").join(
        scored_df, "transaction_id", "left_anti"
    )
    fraud.fit_and_score(
        tables.described_transactions, training_reviews, CUTOFF, model_path
    )
    features = fraud.build_fraud_features(tables.described_transactions)
    refit_scores = get_scores_by_key(
        "transaction_id", fraud.score_fraud(PipelineModel.load(model_path), features)
    )
    assert {key: refit_scores[key] for key in scores} == pytest.approx(scores, abs=1e-9)


def test_attrition_model_meets_holdout_auc_without_data_leakage(spark, extract):
    labels = query_reference_rows(
        "SELECT customer_id, "
        "NOT bool_or(transaction_date BETWEEN '2025-07-01' AND '2025-09-30') AS has_left "
        "FROM joined_transactions WHERE dim_customer_id IS NOT NULL GROUP BY ALL "
        "HAVING bool_or(transaction_date BETWEEN '2025-04-01' AND '2025-06-30')",
        extract,
    )
    scores = get_scores_by_key("customer_id", queries.attrition_scores(spark, extract))
    assert scores.keys() == dict(labels).keys()
    assert area_under_curve(scores, dict(labels)) >= 0.8

    tables = Extract(spark, extract)
    pre_cutoff_df = tables.transactions.filter(F.col("transaction_date") < CUTOFF)
    rescored_df = score_attrition(
        StarSchema.derive(tables.customers, tables.accounts, pre_cutoff_df, NOW), CUTOFF
    )
    assert get_scores_by_key("customer_id", rescored_df) == pytest.approx(
        scores, abs=1e-9
    )


def test_type_inference_meets_accuracy_threshold(spark, extract):
    [(expected_count,)] = query_reference_rows(
        "SELECT count(*) FROM int_transactions "
        f"WHERE transaction_type IS NULL OR transaction_date >= '{CUTOFF}'",
        extract,
    )
    predictions = queries.transaction_type_inference(spark, extract).collect()
    assert len(predictions) == expected_count and all(
        pred.predicted_type for pred in predictions
    )
    is_correct = [
        pred.known_type == pred.predicted_type
        for pred in predictions
        if pred.known_type is not None
    ]
    assert np.mean(is_correct) >= 0.85


def test_type_inference_requires_at_least_one_labeled_example(bank):
    unlabeled = row("T2", transaction_type=None, description=None, amount=None)
    with_labels = infer_types(bank.cleansed_transactions(row("T1"), unlabeled), CUTOFF)
    assert collect_multiset(with_labels) == expected_multiset(("T2", None, "purchase"))
    without_labels = infer_types(bank.cleansed_transactions(unlabeled), CUTOFF)
    assert collect_multiset(without_labels) == expected_multiset(("T2", None, None))


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, extract):
    feature_rows = query_reference_rows(
        "SELECT customer_id, count(*) AS transactions, sum(greatest(amount, 0)) AS money_in, "
        "-sum(least(amount, 0)) AS money_out, "
        "(SELECT sum(abs(balance)) FROM int_accounts a WHERE a.customer_id = t.customer_id) "
        "FROM joined_transactions t WHERE dim_customer_id IS NOT NULL GROUP BY customer_id",
        extract,
    )
    points = np.log1p(np.array([values for _, *values in feature_rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        assignments = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            assignments = squared_distances(assignments).argmin(axis=1)
        return squared_distances(assignments).min(axis=1).sum()

    segment_by_customer = dict(queries.customer_segments(spark, extract).collect())
    segments = np.array(
        [segment_by_customer.pop(customer_id) for customer_id, *_ in feature_rows]
    )
    assert not segment_by_customer and set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    cost = squared_distances(segments)[np.arange(len(points)), segments].sum()
    assert cost <= 1.25 * min(map(compute_kmeans_cost, range(50)))


def test_forecast_outperforms_mean_baseline(spark, extract):
    means = query_reference_rows(
        "SELECT transaction_type, count(*) / 335 AS mean FROM int_transactions WHERE "
        "transaction_type NOTNULL AND transaction_date BETWEEN '2024-10-01' AND '2025-08-31' "
        "GROUP BY ALL",
        extract,
    )
    forecasts = queries.daily_volume_forecast(spark, extract).collect()
    assert len(forecasts) == 28 * len(means)
    error = sum(abs(day.forecast - day.actual) for day in forecasts)
    assert error <= 0.8 * sum(
        abs(dict(means)[day.transaction_type] - day.actual) for day in forecasts
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(bank):
    monday = date(2025, 3, 3)
    days = [monday + timedelta(weeks=week) for week in range(4)] * 2 + [
        date(2025, 4, 1)
    ] * 9
    rows = (row(f"T{i}", transaction_date=str(day)) for i, day in enumerate(days))
    forecast = forecast_volumes(
        bank.cleansed_transactions(*rows), monday, date(2025, 3, 30), 2
    )
    volumes = [
        (day.actual, day.forecast)
        for day in forecast.orderBy("forecast_date").collect()
    ]
    assert volumes == [(0, pytest.approx(2)), (9, 0)]


def test_recommends_product_that_similar_customers_opened_next(bank, key):
    product_sequences = [("savings", "investment"), ("checking", "loan")]
    accounts = []
    for customer_id in range(120):
        for step, account_type in enumerate(product_sequences[customer_id % 2]):
            # The last 20 customers open their second account after the recommendation date.
            year = 2030 if step and customer_id >= 100 else 2020 + step
            fields = {"account_type": account_type, "opening_date": f"{year}-01-01"}
            accounts.append(
                row(f"{customer_id}-{step}", customer_id=str(customer_id), **fields)
            )
    customers = bank.customers(*(row(str(customer_id)) for customer_id in range(121)))
    star = StarSchema.derive(
        cleanse.cleanse_customers(customers, NOW, key),
        cleanse.cleanse_accounts(bank.accounts(*accounts), NOW),
        bank.cleansed_transactions(),
        NOW,
    )
    recommendations = collect_multiset(
        recommend_products(star, TODAY), "customer_id", "account_type", "already_held"
    )
    assert recommendations.total() == 121
    assert recommendations > expected_multiset(
        *((str(n), product_sequences[n % 2][1], False) for n in range(100, 120))
    )


def test_recommends_one_allowed_account_type_per_customer(spark, extract):
    recommendations = queries.next_product_scores(spark, extract).collect()
    customers = query_reference_rows("SELECT customer_id FROM int_customers", extract)
    assert sorted((rec.customer_id,) for rec in recommendations) == sorted(customers)
    assert {rec.account_type for rec in recommendations} <= set(
        cleanse.ALLOWED_ACCOUNT_TYPES
    )
    assert all(
        1 / len(cleanse.ALLOWED_ACCOUNT_TYPES) < rec.score <= 1
        for rec in recommendations
    )


def test_recommendations_outperform_majority_baseline_on_holdout_advised_openings(
    spark, extract
):
    tables = Extract(spark, extract)
    advised = tables.table("account_openings")
    holdout_df = advised.filter(F.col("opened_on") >= CUTOFF).select(
        "customer_id", F.lower("account_type").alias("opened")
    )
    recommendations = recommend_products(tables.star, CUTOFF, advised=advised).join(
        holdout_df, "customer_id"
    )
    hits = recommendations.filter("opened = account_type").count()
    assert hits > 1.5 * max(collect_multiset(recommendations, "opened").values())
