"""Tests that ML models outperform simple baselines on held-out data without data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.learning.anomalies import payment_anomaly_scores
from ordermart.learning.clusters import user_behavior_clusters
from ordermart.learning.demand import car_model_demand_forecast
from ordermart.learning.outlook import churn_scores, future_value_prediction
from ordermart.learning.recommendations import car_model_recommendations
from ordermart.plain_sql import load_reference_sql
from ordermart.reports.vehicle.value import rfm_scores
from ordermart.sources import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    parse_time,
    query_duckdb,
    sorted_rows,
    write_tables,
)

USER_FEATURES_SQL = """
    SELECT user_id,
           count(*) FILTER (past) AS history_rows,
           DATE '2024-10-01' - max(created_at::DATE) FILTER (past) AS recency_days,
           NOT bool_or(ahead) AS churned,
           ifnull(sum(grand_total) FILTER (past), 0) AS life_time_value,
           ifnull(sum(grand_total) FILTER (past AND created_at >= '2024-07-01'), 0) AS recent_value,
           ifnull(sum(grand_total) FILTER (ahead), 0) AS actual_value
    FROM (SELECT *, created_at < '2024-10-01' AS past, NOT past AND created_at < '2025-01-01' AS ahead
          FROM vehicle_orders)
    WHERE user_id NOTNULL GROUP BY user_id HAVING history_rows > 0"""
NAMED_ORDERS_SQL = """
    SELECT user_id, name_en, created_at
    FROM vehicle_orders o JOIN cars c ON c.id = car_id JOIN car_models m ON m.id = model_id
    WHERE o.id NOTNULL AND user_id NOTNULL AND created_at NOTNULL AND name_en NOTNULL"""


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("job", "limit"), [(churn_scores, 1), (future_value_prediction, 1e18)]
)
def test_users_with_history_have_exact_metrics_and_scores_in_range(
    spread, messy, job, limit
):
    result = job(spread, messy).toArrow()
    *exact_columns, score_column = result.column_names
    assert_same_rows(
        result.select(exact_columns),
        query_duckdb(messy, USER_FEATURES_SQL).select(exact_columns),
    )
    assert result[score_column].to_pandas().between(0, limit).all()


@pytest.mark.parametrize(
    "job", [churn_scores, future_value_prediction, user_behavior_clusters]
)
@pytest.mark.parametrize(
    "days",
    [["09-01"], ["01-01", "01-01", "08-01"]],
    ids=["nothing to learn from", "equal users"],
)
def test_scores_users_with_minimal_training_data(spark, tmp_path, job, days):
    orders = [
        (order_id, order_id % 2, 1, None, parse_time(day))
        for order_id, day in enumerate(days)
    ]
    scores = [
        row[-1]
        for row in sorted_rows(
            job(spark, write_tables(tmp_path, vehicle_orders=orders))
        )
    ]
    assert len(scores) == min(2, len(days)) and all(0 <= score < 10 for score in scores)


def test_churn_model_beats_recency_and_constant_baselines(spark, medium):
    users = churn_scores(spark, medium).toArrow().to_pandas()
    model_auc, baseline_auc = (
        area_under_curve(users[column], users.churned)
        for column in ("churn_probability", "recency_days")
    )
    assert model_auc >= baseline_auc
    assert (
        (users.churn_probability - users.churned) ** 2
    ).mean() < 0.7 * users.churned.var(ddof=0)


def sources_with_duplicate_order(spark, folder: str, copies: int) -> dict:
    """Return the source DataFrames with ``copies`` duplicates of one mid-August order appended."""
    source = {name: read_table(spark, folder, name) for name in SCHEMAS}
    orders_df = source["vehicle_orders"]
    single_order_df = (
        orders_df.dropna()
        .where(F.col("created_at") >= "2024-08-15")
        .where("user_id > 1e9")
        .orderBy("id")
        .limit(1)
    )
    duplicates_df = single_order_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), copies))
    ).drop("copy")
    return source | {"vehicle_orders": orders_df.union(duplicates_df)}


@pytest.mark.parametrize("copies", [0, 12_000])
def test_value_prediction_beats_last_quarter_and_zero_baselines(spark, medium, copies):
    users = (
        future_value_prediction(
            spark, sources_with_duplicate_order(spark, medium, copies)
        )
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    predictions = (users.predicted_value, users.recent_value, 0)
    model_mae, *baseline_maes = (
        (users.actual_value - prediction).abs().mean() for prediction in predictions
    )
    assert model_mae < 0.9 * min(baseline_maes)


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (churn_scores, "2024-10-01", ["user_id", "churn_probability"]),
        (future_value_prediction, "2024-10-01", ["user_id", "predicted_value"]),
        (car_model_recommendations, "2024-10-01", ["user_id", "offer_rank", "name_en"]),
        (
            car_model_demand_forecast,
            "2024-12-01",
            ["name_en", "forecast_date", "forecast_orders"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_no_data_leakage_from_orders_after_cutoff(spark, small, job, cutoff, columns):
    history = {name: read_table(spark, small, name) for name in SCHEMAS}
    history["vehicle_orders"] = history["vehicle_orders"].where(
        F.col("created_at") < cutoff
    )
    assert_same_rows(
        job(spark, history).select(columns), job(spark, small).select(columns)
    )


def test_clusters_are_converged_ordered_and_tighter_than_value_quartiles(spark, medium):
    result = user_behavior_clusters(spark, medium).toArrow()
    rfm_columns = result.column_names[:-1]
    assert_same_rows(
        result.select(rfm_columns),
        query_duckdb(medium, load_reference_sql(rfm_scores)).select(rfm_columns),
    )

    users = (
        result.to_pandas()
        .astype({"life_time_value": float})
        .sort_values(["life_time_value", "user_id"])
    )
    features = np.log1p(users[rfm_columns[1:]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    mean_values = users.groupby("cluster_id").life_time_value.mean()
    assert (
        list(mean_values.index) == [1, 2, 3, 4] and mean_values.is_monotonic_increasing
    )

    centroids = features.groupby(users.cluster_id).mean().to_numpy()
    nearest_cluster_ids = (
        np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        + 1
    )
    assert (nearest_cluster_ids == users.cluster_id).mean() >= 0.99

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(users.cluster_id) <= 0.8 * compute_inertia(
        np.arange(len(users)) * 4 // len(users)
    )


def model_names_by_user(source: str, condition: str) -> dict[int, set[str]]:
    rows = query_duckdb(
        source,
        f"SELECT user_id, list(name_en) FROM ({NAMED_ORDERS_SQL}) WHERE {condition} GROUP BY ALL",
    )
    return {user_id: set(names) for user_id, names in sorted_rows(rows)}


def validate_recommendations(
    result, past_purchases: dict[int, set[str]]
) -> dict[int, set[str]]:
    catalog = set().union(*past_purchases.values())
    recommendations = {user_id: set() for user_id in past_purchases}
    for user_id, rank, name in sorted_rows(result):
        recommendations[user_id].add(name)
        assert rank == len(recommendations[user_id])
    for user_id, names in recommendations.items():
        assert names <= catalog - past_purchases[user_id] and len(names) == min(
            5, len(catalog - past_purchases[user_id])
        )
    return recommendations


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium):
    past_purchases, future_purchases = (
        model_names_by_user(medium, f"created_at {op} '2024-10-01'")
        for op in ("<", ">=")
    )
    recommendations = validate_recommendations(
        car_model_recommendations(spark, medium), past_purchases
    )
    popular_models = [
        name
        for name, _ in Counter(
            sorted(name for names in past_purchases.values() for name in names)
        ).most_common()
    ]
    baseline = {
        user_id: set(
            [name for name in popular_models if name not in past_purchases[user_id]][:5]
        )
        for user_id in past_purchases
    }
    hits = [
        sum(
            bool(top_k[user_id] & future_purchases.get(user_id, set()))
            for user_id in past_purchases
        )
        for top_k in (recommendations, baseline)
    ]
    assert hits[0] > 1.2 * hits[1]


def test_recommendations_exclude_purchased_models_and_match_across_query_plans(
    spark, spread, messy
):
    default_result, spread_result = (
        car_model_recommendations(session, messy).toArrow()
        for session in (spark, spread)
    )
    validate_recommendations(
        default_result, model_names_by_user(messy, "created_at < '2024-10-01'")
    )
    assert_same_rows(spread_result, default_result)


def test_forecast_uses_orders_older_than_one_year(spark, small):
    recent_history = {name: read_table(spark, small, name) for name in SCHEMAS}
    recent_history["vehicle_orders"] = recent_history["vehicle_orders"].where(
        F.col("created_at") >= "2023-11-01"
    )
    forecasts = (
        car_model_demand_forecast(spark, source) for source in (small, recent_history)
    )
    full_history_total, recent_history_total = (
        forecast_df.agg(F.sum("forecast_orders")).first()[0]
        for forecast_df in forecasts
    )
    assert abs(full_history_total - recent_history_total) > 0.001 * full_history_total


def test_forecast_covers_every_model_name_and_date(spread, messy):
    result = car_model_demand_forecast(spread, messy).toArrow()
    expected_sql = f"""
        SELECT name_en, day, count(*) FILTER (created_at::DATE = day),
               count(*) FILTER (created_at::DATE BETWEEN '2024-11-03' AND '2024-11-30') / 28
        FROM (SELECT *, DATE '2024-12-01' + unnest(range(31))::INTEGER AS day FROM ({NAMED_ORDERS_SQL}))
        GROUP BY name_en, day HAVING min(created_at) < '2024-12-01'"""
    assert_same_rows(
        result.drop_columns("forecast_orders"), query_duckdb(messy, expected_sql)
    )
    assert result["forecast_orders"].to_pandas().between(0, 1e6).all()


@pytest.mark.parametrize(("month", "copies"), [(12, 0), (9, 0), (12, 120_000)])
def test_forecast_beats_trailing_mean_baseline(spark, data_dir, month, copies):
    source = sources_with_duplicate_order(spark, str(data_dir / "sf0.1"), copies)
    forecast = (
        car_model_demand_forecast(spark, source, date(2024, month, 1))
        .toArrow()
        .to_pandas()
    )
    predictions = (forecast.forecast_orders, forecast.baseline_orders)
    model_sse, baseline_sse = (
        ((forecast.actual_orders - prediction) ** 2).sum() for prediction in predictions
    )
    assert model_sse < baseline_sse


def test_anomaly_scores_use_per_customer_baselines(spark, tmp_path):
    """Each injected anomaly would be a normal order for the other half of the customers."""
    rng = random.Random(4)
    payment_profiles = [("store credit", 1, 20), ("invoice", 10, 2000)]
    payments = {
        (f"c{customer_index}", f"o{customer_index}-{order_index}"): (
            payment_type,
            installments,
            price * rng.randint(8, 12),
        )
        for customer_index, (payment_type, installments, price) in enumerate(
            payment_profiles * 10
        )
        for order_index in range(30)
    }
    payments["c0", "amount"] = ("store credit", 1, 20_000)
    payments["c2", "type"] = ("invoice", 1, 200)
    payments["c4", "installment"] = ("store credit", 10, 200)
    source = write_tables(
        tmp_path,
        customers=[(customer_id,) for customer_id, _ in payments],
        retail_orders=[(order_id, customer_id) for customer_id, order_id in payments],
        order_payments=[
            (order_id, 1, *payment) for (_, order_id), payment in payments.items()
        ],
    )
    top_anomalies = (
        payment_anomaly_scores(spark, source).where("review_rank <= 3").collect()
    )
    assert {row.order_id for row in top_anomalies} == {"amount", "type", "installment"}
    assert all(
        row[f"{row.order_id}_score"] > row.anomaly_score / 2 for row in top_anomalies
    )


def test_paid_orders_have_finite_scores_and_consistent_ranks_across_query_plans(
    spark, spread, messy
):
    result = payment_anomaly_scores(spread, messy).toArrow()
    expected_sql = """SELECT DISTINCT order_id, customer_id, paid FROM retail_orders SEMI JOIN customers USING (customer_id)
                  JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL) USING (order_id)
                  WHERE paid NOTNULL"""
    assert_same_rows(
        result.select(["order_id", "customer_id", "order_value"]),
        query_duckdb(messy, expected_sql),
    )
    orders = result.to_pandas().sort_values("review_rank")
    assert list(orders.review_rank) == list(range(1, len(orders) + 1))
    assert (
        np.isfinite(orders.anomaly_score).all()
        and orders.anomaly_score.is_monotonic_decreasing
    )
    assert_same_rows(payment_anomaly_scores(spark, messy), result)
