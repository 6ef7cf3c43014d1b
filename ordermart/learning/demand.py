"""Daily demand forecast per car model."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, day_of
from ordermart.models.car_models import car_names, car_orders, totals_by_name
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables

_BASELINE_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 60
_FIT_HALF_LIFE_DAYS = 365
_YEAR_DAYS = 365.25
_FOURIER_ORDER = 2
# Strength of the L2 prior, in days, that shrinks the trend, weekday and seasonal coefficients towards zero.
_PRIOR_DAYS = 2.0
# A day with this multiple of the median residual gets half weight. Extreme outliers get almost none.
_OUTLIER_THRESHOLD = 3.5


def car_model_demand_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 12, 1),
    horizon_days: int = 31,
) -> DataFrame:
    """Forecast daily orders per model name from ``cutoff`` on, alongside actuals and a 28-day mean baseline.

    Most names have too few orders to fit individually, so the forecast is top-down: total orders are predicted
    from trend, weekday and seasonality, then allocated by each name's share. Both steps use the full history
    with exponentially decaying weights.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    age = F.col("age")
    order_count = F.col("count_of_orders")
    orders_with_age = car_orders(orders).withColumn(
        "age", F.datediff(F.lit(cutoff), day_of("created_at"))
    )
    by_name = totals_by_name(
        orders_with_age.filter(age > -horizon_days), car_names(cars, models), "age"
    )
    daily = checkpoint(by_name.select("name_en", age, order_count))
    history = daily.filter(age > 0)

    daily_totals = history.groupBy("age").agg(F.sum(order_count).alias("all_names"))
    totals = dict(daily_totals.collect())
    # Normalise by the daily total so that a spike in orders does not give a day extra weight.
    min_age = min(totals, default=1)
    weight = F.pow(0.5, (age - min_age) / _SHARE_HALF_LIFE_DAYS) / F.col("all_names")
    total_weight = (
        sum(
            0.5 ** ((age_days - min_age) / _SHARE_HALF_LIFE_DAYS)
            for age_days in sorted(totals)
        )
        or 1
    )
    name_stats = (
        history.join(F.broadcast(daily_totals), "age")
        .groupBy("name_en")
        .agg(
            (F.sum(order_count * weight) / total_weight).alias("share"),
            count_or_zero(F.sum(F.when(age <= _BASELINE_DAYS, order_count))).alias(
                "recent"
            ),
        )
    )
    return (
        name_stats.withColumn(
            "age", F.explode(F.sequence(F.lit(1 - horizon_days), F.lit(0)))
        )
        .join(daily.filter(age <= 0), ["name_en", "age"], "left")
        .select(
            "name_en",
            F.date_sub(F.lit(cutoff), age).alias("forecast_date"),
            count_or_zero(order_count).alias("actual_orders"),
            (F.col("recent") / _BASELINE_DAYS).alias("baseline_orders"),
            (
                F.col("share")
                * F.lit(_forecast_daily_orders(totals, horizon_days))[-age]
            ).alias("forecast_orders"),
        )
    )


def _forecast_daily_orders(totals: Mapping[int, int], horizon_days: int) -> list[float]:
    """Forecast total orders for each day of the horizon from ``totals``, keyed by days before the cutoff.

    Fits a Poisson regression by iteratively reweighted least squares (IRLS). Cauchy weights keep sales spikes and
    bursts of duplicate orders from skewing the forecast.
    """
    if not totals:
        return [0.0] * horizon_days
    ages = np.arange(1, max(totals) + 1)
    counts = np.bincount(list(totals), list(totals.values()))[1:]
    features = _calendar_features(-ages)
    decay = 0.5 ** (ages / _FIT_HALF_LIFE_DAYS)
    base_rate = max(np.median(counts), np.mean(counts > 0))
    penalty = np.diag(
        [1e-6] + [_PRIOR_DAYS * max(base_rate, 1)] * (features.shape[1] - 1)
    )
    coefficients = np.log(base_rate) * np.eye(features.shape[1])[0]
    for _ in range(50):
        expected = np.exp(features @ coefficients)
        residuals = np.abs(np.sqrt(counts) - np.sqrt(expected))
        weights = decay / (
            1
            + (residuals / (_OUTLIER_THRESHOLD * max(np.median(residuals), 1 / 3))) ** 2
        )
        gradient = features.T @ (weights * (counts - expected)) - penalty @ coefficients
        step = np.linalg.solve(
            (features.T * (weights * expected)) @ features + penalty, gradient
        )
        coefficients += step / max(1, np.abs(step).max())
    return np.exp(_calendar_features(np.arange(horizon_days)) @ coefficients).tolist()


def _calendar_features(days: np.ndarray) -> np.ndarray:
    """Build intercept, trend, weekday and Fourier features for day offsets from the cutoff.

    The trend is nonlinear up to the cutoff and constant after it.
    """
    past_years = np.minimum(days, 0) / _YEAR_DAYS
    trend = (
        np.arcsinh(past_years),
        np.arcsinh(past_years) ** 2,
        np.expm1(4 * past_years),
    )
    angles = 2 * np.pi * np.outer(days / _YEAR_DAYS, np.arange(1, _FOURIER_ORDER + 1))
    return np.column_stack(
        [
            np.ones(len(days)),
            *trend,
            np.eye(7)[days % 7],
            np.sin(angles),
            np.cos(angles),
        ]
    )
