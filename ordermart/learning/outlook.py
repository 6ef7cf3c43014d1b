"""Per-user churn and spend predictions for the period after a cutoff.

To avoid data leakage, training labels must not come from after the cutoff. User features are therefore computed
at two snapshots: one period before the cutoff, where the outcome is already known, and at the cutoff itself.
The models train on the first snapshot and score the second.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of, money_sum
from ordermart.models.lifetime_value import valid_user_orders
from ordermart.session import checkpoint
from ordermart.sources import Source, read_table

DEFAULT_CUTOFF = date(2024, 10, 1)
DEFAULT_HORIZON_DAYS = 92

# The pace columns are exponentially decayed counts of a user's active days (days with orders). Activity rates
# are smoothed by adding a month to the observation period, which damps them for new users.
_SHORT_HALF_LIFE, _HALF_LIFE = 30, 90
_NEW_USER_DAYS = 30

_RISK_BANDS = 20
# Users expected to order on at least this fraction of days are assigned to a separate band.
_REGULAR_SHARE = 0.5
# Weight, in active days, of the global prior when smoothing a user's daily spend.
_PRIOR_DAYS = 0.5


def churn_scores(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Predict the probability that each user places no order in the ``horizon_days`` starting at ``cutoff``."""
    users = _with_churn_probability(
        _user_snapshots(spark, source, cutoff, horizon_days)
    )
    return users.filter(~F.col("for_training")).select(
        "user_id", "history_rows", "recency_days", "churned", "churn_probability"
    )


def future_value_prediction(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Predict each user's spend in the ``horizon_days`` starting at ``cutoff``.

    A user's run rate is their expected active days times their typical spend per active day. It is scaled by a
    factor fitted per churn risk band. The prediction is a median: it minimises absolute error and is robust to
    mistyped amounts and bursts of duplicate orders, but its sum underestimates the expected revenue.
    """
    users = _with_churn_probability(
        _user_snapshots(spark, source, cutoff, horizon_days)
    )
    exposure_days = (
        _HALF_LIFE / math.log(2) * (1 - _decay(F.col("tenure_days"), _HALF_LIFE))
        + _NEW_USER_DAYS
    )
    activity_rate = F.col("pace") / exposure_days
    prior_mean = users.select(
        F.coalesce(F.try_divide(F.sum("log_spend"), F.sum("paid_pace")), F.lit(0.0))
    ).scalar()
    daily_spend = F.exp(
        (F.col("log_spend") + _PRIOR_DAYS * prior_mean)
        / (F.col("paid_pace") + _PRIOR_DAYS)
    )
    band = F.when(activity_rate >= _REGULAR_SHARE, -1).otherwise(
        F.floor(F.col("churn_probability") * _RISK_BANDS)
    )
    users = users.withColumns(
        {"run_rate": activity_rate * horizon_days * daily_spend, "band": band}
    )

    band_shares = _fit_run_rate_shares(users.filter("for_training"))
    predicted = F.col("run_rate") * F.coalesce("share", 1 - F.col("churn_probability"))
    return (
        users.filter(~F.col("for_training"))
        .join(F.broadcast(band_shares), "band", "left")
        .select(
            "user_id",
            "life_time_value",
            "recent_value",
            "actual_value",
            predicted.alias("predicted_value"),
        )
    )


def _fit_run_rate_shares(training: DataFrame) -> DataFrame:
    """Return one row per band with the ``share`` of the run rate that minimises absolute error.

    This is the median ratio of actual spend to run rate, weighted by run rate. Ratios are bucketed on an unbounded
    log scale, which limits the window input to about 230 rows per band for each order of magnitude.
    """
    ratio = F.try_divide(F.col("actual_value").cast("double"), "run_rate")
    share = F.expm1(F.round(F.log1p(F.greatest(ratio, F.lit(0.0))), 2))
    bins = training.groupBy("band", share.alias("share")).agg(
        F.sum("run_rate").alias("weight")
    )
    band_window = Window.partitionBy("band")
    past_half = 2 * F.sum("weight").over(band_window.orderBy("share")) >= F.sum(
        "weight"
    ).over(band_window)
    return (
        bins.withColumn("past_half", past_half)
        .filter("past_half")
        .groupBy("band")
        .agg(F.min("share").alias("share"))
    )


def _with_churn_probability(users: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training rows and score all rows with a native column expression."""
    active_days = F.col("active_days")
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    recency_ratio = recency * active_days / (tenure - recency + _NEW_USER_DAYS)
    features = [
        F.log1p(feature)
        for feature in (
            active_days,
            recency,
            tenure,
            "short_pace",
            "pace",
            recency_ratio,
        )
    ]

    training = users.filter("for_training")
    num_users, num_churned = training.agg(F.count("*"), F.count_if("churned")).first()
    if num_churned in (0, num_users):
        return users.withColumn(
            "churn_probability", F.lit((num_churned + 1) / (num_users + 2))
        )

    feature_columns = {
        f"signal_{index}": feature for index, feature in enumerate(features)
    }
    labelled = training.withColumns(
        {**feature_columns, "label": F.col("churned").cast("double")}
    )
    assembled = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(labelled)
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2)
    model = regression.fit(assembled.select("features", "label"))
    log_odds = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return users.withColumn("churn_probability", 1 / (1 + F.exp(-log_odds)))


def _user_snapshots(
    spark: SparkSession, source: Source, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build training and scoring snapshots per user in one pass, dropping snapshots with no prior orders."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    daily = orders.groupBy("user_id", day_of("created_at").alias("day")).agg(
        F.count("*").alias("rows"), F.sum("grand_total").alias("spend")
    )
    train_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = F.array(
        _snapshot_aggregates(train_cutoff, horizon_days, True),
        _snapshot_aggregates(cutoff, horizon_days, False),
    )
    users = (
        daily.groupBy("user_id")
        .agg(snapshots.alias("snapshots"))
        .select("user_id", F.inline("snapshots"))
    )
    return checkpoint(users.filter(F.col("history_rows") > 0))


def _snapshot_aggregates(
    snapshot_date: date, horizon_days: int, for_training: bool
) -> Column:
    """Return a struct of aggregates: features from before ``snapshot_date`` and labels from the horizon it starts."""
    age = F.datediff(F.lit(snapshot_date), "day")
    amount = F.col("spend")
    past_age = F.when(age > 0, age)
    past_amount = F.when(age > 0, amount)
    weight = _decay(past_age, _HALF_LIFE)
    in_horizon = age.between(1 - horizon_days, 0)
    return F.struct(
        F.lit(for_training).alias("for_training"),
        F.sum(F.when(age > 0, F.col("rows"))).alias("history_rows"),
        F.count(past_age).alias("active_days"),
        F.min(past_age).alias("recency_days"),
        F.max(past_age).alias("tenure_days"),
        F.sum(_decay(past_age, _SHORT_HALF_LIFE)).alias("short_pace"),
        F.sum(weight).alias("pace"),
        F.sum(F.when(past_amount > 0, weight).otherwise(0.0)).alias("paid_pace"),
        F.sum(F.when(past_amount > 0, weight * F.log(amount)).otherwise(0.0)).alias(
            "log_spend"
        ),
        money_sum(past_amount).alias("life_time_value"),
        money_sum(F.when(age.between(1, horizon_days), amount)).alias("recent_value"),
        (F.count_if(in_horizon) == 0).alias("churned"),
        money_sum(F.when(in_horizon, amount)).alias("actual_value"),
    )


def _decay(days: Column, half_life: int) -> Column:
    return F.exp(days * (-math.log(2) / half_life))
