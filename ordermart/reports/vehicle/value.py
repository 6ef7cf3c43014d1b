"""Lifetime value history and distribution across users."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import MONEY, money_or_zero, money_sum, month_of, ratio
from ordermart.models.lifetime_value import (
    recency_frequency_monetary,
    valid_user_orders,
    user_totals,
)
from ordermart.operators.quantiles import exact_quantiles, value_counts
from ordermart.operators.ranking import with_percent_rank, with_row_number
from ordermart.session import checkpoint
from ordermart.sources import Source, read_table


def lifetime_value_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's lifetime metrics at the end of every month in which they ordered.

    Lag columns refer to the user's previous active month. The percent rank is among each month's active users.
    """
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    monthly_totals = orders.groupBy(
        "user_id", month_of("created_at").alias("order_month")
    ).agg(F.sum("grand_total").alias("value"), F.count("order_id").alias("orders"))
    # Each window partition has one row per month, regardless of the user's order count.
    user_window = Window.partitionBy("user_id").orderBy("order_month")
    running_totals = monthly_totals.select(
        "user_id",
        "order_month",
        money_or_zero(F.sum("value").over(user_window)).alias("life_time_value"),
        F.sum("orders").over(user_window).alias("count_of_orders"),
    )
    lag_cols = {
        f"{column}_lag_1": F.lag(column).over(user_window)
        for column in ("life_time_value", "count_of_orders")
    }
    history = checkpoint(running_totals.withColumns(lag_cols))
    return with_percent_rank(
        history,
        "life_time_value",
        "life_time_value_percent_rank",
        "user_id",
        ["order_month"],
    )


def rfm_scores(spark: SparkSession, source: Source, levels: int = 5) -> DataFrame:
    """Score every user from 1 to ``levels`` on recency, frequency and monetary value, for campaign targeting.

    A score is 1 plus the number of exact quantiles (quintiles by default) strictly below the user's metric, with
    recency negated so that higher is better. Equal values get equal scores, and the users need not be sorted.
    """
    users = recency_frequency_monetary(_user_totals(spark, source))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("count_of_orders"),
        "money_score": F.col("life_time_value"),
    }
    unpivoted = users.unpivot(
        [],
        [metric.cast(MONEY).alias(name) for name, metric in metrics.items()],
        "score",
        "merit",
    )
    probabilities = {
        f"bar_{level}": Fraction(level, levels) for level in range(1, levels)
    }
    quantiles = exact_quantiles(
        value_counts(unpivoted, ["score"], "merit"), ["score"], "merit", probabilities
    )
    thresholds = defaultdict(
        list, {name: values for name, *values in quantiles.collect()}
    )
    return users.withColumns(
        {
            name: F.lit(1)
            + sum((metric > threshold).cast("int") for threshold in thresholds[name])
            for name, metric in metrics.items()
        }
    )


def value_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative share of lifetime value contributed by the top 1, 2, ... 100 percent of users."""
    totals = _user_totals(spark, source)
    lifetime_value = F.col("life_time_value")
    users = totals.select(
        "user_id", lifetime_value, (-lifetime_value).alias("best_first")
    )
    ranked_users = with_row_number(users, ["best_first", "user_id"], "place")
    total_users = totals.select(F.count("*")).scalar()
    percentile = F.call_function("div", F.col("place") * 100 - 1, total_users) + 1
    buckets = (
        ranked_users.withColumn("top_percent", percentile.cast("int"))
        .groupBy("top_percent")
        .agg(
            F.count("*").alias("user_count"),
            F.min(lifetime_value).alias("min_value"),
            F.max(lifetime_value).alias("max_value"),
            money_sum(lifetime_value).alias("total_value"),
        )
    )
    value_sum = F.sum("total_value")
    cumulative_share = ratio(
        value_sum.over(Window.orderBy("top_percent")),
        value_sum.over(Window.partitionBy()),
    )
    return buckets.withColumn("cumulative_share", cumulative_share)


def _user_totals(spark: SparkSession, source: Source) -> DataFrame:
    return checkpoint(
        user_totals(valid_user_orders(read_table(spark, source, "vehicle_orders")))
    )
