"""Car model affinity and transitions between models in users' orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import ratio
from ordermart.models.car_models import car_names, car_orders, build_name_sets
from ordermart.operators.bitsets import count_cooccurrences
from ordermart.operators.markov import compute_stationary_distribution
from ordermart.operators.sequence import with_window_metrics, lag
from ordermart.operators.skew import skew_join
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables


def car_model_affinity(
    spark: SparkSession, source: Source, min_shared_users: int = 5
) -> DataFrame:
    """Find pairs of model names ordered by the same users, for cross-selling.

    A ``lift`` above 1 means that more users order both models than expected by chance.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    user_model_sets, model_catalog, catalog_size = build_name_sets(
        car_orders(orders), cars, models
    )
    cooccurrences = checkpoint(
        count_cooccurrences(user_model_sets, "items", catalog_size)
    ).withColumnRenamed("sets", "shared_users")

    total_users = (
        cooccurrences.filter(F.isnull("item_a")).select("shared_users").scalar()
    )
    diagonal = cooccurrences.filter(F.col("item_a") == F.col("item_b")).drop("item_b")
    users_per_model = diagonal.toDF("item", "users").join(model_catalog, "item")
    pairs = cooccurrences.filter(
        (F.col("item_a") < F.col("item_b"))
        & (F.col("shared_users") >= min_shared_users)
    )
    lift = ratio("shared_users", "users_a") * ratio(total_users, "users_b")
    return (
        pairs.join(users_per_model.toDF("item_a", "users_a", "name_a"), "item_a")
        .join(users_per_model.toDF("item_b", "users_b", "name_b"), "item_b")
        .select(
            "name_a", "name_b", "shared_users", "users_a", "users_b", lift.alias("lift")
        )
    )


def car_model_switching(spark: SparkSession, source: Source) -> DataFrame:
    """Count model transitions between each user's consecutive orders, including self-transitions."""
    transition_counts = (
        _model_transitions(spark, source)
        .filter(F.isnotnull("from_name"))
        .groupBy("from_name", "to_name")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return _with_transition_probability(transition_counts)


def car_model_long_run_share(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Estimate each model's long-run order share as the stationary distribution of a Markov chain.

    A user follows the observed transitions with probability ``damping`` and otherwise picks a random model.
    """
    transitions = _model_transitions(spark, source)
    transition_counts = checkpoint(
        transitions.groupBy("from_name", "to_name").agg(
            F.count("*").alias("move_count")
        )
    )
    probabilities = _with_transition_probability(
        transition_counts.filter(F.isnotnull("from_name"))
    ).drop("move_count")
    total_orders = transition_counts.select(F.sum("move_count")).scalar()
    states = transition_counts.groupBy(F.col("to_name").alias("state")).agg(
        F.sum("move_count").alias("orders")
    )
    shares = compute_stationary_distribution(
        states, probabilities.toDF("origin", "state", "probability"), damping
    )
    return states.join(shares, "state").select(
        F.col("state").alias("name_en"),
        ratio("orders", total_orders).alias("current_share"),
        F.col("share").alias("long_run_share"),
    )


def _model_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each distinct order's model name with that of the user's previous order, if any.

    A car that maps to several names uses the smallest. Duplicate orders are adjacent in the window ordering,
    so they can be removed without an extra shuffle.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    model_names = (
        car_names(cars, models).groupBy("car_id").agg(F.min("name_en").alias("name_en"))
    )
    order_by = ["created_at", "order_id", "car_id"]
    dated_orders = (
        car_orders(orders)
        .filter(F.isnotnull("created_at"))
        .select("user_id", *order_by)
    )
    lag_metrics = {
        f"previous_{column}": lag(column) for column in (*order_by, "name_en")
    }
    sequenced_orders = with_window_metrics(
        skew_join(dated_orders, model_names, "car_id"),
        ["user_id"],
        order_by,
        lag_metrics,
        probe=dated_orders,
    )
    is_duplicate = F.struct(*order_by) == F.struct(
        *(F.col(f"previous_{column}").alias(column) for column in order_by)
    )
    return sequenced_orders.filter(~is_duplicate).select(
        "user_id",
        F.col("previous_name_en").alias("from_name"),
        F.col("name_en").alias("to_name"),
    )


def _with_transition_probability(transition_counts: DataFrame) -> DataFrame:
    """Add the transition probability as ``move_share``. Each window partition has at most one row per model name."""
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_name"))
    return transition_counts.withColumn(
        "move_share", ratio("move_count", outgoing_total)
    )
