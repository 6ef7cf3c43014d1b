"""Orders and revenue per car model name."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import all_present, money_sum
from ordermart.operators.audits import Audit, require_audits_passed
from ordermart.operators.bitsets import bitset_agg, bitset_union_agg
from ordermart.operators.skew import skew_join
from ordermart.session import checkpoint

CAR_ORDER_AUDIT = Audit.not_null("order_id", "user_id", "car_id")
NAME_AUDIT = Audit.not_null("name_en")


def car_orders(vehicle_orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null order id, user id and car id."""
    return vehicle_orders.withColumnRenamed("id", "order_id").filter(
        all_present("order_id", "user_id", "car_id")
    )


def valid_car_models(car_models: DataFrame) -> DataFrame:
    """Return the car models with a non-null id and name. An empty string is a valid name."""
    return car_models.withColumnRenamed("id", "model_id").filter(
        all_present("model_id", "name_en")
    )


def audited_model_totals(
    per_car: DataFrame, cars: DataFrame, car_models: DataFrame
) -> DataFrame:
    """Build totals per model name from ``car_totals`` output with audit counts. A car may have multiple rows.

    Raises ``AuditError`` if the cleaned orders or car models fail their not-null audits.
    """
    require_audits_passed(
        CAR_ORDER_AUDIT.check_tallies(per_car),
        NAME_AUDIT.check(valid_car_models(car_models)),
    )
    return with_sequential_id(_aggregate_by_name(per_car, car_names(cars, car_models)))


def car_names(cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """Map cars to model names, with one row per ``car_id`` and ``name_en``.

    Cars and models may have duplicate rows, and an order counts once per match. ``weight`` is the join fan-out
    from car to name, so callers can multiply metrics instead of duplicating rows.
    """
    names = valid_car_models(car_models).groupBy("model_id", "name_en").count()
    named_cars = skew_join(_valid_cars(cars), names, "model_id")
    return named_cars.groupBy("car_id", "name_en").agg(F.sum("count").alias("weight"))


def car_totals(
    orders: DataFrame, *extra_aggs: Column, periods: Sequence[str] = ()
) -> DataFrame:
    """Aggregate order count, value and ``extra_aggs`` by car and any ``periods`` columns."""
    metrics = F.count("*").alias("orders"), F.sum("grand_total").alias("value")
    return orders.groupBy("car_id", *periods).agg(*metrics, *extra_aggs)


def totals_by_name(orders: DataFrame, names: DataFrame, *periods: str) -> DataFrame:
    """Aggregate order count and value by model name and any ``periods`` columns.

    Orders are pre-aggregated by car to avoid skew from hot keys in the join to ``names``.
    """
    return _aggregate_by_name(car_totals(orders, periods=periods), names, *periods)


def _aggregate_by_name(
    per_car: DataFrame, names: DataFrame, *periods: str
) -> DataFrame:
    return (
        per_car.join(names, "car_id")
        .groupBy("name_en", *periods)
        .agg(
            F.sum(F.col("orders") * F.col("weight")).alias("count_of_orders"),
            money_sum(F.col("value") * F.col("weight")).alias("life_time_value"),
        )
    )


def with_sequential_id(totals: DataFrame) -> DataFrame:
    """Prepend a 1-based ``id`` ordered by name. The unpartitioned window is bounded by the model catalogue's size."""
    return totals.select(
        F.row_number().over(Window.orderBy("name_en")).cast("bigint").alias("id"), "*"
    )


class NameSets(NamedTuple):
    """The set of car model names each user has ordered."""

    users: DataFrame
    """One row per ``user_id``, with an ``items`` bitset."""
    catalogue: DataFrame
    """Lookup from ``item`` index to ``name_en``, numbered in name order."""
    size: int
    """The number of items."""


def build_name_sets(
    orders: DataFrame, cars: DataFrame, car_models: DataFrame
) -> NameSets:
    """Aggregate name bitsets by model, then car, then user, to avoid join fan-out."""
    models = valid_car_models(car_models)
    indexed_names = with_sequential_id(models.select("name_en").distinct())
    catalogue = checkpoint(
        indexed_names.select((F.col("id") - 1).alias("item"), "name_en")
    )
    size = catalogue.count()
    union_agg = bitset_union_agg("items", size).alias("items")
    per_model = (
        models.join(catalogue, "name_en")
        .groupBy("model_id")
        .agg(bitset_agg("item", size).alias("items"))
    )
    per_car = (
        skew_join(_valid_cars(cars), per_model, "model_id")
        .groupBy("car_id")
        .agg(union_agg)
    )
    return NameSets(
        skew_join(orders, per_car, "car_id").groupBy("user_id").agg(union_agg),
        catalogue,
        size,
    )


def _valid_cars(cars: DataFrame) -> DataFrame:
    return cars.withColumnRenamed("id", "car_id").filter(
        all_present("car_id", "model_id")
    )
