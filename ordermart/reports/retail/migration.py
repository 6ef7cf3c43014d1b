"""Customer migration between value segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import NO_ORDERS, day_of, ratio, segment_of
from ordermart.models.retail import (
    PURCHASED_AT,
    distinct_customer_ids,
    is_delivered,
    valid_orders,
)
from ordermart.operators.calendar import fill_months
from ordermart.operators.stacking import union_by_name
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables


def segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count quarter-over-quarter customer transitions between value segments.

    Most customers are inactive in both quarters. They are counted by subtracting all other transitions from the
    customer total rather than materialized as rows, so the cost scales with orders, not customers times quarters.
    """
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    known_customers = distinct_customer_ids(customers)
    quarterly_segments = (
        valid_orders(orders)
        .filter(is_delivered() & F.isnotnull(PURCHASED_AT))
        .groupBy(
            "customer_id", F.trunc(day_of(PURCHASED_AT), "quarter").alias("quarter")
        )
        .agg(segment_of(F.count_distinct("order_id")).alias("segment"))
        .join(known_customers, "customer_id")
    )
    # Each active quarter is the destination of one transition and the origin of the next.
    segment = F.col("segment")
    null_segment = F.lit(None).cast("string")
    partial_transitions = F.array(
        _segment_transition(F.col("quarter"), null_segment, segment),
        _segment_transition(F.add_months("quarter", 3), segment, null_segment),
    )
    transitions = checkpoint(
        quarterly_segments.select("customer_id", F.inline(partial_transitions))
        .groupBy("customer_id", "quarter_start")
        .agg(
            F.max("from_segment").alias("from_segment"),
            F.max("to_segment").alias("to_segment"),
        )
        .groupBy("quarter_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
    )

    active_by_quarter = transitions.groupBy("quarter_start").agg(
        F.sum("customer_count").alias("moving")
    )
    inactive_count = known_customers.select(F.count("*")).scalar() - F.coalesce(
        "moving", F.lit(0)
    )
    inactive_by_quarter = fill_months(
        active_by_quarter, "quarter_start", step=3
    ).select("quarter_start", inactive_count.alias("customer_count"))

    # Exclude the boundary quarters: the first has no prior quarter, and the last is after the final purchase.
    quarter = F.col("quarter_start")
    global_window = Window.partitionBy()
    is_in_range = (quarter > F.min(quarter).over(global_window)) & (
        quarter < F.max(quarter).over(global_window)
    )
    from_segment_window = Window.partitionBy("quarter_start", "from_segment")
    return (
        union_by_name(transitions, inactive_by_quarter)
        .fillna(NO_ORDERS, ["from_segment", "to_segment"])
        .withColumn("is_inner", is_in_range)
        .filter(F.col("is_inner") & (F.col("customer_count") > 0))
        .withColumn(
            "from_share",
            ratio("customer_count", F.sum("customer_count").over(from_segment_window)),
        )
        .drop("is_inner")
    )


def _segment_transition(
    quarter: Column, from_segment: Column, to_segment: Column
) -> Column:
    return F.struct(
        quarter.alias("quarter_start"),
        from_segment.alias("from_segment"),
        to_segment.alias("to_segment"),
    )
