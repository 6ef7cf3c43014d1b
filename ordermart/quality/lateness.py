"""Measure late-arriving data and find the rows missed by the lookback windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of, money_sum, ratio
from ordermart.models.lifetime_value import VEHICLE_LOOKBACK_DAYS, valid_user_orders
from ordermart.models.retail import PURCHASED_AT, RETAIL_LOOKBACK_DAYS
from ordermart.operators.lookback import first_run_day
from ordermart.operators.stacking import union_by_name
from ordermart.sources import Source, read_table


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows by arrival delay in days, to check whether the lookback windows are long enough."""

    def get_arrival_delays(
        table_name: str, event_time_column: str, lookback_days: int
    ) -> DataFrame:
        days_late = F.greatest(
            F.datediff(day_of("loaded_at"), day_of(event_time_column)), F.lit(0)
        )
        return (
            read_table(spark, source, table_name)
            .filter(F.isnotnull(event_time_column))
            .select(
                F.lit(table_name).alias("table_name"),
                days_late.alias("days_late"),
                (days_late <= lookback_days).alias("within_lookback"),
            )
        )

    delays = union_by_name(
        get_arrival_delays("vehicle_orders", "created_at", VEHICLE_LOOKBACK_DAYS),
        get_arrival_delays("retail_orders", PURCHASED_AT, RETAIL_LOOKBACK_DAYS),
    )
    counts = delays.groupBy(*delays.columns).agg(F.count("*").alias("row_count"))
    table_window = Window.partitionBy("table_name")
    share = ratio(
        F.sum("row_count").over(table_window.orderBy("days_late")),
        F.sum("row_count").over(table_window),
    )
    return counts.select(
        "table_name",
        "days_late",
        "row_count",
        share.alias("cumulative_share"),
        "within_lookback",
    )


def lookback_miss_audit(
    spark: SparkSession,
    source: Source,
    last_day: date = date(2024, 12, 31),
    lookback_days: int = VEHICLE_LOOKBACK_DAYS,
) -> DataFrame:
    """List the users whose stored lifetime value is stale after the nightly refreshes up to ``last_day``.

    No runs are replayed: the last refresh an order triggers is derived from the order alone. An order is missed if
    it arrived after the last refresh triggered by any of its user's orders. The returned users are the backfill keys.
    """
    created_date = day_of("created_at")
    first_seen = first_run_day()
    lookback_end = F.least(F.date_add(created_date, lookback_days), F.lit(last_day))
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders")).withColumns(
        {
            "first_seen": first_seen,
            "last_run": F.when(
                lookback_end >= F.greatest(created_date, first_seen), lookback_end
            ),
        }
    )
    last_refreshes = orders.groupBy("user_id").agg(
        F.max("last_run").alias("last_refresh_date")
    )
    # An order that triggers a refresh is included in it, so only orders that trigger none can be missed.
    late_orders = (
        orders.filter(F.isnull("last_run"))
        .groupBy("user_id", "first_seen")
        .agg(
            F.count("*").alias("rows"),
            F.sum("grand_total").alias("value"),
            F.min("created_at").alias("oldest"),
        )
    )
    return (
        late_orders.join(last_refreshes, "user_id")
        .filter(
            F.isnull("last_refresh_date")
            | (F.col("first_seen") > F.col("last_refresh_date"))
        )
        .groupBy("user_id", "last_refresh_date")
        .agg(
            F.sum("rows").alias("missed_rows"),
            money_sum("value").alias("missed_value"),
            F.min("oldest").alias("oldest_missed_at"),
        )
    )
