"""History tables that complement the nightly upserts, which store only the current state."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import month_of
from ordermart.models.retail import (
    ADDRESS_COLUMNS,
    PURCHASED_AT,
    distinct_customer_ids,
    customer_rows,
    customer_versions,
)
from ordermart.models.segments import delivered_orders, segment_metrics, with_segment
from ordermart.operators.lookback import in_interval
from ordermart.operators.sequence import lead, with_window_metrics, row_number, lag
from ordermart.session import target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_table, read_tables


def customer_segments_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    months: list[date] | None = None,
) -> DataFrame:
    """Write segment metrics per customer and purchase month to a table partitioned by month.

    If ``months`` is given (any date in each), only those partitions are overwritten, atomically. Only their orders
    are read; payments are fully scanned, but filtered to those orders before the shuffle.
    """
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    table = Table(
        spark,
        f"{target_folder(spark, target)}/monthly_segments",
        partition_by="purchase_month",
    )
    dated_orders = delivered_orders(orders).filter(F.isnotnull(PURCHASED_AT))
    dated_orders = dated_orders.withColumn("purchase_month", month_of(PURCHASED_AT))

    def build_monthly_segments(orders: DataFrame) -> DataFrame:
        metrics_df = segment_metrics(orders, payments, "purchase_month").drop(
            "most_recent_order_date", "first_order_date"
        )
        return with_segment(
            metrics_df.join(distinct_customer_ids(customers), "customer_id")
        )

    if months is None:
        table.replace(build_monthly_segments(dated_orders))
    elif months:
        month_starts = sorted({day.replace(day=1) for day in months})
        # The range filter on the raw timestamp is pushed down to the scan; the filter on the month list cannot be.
        in_range = in_interval(
            PURCHASED_AT, month_starts[0], month_starts[-1] + timedelta(days=30)
        )
        table.replace_partitions(
            build_monthly_segments(
                dated_orders.filter(
                    in_range & F.col("purchase_month").isin(month_starts)
                )
            ),
            month_starts,
        )
    return table.read()


def customer_address_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each customer's address history (SCD Type 2), with no gaps or overlaps between validity periods.

    Returning to a previous address starts a new period. Changes to other columns do not.
    """
    customers = read_table(spark, source, "customers")
    key_cols = ["customer_id"]
    probe_df = customer_rows(customers)
    addresses = customer_versions(customers).select(
        "customer_id",
        F.struct(*ADDRESS_COLUMNS).alias("address"),
        F.col("loaded_at").alias("valid_from"),
    )
    lagged_df = with_window_metrics(
        addresses, key_cols, ["valid_from"], {"before": lag("address")}, probe_df
    )
    address_changes = lagged_df.filter(~F.equal_null("address", "before")).drop(
        "before"
    )
    window_metrics = {"version_number": row_number(), "valid_to": lead("valid_from")}
    history_df = with_window_metrics(
        address_changes, key_cols, ["valid_from"], window_metrics, probe_df
    )

    table = Table(spark, f"{target_folder(spark, target)}/customer_address_history")
    table.replace(
        history_df.select(
            "customer_id", "version_number", "address.*", "valid_from", "valid_to"
        )
    )
    return table.read()
