"""Detect individual orders that appear to be recorded incorrectly."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import all_present, count_or_zero
from ordermart.operators.bitsets import single_bit
from ordermart.operators.quantiles import exact_quantiles, value_counts
from ordermart.operators.skew import skew_join
from ordermart.session import checkpoint
from ordermart.sources import Source, read_table, read_tables

_BITS_PER_BLOCK = 32


def payment_sequence_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose payments are not numbered exactly 1 to n, which indicates missing or duplicate payments.

    Each order's sequence numbers are stored as bitmasks in blocks of 32. This gives the distinct count and
    the first gap by aggregation alone, without sorting or collecting any order's payments.
    """
    payments = read_table(spark, source, "order_payments").filter(
        F.isnotnull("order_id")
    )
    seq_num = F.when(
        F.col("payment_sequential") >= 1, F.col("payment_sequential").cast("bigint")
    )
    current_block = F.floor((seq_num - 1) / _BITS_PER_BLOCK)
    next_block = F.floor(seq_num / _BITS_PER_BLOCK)
    # The last number in a block also emits a row for the next block, so a gap at that block's start is detected.
    exploded = payments.withColumn(
        "block", F.explode_outer(F.sequence(current_block, next_block))
    )
    is_current_block = F.col("block").eqNullSafe(current_block)
    bit = single_bit((seq_num - 1) % _BITS_PER_BLOCK)
    blocks = exploded.groupBy("order_id", "block").agg(
        F.count_if(is_current_block).alias("rows"),
        F.max(seq_num).alias("greatest"),
        count_or_zero(F.bit_or(F.when(is_current_block, bit))).alias("mask"),
    )

    mask = F.col("mask")
    # Adding 1 flips every bit up to and including the lowest unset bit.
    lowest_unset_bit = F.bit_count(mask.bitwiseXOR(mask + 1))
    first_gap = F.when(
        lowest_unset_bit <= _BITS_PER_BLOCK,
        F.col("block") * _BITS_PER_BLOCK + lowest_unset_bit,
    )
    per_order = blocks.groupBy("order_id").agg(
        F.sum("rows").alias("payment_rows"),
        count_or_zero(F.sum(F.when(F.isnull("block"), F.col("rows")))).alias(
            "invalid_rows"
        ),
        F.sum(F.bit_count(mask)).alias("numbers"),
        count_or_zero(F.max("greatest")).alias("greatest"),
        F.when(F.min("block") > 0, 1).otherwise(F.min(first_gap)).alias("first_absent"),
    )
    audit_results = per_order.select(
        "order_id",
        "payment_rows",
        "invalid_rows",
        (F.col("payment_rows") - F.col("invalid_rows") - F.col("numbers")).alias(
            "repeated_rows"
        ),
        (F.col("greatest") - F.col("numbers")).alias("missing_numbers"),
        F.when(F.col("first_absent") < F.col("greatest"), F.col("first_absent"))
        .cast("int")
        .alias("first_missing"),
    )
    return audit_results.filter(
        F.greatest("invalid_rows", "repeated_rows", "missing_numbers") > 0
    )


def order_amount_outliers(
    spark: SparkSession, source: Source, factor: int = 10
) -> DataFrame:
    """List orders whose total exceeds ``factor`` times their car model's median, such as amounts entered in cents.

    A car mapped to several models uses the lowest model ID, so that no order is listed twice.
    """
    orders, cars = read_tables(spark, source, "vehicle_orders", "cars")
    cars = cars.filter(all_present("id", "model_id"))
    model_lookup = cars.groupBy(F.col("id").alias("car_id")).agg(
        F.min("model_id").alias("model_id")
    )
    priced_orders = orders.filter((F.col("grand_total") > 0) & F.isnotnull("car_id"))

    counts = value_counts(
        skew_join(priced_orders, model_lookup, "car_id"), ["model_id"], "grand_total"
    )
    medians = checkpoint(
        exact_quantiles(
            counts, ["model_id"], "grand_total", {"median_total": Fraction(1, 2)}
        )
    )

    # Nearly all orders are below even the lowest threshold, so filter them out before the second join.
    min_threshold = medians.select(F.min("median_total") * factor).scalar()
    candidates = priced_orders.filter(F.col("grand_total") > min_threshold)
    return (
        skew_join(
            candidates,
            skew_join(model_lookup, medians, "model_id", probe=cars),
            "car_id",
        )
        .filter(F.col("grand_total") > F.col("median_total") * factor)
        .select(
            F.col("id").alias("order_id"),
            "user_id",
            "model_id",
            "grand_total",
            "median_total",
        )
    )
