"""Approximate statistics for retail payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import all_present
from ordermart.sources import Source, read_table

_QUANTILES = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def approx_payment_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 8000
) -> DataFrame:
    """Estimate the median and tail quantiles of payment value per payment type.

    Quantiles come from a KLL sketch over integer cents, so each is an observed payment value at any magnitude.
    Rank error rarely exceeds ``3 / accuracy`` of the type's row count. Counts, minimums and maximums are exact.
    """
    payments = read_table(spark, source, "order_payments").filter(
        all_present("order_id", "payment_value")
    )
    value = F.col("payment_value")
    sketch = F.kll_sketch_agg_bigint((value * 100).cast("bigint"), accuracy)
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(_QUANTILES.values()))
    )
    quantiles = F.transform(
        quantile_cents,
        lambda cents: (cents.cast("decimal(18)") / 100).cast("decimal(18,2)"),
    )
    return payments.groupBy("payment_type").agg(
        F.count("*").alias("payment_rows"),
        F.min(value).alias("min_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max(value).alias("max_value"),
    )
