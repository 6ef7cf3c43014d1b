"""Exact quantiles per group. Spark's built-in exact percentile buffers all of a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sequence import with_window_metrics, partition_sum, running_sum
from ordermart.session import checkpoint


def value_counts(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the frequency of each value per key in a ``count`` column. The result is checkpointed."""
    return checkpoint(df.groupBy(*key, value_col).count())


def exact_quantiles(
    counts: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute quantiles from ``value_counts`` output, with one row per key and one column per quantile.

    Uses the nearest-rank method: quantile q of n values is the value at 1-based rank ceil(q * n), in ascending order.
    """
    metrics = {"_reached": running_sum("count"), "_total": partition_sum("count")}
    cumulative_df = with_window_metrics(counts, key, [value_col], metrics)
    cumulative_count = F.col("_reached")
    total_count = F.col("_total")
    return cumulative_df.groupBy(*key).agg(
        *(
            F.min(
                F.when(
                    cumulative_count * q.denominator >= total_count * q.numerator,
                    F.col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        )
    )
