"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Hot keys are safe because Spark limits each key to ``n`` rows per task before the shuffle (the window
    group limit optimization, which applies for ``n`` up to 1,000 by default).
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts highest by ``order_by``. Nulls sort lowest.

    The remaining columns break ties in column order, so duplicates and input order do not affect the result.
    """
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in {*key, *order_by}),
    ]
    if df.isStreaming:
        latest = df.groupBy(*key).agg(F.max(F.struct(*sort_cols)).alias("_latest"))
        return latest.select(*key, "_latest.*").select(*df.columns)
    return top_n_per_key(
        df, key, [F.desc(column) for column in sort_cols], 1, "_rank"
    ).drop("_rank")
