"""Union DataFrames by column name. A union followed by one aggregation can often replace several joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with nulls."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
