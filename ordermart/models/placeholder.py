"""An empty model with no inputs that reserves a table name for future use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def placeholder(spark: SparkSession) -> DataFrame:
    return spark.range(0).select(F.lit(1).alias("dummy_column"))
