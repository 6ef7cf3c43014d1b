"""Session settings for partitioning and skew handling. They affect query plans, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting."""

    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return this setting's value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Minimum row count for a key to be treated as a hot key.
HOT_KEY_ROWS = Setting("spark.ordermart.hotKeyRows", 100_000)

# Minimum rows per slice when splitting ordered data into ranges.
MIN_SLICE_ROWS = Setting("spark.ordermart.minSliceRows", 1_000)

# Maximum number of rows, verified by a count, that may be broadcast or processed on a single node.
IN_MEMORY_ROWS = Setting("spark.ordermart.inMemoryRows", 500_000)
