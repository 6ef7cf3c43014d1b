"""Point-in-time (as-of) joins against versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sequence import with_window_metrics, last_non_null


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from_col`` at or before ``time_col``.

    A null ``valid_from_col`` means no lower bound. Events without a matching version are dropped. A range join
    would pair each event with every version of its key, so this instead unions both into one timeline and
    forward-fills each version to the events that follow it.
    """
    value_cols = [
        column for column in versions.columns if column not in (key, valid_from_col)
    ]
    changes = versions.select(
        key,
        F.col(valid_from_col).alias(time_col),
        F.struct(*value_cols).alias("_version"),
    )
    timeline = (
        events.unionByName(changes, allowMissingColumns=True)
        .filter(F.isnotnull(key))
        .withColumn("_is_event", F.isnull("_version"))
    )
    filled = with_window_metrics(
        timeline, [key], [time_col, "_is_event"], {"_valid": last_non_null("_version")}
    )
    return filled.filter(F.col("_is_event") & F.isnotnull("_valid")).select(
        *events.columns, "_valid.*"
    )
