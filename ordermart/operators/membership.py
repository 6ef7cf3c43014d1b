"""Semi and anti joins that avoid shuffling the full table.

By default, Spark shuffles the whole table before discovering that the key set is small. Its runtime filter does not
help: it cannot be requested explicitly and is only planned when the keys are estimated at a few megabytes. Instead,
the keys are hashed into a bounded-size bitmap that is broadcast. The false positive rate grows with the key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import same_values
from ordermart.session import checkpoint
from ordermart.settings import IN_MEMORY_ROWS


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return all rows matching ``keys`` on its columns, plus some false positives. ``left_anti`` returns the rest."""
    if keys.dtypes != [(name, dict(df.dtypes)[name]) for name in keys.columns]:
        raise TypeError(
            f"The key {', '.join(keys.columns)} must have the same type on both sides."
        )
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_idx = f"pmod(shiftright({key_hash}, 6), {IN_MEMORY_ROWS.of(df)})"
    bit_idx = f"int(pmod({key_hash}, 64))"
    bitmap = keys.groupBy(F.expr(f"{word_idx} AS _word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_idx})) AS _bits")
    )
    is_bit_set = (F.expr(word_idx) == bitmap["_word"]) & (
        F.bit_get(bitmap["_bits"], F.expr(bit_idx)) == 1
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows of ``df`` that match ``keys``.

    ``keys`` is read twice, so pass a table or a checkpoint. This also lets Spark split skewed join partitions.
    """
    return (
        prefilter_by_keys(df, keys)
        .join(keys, keys.columns, "left_semi")
        .select(*df.columns)
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that do not match ``keys``, the complement of ``semi_join``."""
    false_positives = prefilter_by_keys(df, keys).join(keys, keys.columns, "left_anti")
    return prefilter_by_keys(df, keys, "left_anti").unionByName(false_positives)


def selective_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``anti_join``, for when ``keys`` matches most rows: only the key columns of matching rows are shuffled."""
    unmatched_keys = checkpoint(
        df.select(*keys.columns).join(keys, keys.columns, "left_anti")
    )
    condition = same_values("rows", "others", keys.columns)
    return (
        prefilter_by_keys(df, unmatched_keys)
        .alias("rows")
        .join(unmatched_keys.alias("others"), condition, "left_semi")
    )
