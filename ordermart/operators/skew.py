"""Hot key detection and skew-aware joins that avoid sending all rows of a key to one task.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Most joins here
have an aggregate on one side, which prevents that, so hot keys are handled explicitly. Sampling affects only
the query plan: the result is the same regardless of which keys are detected.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint
from ordermart.settings import HOT_KEY_ROWS, IN_MEMORY_ROWS, SHUFFLE_PARTITIONS

_SAMPLED_ROWS_PER_HOT_KEY = 100
_CACHE_TTL_SECONDS = 3600


@dataclass(frozen=True)
class _Probe:
    """Key columns to sample, used as the cache key for hot key detection.

    Probes are equal if they share a query plan, settings and TTL period, which is sized to the length of a run.
    """

    keys: DataFrame = field(compare=False)
    plan: int
    tasks: int
    hot_rows: int
    period: float


def hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key, including null, is hot if it has more rows than an average shuffle partition, so there are never
    more hot keys than shuffle partitions. Jobs that check the same input share one cached sample.
    """
    keys = df.select(*key)
    ttl_period = time.monotonic() // _CACHE_TTL_SECONDS
    hot_hashes = _find_hot_key_hashes(
        _Probe(
            keys,
            keys.semanticHash(),
            SHUFFLE_PARTITIONS.of(df),
            HOT_KEY_ROWS.of(df),
            ttl_period,
        )
    )
    return F.xxhash64(*key).isin(hot_hashes) if hot_hashes else None


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` that has few rows per key.

    Hot keys are joined by broadcasting their lookup rows to avoid a shuffle; all other keys use a regular
    join. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot key detection requires an extra
    scan of ``df``; if that is expensive, pass a cheaper DataFrame with the same keys as ``probe``.
    """
    is_hot = hot_key_condition(df if probe is None else probe, [key])
    if is_hot is None:
        return df.join(lookup, key, how)
    if df.schema[key].dataType != lookup.schema[key].dataType:
        raise TypeError(f"The join key {key} must have the same type on both sides.")
    hot_df = df.filter(is_hot).join(
        broadcast_if_small(checkpoint(lookup.filter(is_hot))), key, how
    )
    return df.filter(~is_hot).join(lookup, key, how).unionByName(hot_df)


def fits_in_memory(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast or process on a single node. Triggers a count."""
    return df.count() <= IN_MEMORY_ROWS.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in memory; otherwise let Spark choose the join strategy."""
    return F.broadcast(df) if fits_in_memory(df) else df


@lru_cache(maxsize=32)
def _find_hot_key_hashes(probe: _Probe) -> list[int]:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / probe.hot_rows)
    sample = probe.keys.sample(fraction, seed=0).select(
        F.xxhash64(*probe.keys.columns).alias("hash")
    )
    counts = dict(
        sample.rollup("hash").count().orderBy(F.desc("count")).take(probe.tasks + 1)
    )
    threshold = max(probe.hot_rows * fraction, counts.pop(None, 0) / probe.tasks)
    return [key_hash for key_hash, count in counts.items() if count >= threshold]
