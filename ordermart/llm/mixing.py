"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only Spark SQL.

A source with a sampling rate of 2.3 contributes two full copies of every document, plus a sample for the remainder.
When document sizes vary a thousandfold, a fixed-size sample can miss its word target widely, so each source is
stratified by document size and each stratum gets its own quota. Within a stratum, documents are ranked by the
ratio of random odds to inclusion odds, and those with the lowest ratios are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored
from ordermart.llm.words import word_count
from ordermart.operators.ranking import with_row_number
from ordermart.operators.sequence import with_window_metrics, row_number
from ordermart.operators.skew import broadcast_if_small
from ordermart.session import checkpoint

_STRATA_PER_DOUBLING = 4
_RANK_BINS = 128


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with null last."""
    sources = checkpoint(
        docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    )
    numbered = with_row_number(sources, ["is_null", "source"], "number")
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(weight_cycle)].alias("weight")
    )


def with_mix_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, the ``source_size`` and ``target`` of its source, and its number of ``copies``.

    A budget of ``share`` times the total size is split across sources by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed to the other sources.
    ``size`` defaults to the word count. Within a stratum, the probability of an extra copy is proportional to
    ``preference``, which defaults to the size. The random draw depends only on ``seed`` and ``doc_id``, so it is
    reproducible.

    Null is treated as a regular source. Sources without a weight and documents whose size is null or 0 get no
    copies. Rows with duplicate or null ids get the same random draw, and ties are broken to fill the quota exactly.
    Empty input returns an empty DataFrame.
    """
    sampled = _sample_documents(
        docs, weights, share, max_copies, size, preference, seed
    )
    doc = F.col("doc")
    for name in ("size", "source_size", "target", "copies"):
        doc = doc.withField(name, F.col(name))
    return sampled.select(doc.alias("doc")).select("doc.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that ``with_mix_copies`` assigns to it."""
    sampled = _sample_documents(
        docs, weights, share, max_copies, size, preference, seed
    )
    return sampled.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("doc.*")


def _sample_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    size: Column | None,
    preference: Column | None,
    seed: int,
) -> DataFrame:
    """Return each row as a ``doc`` struct with its sampling results. Only small columns are shuffled, never text."""
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1."
        )
    preference = F.lit(None) if preference is None else F.greatest(preference, F.lit(0))
    rows = stored(
        docs.select(
            F.struct("*").alias("doc"),
            "source",
            F.greatest(word_count("text") if size is None else size, F.lit(0))
            .cast("bigint")
            .alias("size"),
            preference.cast("double").alias("preference"),
            (
                (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5)
                / 2.0**52
            ).alias("uniform"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Use a struct as the join key so that null sources still match.
    size_class = F.floor(_STRATA_PER_DOUBLING * F.log2(F.col("size") + 1)).alias(
        "size_class"
    )
    rows = rows.withColumns(
        {
            "stratum": F.struct("source", size_class),
            "preference": F.coalesce("preference", "size"),
        }
    )
    strata = rows.groupBy("stratum").agg(
        F.count("*").alias("docs"),
        F.sum("size").alias("words"),
        F.sum("preference").alias("preferences"),
    )
    strata = checkpoint(_with_quotas(checkpoint(strata), weights, share, max_copies))

    # Rank by Q / (1 + Q), where Q = (u / (1 - u)) / (p / (1 - p)). It sorts like Q, lies in [0, 1] and is 0 for p = 1.
    inclusion_prob = F.least(
        F.try_divide(F.col("quota") * F.col("preference"), F.col("preferences")),
        F.lit(1.0),
    )
    q_numerator = F.col("uniform") * (1 - inclusion_prob)
    q_denominator = (1 - F.col("uniform")) * inclusion_prob
    rank = F.struct(
        (q_numerator / (q_numerator + q_denominator)).alias("odds"),
        "uniform",
        "size",
        "row",
    )
    ranked = rows.join(broadcast_if_small(strata), "stratum").withColumn("rank", rank)

    cutoffs = checkpoint(_find_rank_cutoffs(ranked.select("stratum", "quota", "rank")))
    is_sampled = F.coalesce(F.col("rank") <= F.col("cutoff"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("bigint")
    ).otherwise(0)
    return ranked.join(broadcast_if_small(cutoffs), "stratum", "left").withColumn(
        "copies", copies
    )


def _with_quotas(
    strata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add the source's size, target and ``whole`` copies to each stratum, and the ``quota`` of documents to sample.

    Quotas are rounded in descending order of document size. Each rounding error, in words, carries over to the next
    stratum, so the shortest documents absorb the remainder. A source has at most a few hundred strata.
    """
    sorted_strata = F.sort_array(
        F.collect_list(F.struct("stratum", "docs", "words", "preferences")), asc=False
    )
    sources = strata.groupBy(F.struct("stratum.source").alias("key")).agg(
        F.sum("words").alias("source_size"), sorted_strata.alias("strata")
    )
    weights = weights.groupBy(F.struct("source").alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        sources.join(weights, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, share, max_copies),
        F.col("source_size") * float(max_copies),
    )
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        budget = acc["owed"] + rate % 1 * stratum["words"]
        avg_size = stratum["words"] / stratum["docs"]
        quota = F.least(
            F.greatest(F.round(F.try_divide(budget, avg_size)), F.lit(0)),
            stratum["docs"],
        ).cast("bigint")
        return F.struct(
            (budget - quota * avg_size).alias("owed"),
            F.array_append(acc["quotas"], quota).alias("quotas"),
        )

    initial = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("quotas")
    )
    quotas = F.aggregate("strata", initial, allocate_quota)["quotas"]
    allocated = sources.withColumns(
        {"target": target, "whole": F.floor(rate), "quota": quotas}
    )
    totals = ("source_size", "target", "whole")
    return allocated.select(*totals, F.inline(F.arrays_zip("strata", "quota"))).select(
        *totals, "strata.*", "quota"
    )


def _solve_words_per_weight(sources: DataFrame, share: float, max_copies: int) -> float:
    """Solve for the words per unit of weight by water-filling: raise it until no more sources reach their cap."""
    level = 0.0
    cap = F.col("source_size") * max_copies
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the rank of the last document sampled per stratum. A histogram locates the only bin that needs sorting."""
    binned = ranked.withColumn("bin", F.floor(F.col("rank.odds") * _RANK_BINS))
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bin")
    ) - F.col("count")
    bins = (
        binned.groupBy("stratum", "quota", "bin")
        .count()
        .withColumn("wanted", F.col("quota") - preceding_count)
    )
    cutoff_bins = checkpoint(
        bins.filter(F.col("wanted").between(1, F.col("count"))).select(
            "stratum", "bin", "wanted"
        )
    )
    candidates = binned.join(broadcast_if_small(cutoff_bins), ["stratum", "bin"])
    candidates = checkpoint(candidates.select("stratum.*", "rank.*", "wanted"))
    key_cols = ranked.select("stratum.*").columns
    order_cols = ranked.select("rank.*").columns
    cutoffs = with_window_metrics(
        candidates, key_cols, order_cols, {"place": row_number()}
    ).filter(F.col("place") == F.col("wanted"))
    return cutoffs.select(
        F.struct(*key_cols).alias("stratum"), F.struct(*order_cols).alias("cutoff")
    )
