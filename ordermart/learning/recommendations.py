"""Car model recommendations using item-based collaborative filtering."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import instant
from ordermart.learning.outlook import DEFAULT_CUTOFF
from ordermart.models.car_models import car_orders, build_name_sets
from ordermart.operators.bitsets import count_cooccurrences, iter_matrix_blocks
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables

# Use fixed-point similarities so that their sums, and hence the recommendations, do not depend on row order.
_SCALE = 1_000_000


def car_model_recommendations(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF, offers: int = 5
) -> DataFrame:
    """Recommend the model names most similar to each user's order history, excluding those already ordered.

    Names are compared by the cosine similarity of the sets of users who ordered them. A candidate's score is the
    sum of its similarities to the names the user has ordered. Ties, including at 0, are broken by popularity. The
    similarity matrix is bounded by the catalogue size and is broadcast so that each task scores its users locally.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    users, catalogue, num_items = build_name_sets(
        car_orders(orders).filter(F.col("created_at") < instant(cutoff)), cars, models
    )
    users = checkpoint(users)
    cooccurrences = count_cooccurrences(users, "items", num_items).dropna()
    recommendations = _recommend_items(users, cooccurrences, num_items, offers).join(
        F.broadcast(catalogue), "item"
    )
    return recommendations.select("user_id", "offer_rank", "name_en")


def _recommend_items(
    users: DataFrame, cooccurrences: DataFrame, num_items: int, offers: int
) -> DataFrame:
    item_a, item_b, counts = (
        column.to_numpy() for column in cooccurrences.toArrow().columns
    )
    popularity = np.bincount(
        item_a[item_a == item_b], counts[item_a == item_b], num_items
    )
    similarity = np.zeros((num_items, num_items))
    cosines = counts / np.sqrt(popularity[item_a] * popularity[item_b])
    similarity[item_a, item_b] = similarity[item_b, item_a] = np.floor(cosines * _SCALE)
    candidates = np.argsort(-popularity, kind="stable")[: np.count_nonzero(popularity)]
    similarity_bc = users.sparkSession.sparkContext.broadcast(similarity[:, candidates])

    def recommend_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tie_breaker = np.linspace(0.5, 0, len(candidates))
        k = min(offers, len(candidates))
        for batch in batches:
            for offset, user_items in iter_matrix_blocks(batch["items"], num_items):
                costs = np.where(
                    user_items[:, candidates] > 0,
                    np.inf,
                    -(user_items @ similarity_bc.value + tie_breaker),
                )
                top_k = np.argpartition(costs, range(k), axis=1)[:, :k]
                user_index, rank_index = np.nonzero(
                    np.isfinite(np.take_along_axis(costs, top_k, axis=1))
                )
                ranks = (rank_index + 1).astype(np.int32)
                columns = [
                    batch["user_id"].take(offset + user_index),
                    ranks,
                    candidates[top_k[user_index, rank_index]],
                ]
                yield pa.record_batch(columns, ["user_id", "offer_rank", "item"])

    return users.mapInArrow(
        recommend_partition, "user_id bigint, offer_rank int, item bigint"
    )
