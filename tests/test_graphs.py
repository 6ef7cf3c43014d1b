"""Test connected components, co-occurrence counts and stationary distributions against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators import bitsets
from ordermart.operators.components import connected_components
from ordermart.operators.markov import compute_stationary_distribution
from ordermart.reports.vehicle.preferences import car_model_long_run_share
from tests.support import assert_same_rows, make_df, query_duckdb, sorted_rows


def test_connected_components_of_long_chain_star_and_ring(either):
    chain = [f"chain {i}" for i in random.Random(3).sample(range(300), 300)]
    star = [f"star {i}" for i in range(200)]
    ring = ["", "x", "y"]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring * 2),
        ("loop", "loop"),
        ("x", None),
    ]
    nodes_by_component = {}
    src_nodes, dst_nodes = zip(*edges)
    for node, component in connected_components(
        make_df(either, a=src_nodes, b=dst_nodes)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )


@pytest.mark.parametrize("cells", [5_000, 1_000_000])
def test_cooccurrences_match_brute_force_pair_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(bitsets, "_CELLS_IN_MEMORY", cells)
    rng, num_items = random.Random(5), 128
    baskets = [
        sorted(rng.sample(range(num_items), rng.choice([1, 2, 5, 5, num_items])))
        for _ in range(100)
    ]
    owners, items = zip(
        *((owner, item) for owner, basket in enumerate(baskets) for item in basket * 2)
    )
    df = make_df(spark, owner=owners, item=items)
    partial_bitsets_df = df.groupBy("owner", F.col("item") % 3).agg(
        bitsets.bitset_agg("item", num_items).alias("set")
    )
    bitsets_df = partial_bitsets_df.groupBy("owner").agg(
        bitsets.bitset_union_agg("set", num_items).alias("set")
    )
    blocks = bitsets.iter_matrix_blocks(
        bitsets_df.orderBy("owner").toArrow()["set"].combine_chunks(), num_items
    )
    assert [
        np.flatnonzero(row).tolist() for _, block in blocks for row in block
    ] == baskets

    pair_counts = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    expected = [
        (None, None, len(baskets)),
        *((*pair, count) for pair, count in pair_counts.items()),
    ]
    assert_same_rows(
        bitsets.count_cooccurrences(bitsets_df, "set", num_items), expected
    )


def exact_stationary_distribution(counts: np.ndarray, damping: float) -> np.ndarray:
    num_states = len(counts)
    counts = np.where(counts.sum(axis=1, keepdims=True) > 0, counts, 1.0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_states) - damping * transition_matrix.T,
        np.full(num_states, (1 - damping) / num_states),
    )


def test_stationary_distribution_handles_dangling_and_unreachable_states(either):
    counts = np.array(
        [
            [1, 2, 1, 0, 0],
            [3, 1, 0, 4, 0],
            [1, 1, 1, 1, 0],
            [0, 0, 0, 0, 0],
            [0, 0, 0, 0, 0],
        ],
        float,
    )
    origins, destinations = np.nonzero(counts)
    probabilities = counts[origins, destinations] / counts.sum(axis=1)[origins]
    transitions_df = make_df(
        either, origin=origins, state=destinations, probability=probabilities
    )
    result = compute_stationary_distribution(
        make_df(either, state=range(5)), transitions_df, damping=0.2, tolerance=1e-10
    )
    assert_same_rows(
        result, enumerate(exact_stationary_distribution(counts, 0.2).tolist())
    )


@pytest.mark.parametrize("data", ["small", "messy"])
def test_long_run_share_matches_exact_stationary_distribution(spark, request, data):
    folder = request.getfixturevalue(data)
    orders = sorted_rows(
        query_duckdb(
            folder,
            """SELECT user_id, created_at, o.id, car_id, min(name_en)
               FROM vehicle_orders o JOIN cars c ON c.id = car_id JOIN car_models m ON m.id = model_id
               WHERE o.id NOTNULL AND user_id NOTNULL AND created_at NOTNULL AND name_en NOTNULL GROUP BY ALL""",
        )
    )
    order_counts = Counter(order[-1] for order in orders)
    names = list(order_counts)
    transition_counts = np.zeros((len(names), len(names)))
    for prev_order, next_order in pairwise(orders):
        transition_counts[names.index(prev_order[-1]), names.index(next_order[-1])] += (
            prev_order[0] == next_order[0]
        )
    expected = [
        (name, order_counts[name] / len(orders), share)
        for name, share in zip(
            names, exact_stationary_distribution(transition_counts, 0.85)
        )
    ]
    assert_same_rows(car_model_long_run_share(spark, folder), expected)
