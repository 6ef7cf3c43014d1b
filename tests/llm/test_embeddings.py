"""Test lattice hashing and vector grouping against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np

from ordermart.llm.embeddings import group_similar_vectors
from ordermart.llm.lattice import nearest_points, shortest_vectors
from tests.llm.brute_force import cosine_adjacency, component_labels
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows, counting_work, sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    minimal_vectors = shortest_vectors()
    assert (
        len(np.unique(minimal_vectors, axis=0)) == 240
        and (np.square(minimal_vectors).sum(axis=1) == 2).all()
    )
    assert (nearest % 1 == nearest[:, :1] % 1).all() and (
        nearest.sum(axis=1) % 2 == 0
    ).all()
    assert ((points - nearest) @ minimal_vectors.T <= 1 + 1e-9).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    above, below = rng.normal(size=(2, 600, 64))
    vectors = np.vstack(
        [
            above,
            make_vectors_at_cosine(rng, above, 0.9301),
            below,
            make_vectors_at_cosine(rng, below, 0.9299),
        ]
    )
    df = table(
        spark,
        ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())),
        SCHEMA,
    )
    actual = np.array(
        [n_links for _, n_links, _, _ in sorted_rows(group_similar_vectors(df))]
    )
    expected = cosine_adjacency(vectors, np.zeros(len(vectors)), 0.93).sum(axis=1)
    assert (
        actual <= expected
    ).all() and actual.sum() >= 0.95 * expected.sum() == 0.95 * 1200


def test_dense_cell_link_counts_are_exact_across_tiles(scattered):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(2, 32))
    centres = np.vstack([centres, make_vectors_at_cosine(rng, centres[:1], 0.94)])
    # Two adjacent dense clusters, border points around the first, and a cluster too sparse to form a clique.
    cluster_specs = [
        ([0] * 90, 0.998),
        ([2] * 90, 0.998),
        ([0] * 60, 0.96),
        ([1] * 150, 0.975),
    ]
    clustered = np.vstack(
        [
            make_vectors_at_cosine(rng, centres[indices], cosine)
            for indices, cosine in cluster_specs
        ]
    )
    chain = [rng.normal(size=(1, 32))]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.955))
    vectors = np.vstack(
        [
            clustered,
            clustered[:5],
            clustered[:5],
            3 * clustered[:2],
            *chain,
            rng.normal(size=(50, 32)),
        ]
    )
    labels = (np.arange(len(vectors)) < 20).astype(int)
    adjacency = cosine_adjacency(vectors, labels, 0.93)
    component_ids = component_labels(adjacency)
    expected = [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in enumerate(adjacency.sum(1))
    ]
    df = table(
        scattered, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert_same_rows(group_similar_vectors(df, recall=1 - 1e-7, tile_size=25), expected)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    cluster = make_vectors_at_cosine(
        rng, np.repeat(rng.normal(size=(1, 16)), 20_000, axis=0), 0.995
    )
    df = table(
        spark,
        ((vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())),
        SCHEMA,
    )
    with counting_work(spark) as metrics:
        assert_same_rows(
            group_similar_vectors(df).groupBy("n_links", "component_id").count(),
            [(19_999, 0, 20_000)],
        )
    assert metrics["shuffled"] < 100 * len(cluster)


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [2.0, 4.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    expected += [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        group_similar_vectors(with_conflicting_columns(table(spark, rows, SCHEMA))),
        expected,
    )
