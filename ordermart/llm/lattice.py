"""Locality-sensitive hashing of unit vectors using the E8 lattice, the densest packing in eight dimensions.

Each hash table randomly projects a vector onto a few blocks of eight coordinates and decodes each block to its nearest
lattice point (Conway and Sloane, 1982). Together the points identify the vector's home cell. In each block, a cell has
one facet for each of the lattice's 240 shortest vectors. The cells across the nearest facets are also probed
(multi-probe LSH).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

# Standard deviation, per projected coordinate, of the difference between two vectors at the similarity threshold.
# Lower values give higher recall per table, but more false positives.
_SPREAD = 0.123
# Approximate factor by which each additional block reduces random collisions at the same recall.
_SELECTIVITY_PER_BLOCK = 20
_MIN_BLOCKS = 4
_TRIAL_PAIRS = 4000


def nearest_points(coordinates: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: the closer of the integer and half-integer candidates with an even sum."""
    integer = _round_to_even_sum(coordinates)
    half_integer = _round_to_even_sum(coordinates - 0.5) + 0.5
    use_integer = np.square(coordinates - integer).sum(axis=1) <= np.square(
        coordinates - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from an E8 point to its nearest neighbours."""
    integer_roots = [
        np.dot(signs, axes)
        for axes in combinations(np.eye(8), 2)
        for signs in product((1, -1), repeat=2)
    ]
    return np.array(
        integer_roots
        + [signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
    )


_NEIGHBOUR_OFFSETS = shortest_vectors()


@dataclass(frozen=True)
class LatticeHash:
    """LSH index parameters. Projections are regenerated from the seed, so they need no fitting or broadcasting."""

    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def designed(
        cls, min_cosine: float, recall: float, num_vectors: int, probes: int, seed: int
    ) -> LatticeHash:
        """Choose enough blocks to limit random collisions among ``num_vectors``, and enough tables for ``recall``.

        Per-table recall is estimated by simulating random pairs exactly at the similarity threshold.
        """
        blocks = max(
            _MIN_BLOCKS, round(math.log(max(num_vectors, 1), _SELECTIVITY_PER_BLOCK))
        )
        single_table = cls(
            _SPREAD / math.sqrt(2 - 2 * min_cosine), blocks, 1, probes, seed
        )
        rng = np.random.default_rng(seed)
        samples = rng.uniform(0, 2, (_TRIAL_PAIRS, 8 * blocks))
        weights = rng.integers(-(2**63), 2**63, (blocks, 8))
        left, right = (
            single_table._cells(points, weights)
            for points in (samples, rng.normal(samples, _SPREAD))
        )
        table_recall = np.mean(
            probes_home_cell(left, right) | probes_home_cell(right, left)
        )
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - table_recall)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys for each vector and table: the home cell first, then the probed cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        keys = []
        for _ in range(self.tables):
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], 8 * self.blocks)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            keys.append(
                self._cells(points, rng.integers(-(2**63), 2**63, (self.blocks, 8)))
            )
        return np.stack(keys, axis=1)

    def _cells(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute cell keys as weighted sums of the doubled coordinates, so each neighbour's key takes one addition."""
        blocks = points.reshape(-1, 8)
        nearest = nearest_points(blocks)
        home_keys = (2 * nearest).astype(np.int64).reshape(
            points.shape
        ) @ weights.reshape(-1, 1)
        facet_scores = ((blocks - nearest) @ _NEIGHBOUR_OFFSETS.T).reshape(
            len(points), -1
        )
        key_deltas = (weights @ (2 * _NEIGHBOUR_OFFSETS.T).astype(np.int64)).ravel()
        keys = [home_keys]
        for _ in range(self.probes):
            nearest_facet = facet_scores.argmax(axis=1, keepdims=True)
            np.put_along_axis(facet_scores, nearest_facet, -np.inf, axis=1)
            keys.append(home_keys + key_deltas[nearest_facet])
        return np.hstack(keys)


def probes_home_cell(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> np.ndarray:
    """Return, for each pair of vectors in one table, whether the query probes the candidate's home cell."""
    return (query_cells == candidate_cells[:, :1]).any(axis=1)


def _round_to_even_sum(coordinates: np.ndarray) -> np.ndarray:
    """Round all coordinates. If a row's sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(coordinates)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = coordinates[odd_rows] - rounded[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[np.arange(len(odd_rows)), max_error_cols] < 0, -1, 1
    )
    return rounded
