"""Cluster near-duplicate embeddings with lattice LSH, verifying candidate pairs by cosine similarity.

Exact duplicates are collapsed first. Cell (hash bucket) sizes are then computed from keys alone, so a vector is
shuffled only to cells that it shares with others. Skewed cells are split into tiles of bounded size. Pairs are never
shuffled: each task emits a degree per vector, plus one edge per vector that preserves connectivity.

A very large cluster of near-duplicates would still take quadratic time. However, by the triangle inequality, all
vectors within half the threshold angle of a centroid match each other. The centroids of dense cells therefore define
cliques, whose internal edges are counted from the clique size. Only their edges to other vectors need a search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.batches import to_record_batches, iter_sorted_groups
from ordermart.llm.lattice import LatticeHash, probes_home_cell
from ordermart.llm.tables import stored
from ordermart.operators.components import connected_components
from ordermart.settings import SHUFFLE_PARTITIONS

_HASH_BATCH_SIZE = 1024
_MAX_CLIQUES = 1024
_TILE_KEY = ("cell", "tile", "table", "label", "dimensions")
_EDGE_SCHEMA = pa.schema(dict.fromkeys(["node", "links", "root"], pa.int64()))


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.98,
    probes: int = 3,
    tile_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Two rows match if they have the same label and
    dimension and their double-precision cosine similarity is at least ``min_cosine``. A pair at the threshold is
    found with probability ``recall`` and closer pairs with higher probability. There are no false positives.
    ``component_id`` is the smallest id in the connected component, and the row with that id is marked ``kept``.

    A row never matches if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Duplicate rows count as separate vectors that match each other. Rows with a null id can also match, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1.")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_usable = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    rows = vectors.select(
        "vec_id",
        "embedding",
        "label",
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
    )
    deduplicated = (
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    nodes = stored(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    lsh = LatticeHash.designed(min_cosine, recall, nodes.count(), probes, seed)
    clique = _assign_clique(_find_dense_centroids(nodes, lsh, tile_size), min_cosine)
    hashed = stored(
        nodes.withColumns({"cells": _map_embeddings(lsh.cells), "clique": clique})
    )
    tiles = _assign_tiles(hashed, probes + 1, tile_size).repartition(
        SHUFFLE_PARTITIONS.of(rows), "cell", "tile"
    )
    verify = partial(_verify_candidates, min_cosine=min_cosine)
    tile_edges = tiles.sortWithinPartitions(*_TILE_KEY).mapInArrow(
        verify, from_arrow_schema(_EDGE_SCHEMA)
    )
    edges = stored(tile_edges.unionByName(_build_clique_edges(hashed)))

    components = connected_components(
        edges.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched = stored(
        nodes.select("node", "first_id").join(components, "node").join(degrees, "node")
    )
    representatives = stored(
        matched.groupBy("component").agg(F.min("first_id").alias("leader"))
    )
    results = nodes.join(
        matched.drop("first_id").join(representatives, "component"), "node", "left"
    )

    duplicates = results.where((F.col("copies") > 1) | F.isnotnull("links"))
    joined = rows.where("usable").join(duplicates, ["label", "embedding"], "left")
    component_id = F.coalesce("leader", "first_id", "vec_id")
    return joined.unionByName(
        rows.where(~F.col("usable")), allowMissingColumns=True
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.cast("bigint").alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _map_embeddings(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Map each ``embedding`` to an integer array. ``func`` receives batches of unit vectors of equal dimension."""

    @F.arrow_udf("array<bigint>")
    def apply(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        order = np.argsort(dims, kind="stable")
        splits = {
            *(np.flatnonzero(np.diff(dims[order])) + 1),
            *range(_HASH_BATCH_SIZE, len(order), _HASH_BATCH_SIZE),
        }
        chunks = [
            func(_normalise_vectors(embeddings.take(indices)))
            for indices in np.split(order, sorted(splits))
        ]
        results = np.concatenate(chunks)[np.argsort(order)]
        return pa.ListArray.from_arrays(
            np.arange(len(results) + 1) * results[0].size, results.ravel()
        )

    return apply("embedding")


def _find_dense_centroids(
    nodes: DataFrame, lsh: LatticeHash, min_size: int
) -> list[np.ndarray]:
    """Return the unit centroids of the largest home cells in the first hash table, largest first.

    Cells beyond the ``_MAX_CLIQUES`` limit fall back to pairwise search.
    """
    home_cell = F.xxhash64(
        "label",
        F.size("embedding"),
        _map_embeddings(replace(lsh, tables=1, probes=0).cells),
    )
    hashed = nodes.select(home_cell.alias("cell"), "embedding")
    dense_cells = (
        hashed.groupBy("cell")
        .count()
        .where(F.col("count") > min_size)
        .orderBy(F.desc("count"), "cell")
    )
    means = {cell: [] for cell, _ in dense_cells.take(_MAX_CLIQUES)}
    values = hashed.where(F.col("cell").isin(*means)).select(
        "cell", F.posexplode("embedding").alias("place", "value")
    )
    for cell, _, mean in sorted(
        values.groupBy("cell", "place").agg(F.avg("value").cast("float")).collect()
    ):
        means[cell].append(mean)
    return [
        np.divide(mean, norm)
        for mean in means.values()
        if 0 < (norm := np.linalg.norm(mean)) < np.inf
    ]


def _assign_clique(centroids: list[np.ndarray], min_cosine: float) -> Column:
    """Return the index of the first centroid within half the threshold angle, or null if there is none.

    A small margin guards against floating-point rounding.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def match_centroid(unit_vectors: np.ndarray) -> np.ndarray:
        indices = [
            index
            for index, centroid in enumerate(centroids)
            if len(centroid) == unit_vectors.shape[1]
        ]
        candidates = np.reshape(
            [centroids[index] for index in indices], (-1, unit_vectors.shape[1])
        )
        is_close = unit_vectors @ candidates.T >= half_angle_cosine
        return np.array([*indices, -1])[
            np.column_stack([is_close, np.ones(len(unit_vectors), bool)]).argmax(axis=1)
        ]

    return F.get(F.array_remove(_map_embeddings(match_centroid), -1), 0)


def _build_clique_edges(hashed: DataFrame) -> DataFrame:
    members = hashed.where(F.isnotnull("clique"))
    cliques = stored(
        members.groupBy("label", "clique").agg(
            F.sum("copies").alias("size"), F.min("node").alias("root")
        )
    )
    degree = F.col("size") - F.col("copies")
    return members.join(cliques, ["label", "clique"]).select(
        "node", degree.alias("links"), "root"
    )


def _assign_tiles(hashed: DataFrame, width: int, tile_size: int) -> DataFrame:
    """Replicate each vector to every tile in which it is a query (``seeks``), a candidate (``hosts``) or both.

    Each vector probes ``width`` cells per hash table. It is a query in all of them and a candidate in its home cell.
    Queries are hashed into row blocks and candidates into column blocks, so each pair lands in exactly one tile of
    the cell. Members of the cell's first clique get separate blocks with negative indices, which are never paired
    with each other.
    """
    probes = hashed.select(
        "node", "clique", "label", F.posexplode("cells").alias("slot", "key")
    ).select(
        "node",
        "clique",
        "slot",
        F.xxhash64("label", "key").alias("cell"),
        F.expr(f"slot % {width} = 0 AS is_home"),
    )
    counts = probes.groupBy("cell", "clique").agg(
        F.count("*").alias("rows"), F.count_if("is_home").alias("columns")
    )
    aggregates = [F.min("clique").alias("first"), F.sum("rows").alias("visitors")]
    for axis in ("rows", "columns"):
        clique_size = F.coalesce(F.min_by(axis, "clique"), F.lit(0))
        aggregates.append(F.ceil(clique_size / tile_size).alias(f"clique_{axis}"))
        aggregates.append(F.ceil((F.sum(axis) - clique_size) / tile_size).alias(axis))
    grids = (
        counts.groupBy("cell")
        .agg(*aggregates)
        .where("visitors > 1 AND rows > 0 AND columns + clique_columns > 0")
    )

    in_clique = F.coalesce(F.col("clique") == F.col("first"), F.lit(False))

    def assign_block(axis: str) -> Column:
        block = F.pmod(
            F.xxhash64("node"),
            F.when(in_clique, F.col(f"clique_{axis}")).otherwise(F.col(axis)),
        )
        return F.when(in_clique, -1 - block).otherwise(block)

    def get_paired_blocks(axis: str) -> Column:
        blocks = F.sequence(
            F.when(in_clique, 0).otherwise(-F.col(f"clique_{axis}")), F.col(axis)
        )
        return F.array_remove(blocks, F.col(axis))

    def encode_tile_id(row: Column, column: Column) -> Column:
        return F.shiftleft(row, 32) + column

    row_tiles = F.transform(
        get_paired_blocks("columns"),
        lambda column: encode_tile_id(F.col("row"), column),
    )
    col_tiles = F.transform(
        get_paired_blocks("rows"), lambda row: encode_tile_id(row, F.col("column"))
    )
    tile_row = F.shiftright(F.col("tile") + 2**31, 32)
    table = F.floor(F.col("slot") / width).cast("int")
    return (
        probes.join(stored(grids), "cell")
        .join(hashed.drop("clique"), "node")
        .withColumns(
            {
                "row": assign_block("rows"),
                "column": F.when(F.col("is_home"), assign_block("columns")),
            }
        )
        .withColumn(
            "tile",
            F.explode(
                F.when(F.col("is_home"), F.array_union(row_tiles, col_tiles)).otherwise(
                    row_tiles
                )
            ),
        )
        .select(
            *("cell", "tile", "node", "copies", "embedding"),
            F.coalesce("clique", -1 - F.col("node")).alias("clique"),
            table.alias("table"),
            F.col("label").cast("string"),
            F.size("embedding").alias("dimensions"),
            F.slice("cells", 1, (table + 1) * width).alias("cells"),
            (tile_row == F.col("row")).alias("seeks"),
            encode_tile_id(tile_row, F.col("column"))
            .eqNullSafe(F.col("tile"))
            .alias("hosts"),
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for tile in iter_sorted_groups(batches, *_TILE_KEY)
        for row in _find_tile_edges(tile, min_cosine)
    )
    return to_record_batches(rows, _EDGE_SCHEMA)


def _find_tile_edges(tile: pa.RecordBatch, min_cosine: float) -> list[list[int]]:
    """Return ``[node, degree, component root]`` for each matched vector, computed within the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _normalise_vectors(tile["embedding"])
    queries, candidates = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("seeks", "hosts")
    )
    src, dst = np.nonzero(vectors[queries] @ vectors[candidates].T >= min_cosine)
    src, dst = queries[src], candidates[dst]

    # Deduplicate pairs: count each only in the first hash table where it collides, and in one direction.
    num_tables = tile["table"][0].as_py() + 1
    *previous_tables, current = (
        tile["cells"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), num_tables, -1)
        .swapaxes(0, 1)
    )
    cliques = tile["clique"].to_numpy()
    mask = (cliques[src] != cliques[dst]) & (
        (nodes[src] < nodes[dst]) | ~probes_home_cell(current[dst], current[src])
    )
    src, dst = src[mask], dst[mask]
    while len(src) and previous_tables:
        cells = previous_tables.pop()
        mask = ~(
            probes_home_cell(cells[src], cells[dst])
            | probes_home_cell(cells[dst], cells[src])
        )
        src, dst = src[mask], dst[mask]
    if not len(src):
        return []

    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.column_stack([nodes, degrees.astype(np.int64), nodes[roots]])[
        degrees > 0
    ].tolist()


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension. Max-abs scaling is applied first to avoid overflow and underflow."""
    matrix = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
