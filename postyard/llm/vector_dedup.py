"""Near-duplicate embedding detection with an exact, pivot-partitioned range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
vector is assigned to the cell of its nearest pivot (its ``home`` cell) and replicated to cells
where the triangle inequality cannot rule out a match. The cells are then joined independently, and
each pair is compared in at most one of them.
"""

from __future__ import annotations

from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from postyard.operators.components import connected_components, merge_component_labels
from postyard.operators.skew import (
    TwoPhaseAggregate,
    LookupTable,
    salted_join,
    with_group_aggregates,
)
from postyard.session import write_scratch_table
from postyard.workers import Batches, map_batches, rebatch

# Tolerance added to distance bounds so that rounding errors never drop a matching pair.
_EPSILON = 1e-6
_CANDIDATES_PER_PIVOT = 4
_BATCH_BYTES = 1 << 19
_TILE_RESULT_SCHEMA = "point long, root long, links long"

_VALID_VECTOR_FILTER = """label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    max_pivots: int = 1024,
    tile_rows: int = 2048,
) -> DataFrame:
    """Match vectors within each ``label`` whose ``embedding`` similarity reaches ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of direct matches),
    ``component_id`` (the smallest id in its connected component) and ``kept``. A vector has no
    matches if its label is null, or if it is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never match. Duplicate rows count as separate vectors, and other
    columns are ignored. To compare all vectors, give them the same label.

    Identical vectors are deduplicated before the join. A label with ``n`` vectors uses
    ``sqrt(n) / 4`` pivots, up to ``max_pivots``. Cells larger than ``tile_rows`` are split into
    tiles joined by separate tasks. Each tile emits only a match count and one edge per vector, so
    dense clusters are cheap to process and remain connected.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    key_expr = (
        "struct(xxhash64(0, label, embedding) AS a, xxhash64(1, label, embedding) AS b)"
    )
    keyed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "embedding",
        f"if({_VALID_VECTOR_FILTER}, {key_expr}, NULL) AS key",
    )
    points = write_scratch_table(
        keyed_vectors.where("key IS NOT NULL")
        .groupBy("key", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .selectExpr(
            "*", "size(embedding) AS width", "monotonically_increasing_id() AS point"
        )
    )
    partitioned_points = _partition_points(points, sqrt(2 - 2 * min_cosine), max_pivots)
    matches = write_scratch_table(
        _build_tiles(partitioned_points, tile_rows)
        .groupBy("space", "cell", "left_block", "right_block")
        .applyInArrow(lambda tile: _join_tile(tile, min_cosine), _TILE_RESULT_SCHEMA)
    )

    components = connected_components(
        matches.selectExpr("root AS source", "point AS target")
    )
    matched_points = (
        points.select("key", "point", "copies", "first_id")
        .join(
            matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(components.select("node AS point", "component").hinted(), "point", "left")
        .withColumn("component", coalesce("component", "point"))
        .withColumn("n_links", expr("ifnull(links, 0) + copies - 1"))
        .where("n_links > 0")
    )
    with_min_id = with_group_aggregates(
        matched_points,
        ["component"],
        ["point"],
        smallest=TwoPhaseAggregate("min", "first_id"),
    )
    results_by_key = with_min_id.select("key", "n_links", "smallest")
    return (
        salted_join(
            keyed_vectors.select("vec_id", "key"),
            results_by_key,
            ["key"],
            ["vec_id"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "ifnull(n_links, 0) n_links",
            "ifnull(smallest, vec_id) component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _partition_points(points: DataFrame, radius: float, max_pivots: int) -> DataFrame:
    """Assign each point its ``home`` and ``cells`` in the ``space`` for its label and dimension."""
    spaces = LookupTable.of(
        points.groupBy("label", "width")
        .agg(F.min("point").alias("space"), count("*").alias("points"))
        .where("points > 1")
        .selectExpr("*", f"least(ceil(sqrt(points) / 4), {max_pivots}) AS pivots"),
        pivots="ifnull(max(pivots), 0)",
    )
    num_pivots = spaces.measures["pivots"]
    sample = (
        points.orderBy("key")
        .select("embedding")
        .limit(num_pivots * _CANDIDATES_PER_PIVOT)
    )
    pivots = _select_pivots(
        [np.array(row.embedding, float) for row in sample.collect()], num_pivots
    )
    with_space = spaces.join_to(points, ["label", "width"], spread_by=["point"])
    with_space = with_space.select(
        "space", "point", "copies", "embedding", "width", "pivots"
    )
    schema = with_space.selectExpr(
        "*", "0L AS home", "array(bigint(NULL)) AS cells"
    ).schema
    return write_scratch_table(
        map_batches(with_space, partial(_assign_cells, pivots, radius), schema)
    )


def _resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    padding = [(0, 0)] * (vectors.ndim - 1) + [(0, max(0, dim - vectors.shape[-1]))]
    return np.pad(vectors, padding)[..., :dim]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Pre-scaling by a power of two is exact and avoids overflow or underflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _extract_unit_vectors(rows: pa.Table) -> np.ndarray:
    return _l2_normalise(
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _select_pivots(candidates: list[np.ndarray], num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so every prefix is also well separated."""
    if not candidates:
        return np.zeros((0, 0))
    dim = max(map(len, candidates))
    vectors = _l2_normalise(
        np.array([_resize_vectors(vector, dim) for vector in candidates])
    )
    pivot_indices = []
    max_similarity = np.full(len(vectors), -np.inf)
    for _ in range(num_pivots):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, vectors @ vectors[pivot_indices[-1]]
        )
    return vectors[pivot_indices]


def _assign_cells(pivots: np.ndarray, radius: float, batches: Batches) -> Batches:
    for table in rebatch(batches, _BATCH_BYTES):
        shapes = np.column_stack(
            [table["pivots"].to_numpy(), table["width"].to_numpy()]
        )
        for num_pivots, dim in np.unique(shapes, axis=0):
            rows = table.filter((shapes == (num_pivots, dim)).all(axis=1))
            home, membership = _compute_cell_membership(
                _extract_unit_vectors(rows),
                _resize_vectors(pivots[:num_pivots], dim),
                radius,
            )
            offsets = np.append(0, np.cumsum(membership.sum(axis=1))).astype(np.int32)
            cells = pa.ListArray.from_arrays(offsets, np.nonzero(membership)[1].copy())
            yield from rows.append_column("home", [home]).append_column(
                "cells", cells
            ).to_batches()


def _compute_cell_membership(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a boolean mask of all the cells it is assigned to."""
    distances = _pairwise_distances(vectors, pivots)
    home = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    # Triangle inequality: another cell is at least half the difference in pivot distances away.
    in_range = (distances - min_distance) / 2 <= radius + _EPSILON
    # In Euclidean space, that cell also lies beyond the hyperplane bisecting the two pivots.
    pivot_separation = _pairwise_distances(pivots[home], pivots)
    in_range &= (
        distances**2 - min_distance**2 <= 2 * pivot_separation * radius + _EPSILON
    )
    # Replicate in only one direction per pair of cells, alternating by parity to balance the load.
    cell_offset = np.arange(len(pivots)) - home[:, None]
    accepts_replica = (cell_offset > 0) == (cell_offset % 2 == 0)
    return home, (cell_offset == 0) | (in_range & accepts_replica)


def _build_tiles(partitioned_points: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell into home then replica blocks and pair them, except replica with replica."""
    assignments = partitioned_points.selectExpr("*", "explode(cells) AS cell")
    block_counts = LookupTable.of(
        assignments.groupBy("space", "cell")
        .agg(
            expr(f"int(ceil(count_if(cell = home) / {tile_rows})) AS homes"),
            expr(f"int(ceil(count_if(cell != home) / {tile_rows})) AS guests"),
        )
        .where("homes > 0")
    )
    block_expr = "if(cell = home, pmod(hash(point), homes), homes + pmod(hash(point), guests)) AS block"
    other_block_expr = (
        "explode(sequence(0, homes - 1 + if(cell = home, guests, 0))) AS other"
    )
    return (
        block_counts.join_to(assignments, ["space", "cell"], spread_by=["point"])
        .selectExpr("*", block_expr, other_block_expr)
        .selectExpr(
            "space",
            "cell",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
            "block",
            "point",
            "copies",
            "embedding",
        )
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _extract_unit_vectors(tile)
    block_ids, point_ids, copies = (
        tile[name].to_numpy() for name in ("block", "point", "copies")
    )
    block_pair = [tile[name][0].as_py() for name in ("left_block", "right_block")]
    left, right = (np.flatnonzero(block_ids == block_id) for block_id in block_pair)
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_vectors = vectors[right].T
    for chunk in np.array_split(left, 1 + len(left) // 256):
        is_match = vectors[chunk] @ right_vectors >= min_cosine
        if block_pair[0] == block_pair[1]:
            is_match &= chunk[:, None] < right
        row, column = np.nonzero(is_match)
        src, dst = chunk[row], right[column]
        np.add.at(match_counts, src, copies[dst])
        np.add.at(match_counts, dst, copies[src])
        roots = merge_component_labels(roots, src, dst)
    return pa.table(
        {"point": point_ids, "root": point_ids[roots], "links": match_counts}
    ).filter(match_counts > 0)
