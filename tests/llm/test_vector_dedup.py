"""Tests for the embedding range join against brute-force pairwise cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from postyard.llm.vector_dedup import (
    _compute_cell_membership,
    find_near_duplicate_vectors,
)
from tests.comparing import values
from tests.llm.samples import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_search(rows: list[tuple], min_cosine: float) -> list[tuple]:
    vectors = np.array([row[1] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    adjacency = (vectors @ vectors.T >= min_cosine) & (labels[:, None] == labels)
    component_ids = np.arange(len(rows))
    while (
        (next_ids := np.where(adjacency, component_ids, len(rows)).min(axis=1))
        < component_ids
    ).any():
        component_ids = next_ids
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(rows))
    ]


def generate_vectors(dimensions: int) -> list[tuple]:
    """Generate randomly oriented vectors, a dense cluster and duplicates of one cluster member."""
    rng = np.random.default_rng(dimensions)
    cluster = 1 + 0.13 * rng.standard_normal((250, dimensions))
    vectors = [*rng.standard_normal((500, dimensions)), *cluster, *[cluster[0]] * 300]
    return [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(3, 2048), (4, 16), (64, 64)])
def test_neighbour_counts_and_components_match_brute_force(
    spark, dimensions, tile_rows
):
    rows = generate_vectors(dimensions)
    result_df = find_near_duplicate_vectors(
        table(spark, rows, VECTOR_SCHEMA), 0.98, tile_rows=tile_rows
    )
    assert values(result_df, *result_df.columns) == brute_force_search(rows, 0.98)


@pytest.mark.usefixtures("no_broadcast")
def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [inf, 1]] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1, 0], 0),
        (23, [1, 1], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
        (31, [1e-300, 1e-300], 0),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*rows, (None, [2, 2], 0)], VECTOR_SCHEMA)
    )
    expected_duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert (
        values(result_df, *result_df.columns)
        == expected_singletons + expected_duplicates
    )


def test_replicates_only_vectors_near_cell_boundary():
    angles = np.radians([5, 44, 46, 85])
    primary_cells, membership = _compute_cell_membership(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.eye(2), 0.2
    )
    assert primary_cells.tolist() == [0, 0, 1, 1]
    assert membership.sum(axis=1).tolist() == [1, 1, 2, 1]
