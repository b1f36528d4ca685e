"""Test the grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tonevol.llm.embedding_dedup import (
    BLOCK_VALUES,
    Grid,
    find_candidate_block_pairs,
    find_candidate_interval_pairs,
    near_duplicate_vectors,
    rows_per_block,
    choose_sketch_width,
    sketch_vectors,
)


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_near_duplicates(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]


@pytest.mark.parametrize(("width", "block_rows"), [(4, 25), (48, 600)])
def test_neighbour_counts_and_components_match_brute_force(spark, width, block_rows):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(120, width))
    near_threshold = centres.repeat(4, axis=0) + rng.normal(size=(480, width)) * 0.23
    dense_cluster = centres[0] + rng.normal(size=(300, width)) * 0.01
    vectors = rng.permutation(
        np.vstack([near_threshold, dense_cluster, centres[[1] * 200], centres[:9] * 3])
    )
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        block_values=width * block_rows,
    )
    assert sorted(result.collect()) == brute_force_near_duplicates(vectors)


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    axis = [1.0, 0.0, 0.0, 0.0, 0.0]
    at_threshold = [19.0, 6.0, 1.0, 1.0, 1.0]
    rows = [
        *enumerate(invalid),
        (10, axis),
        (11, at_threshold),
        (12, [19.0, -6.0, -1.0, -1.0, -1.000001]),
        (13, axis[:4]),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, axis),
    ]
    assert near_duplicate_vectors(create_embeddings_df(spark, rows)).orderBy(
        "vec_id"
    ).collect() == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(len(invalid))],
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 0, 12, True),
        (13, 0, 13, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
    ]


def test_oversized_vectors_are_joined_separately_by_dimension(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 3))
    oversized = [[1.0] * 100_000, [2.0] * 100_000, [1.0] * 99_999, [1.0] * 300_000]
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist() + oversized))
    )
    expected_oversized = [
        (200, 1, 200, True),
        (201, 1, 200, False),
        (202, 0, 202, True),
        (203, 0, 203, True),
    ]
    assert (
        sorted(result.collect())
        == brute_force_near_duplicates(vectors) + expected_oversized
    )


@pytest.mark.parametrize("cores", [1, 8, 4_000])
def test_block_size_uses_all_cores_and_respects_task_limit(cores):
    blocks = math.ceil(100_000 / rows_per_block(100_000, 64, cores))
    assert cores <= blocks * (blocks + 1) / 2 <= 3 * cores
    assert (
        0.99 * BLOCK_VALUES < 768 * rows_per_block(10**10, 768, cores) <= BLOCK_VALUES
    )
    assert rows_per_block(0, 64, cores) == 1


def test_distant_blocks_and_intervals_are_pruned(spark):
    grid = Grid(np.eye(1), 0.95)
    points = spark.range(300).select(
        F.col("id").alias("block"), F.array(F.col("id") * 0.2).alias("point")
    )
    neighbours = [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert sorted(find_candidate_block_pairs(points, 300, grid).collect()) == neighbours
    full_range = slice(0, 300)
    leaf_pairs = find_candidate_interval_pairs(
        np.arange(300)[:, None] * 0.2, full_range, full_range, grid.epsilon, leaf_rows=1
    )
    assert sorted((left.start, right.start) for left, right in leaf_pairs) == neighbours


@pytest.mark.parametrize("width", [64, 768])
def test_sketches_prune_unrelated_vectors_without_false_negatives(width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(400, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sketch_width = choose_sketch_width(
        np.full(width, 1 / width), Grid(np.eye(1), 0.95).epsilon
    )
    sketches, rounding_error = sketch_vectors(
        unit_vectors, np.linalg.qr(rng.normal(size=(width, sketch_width))).Q
    )
    bounds = (sketches @ sketches.T).astype(float) + rounding_error
    assert sketch_width < width / 2
    assert (bounds >= unit_vectors @ unit_vectors.T).all()
    assert np.array_equal(bounds >= 0.95, np.eye(400, dtype=bool))
