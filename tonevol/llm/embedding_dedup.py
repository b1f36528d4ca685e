"""Cluster near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean distance threshold
epsilon, and orthogonal projection never increases distances. Vectors are sorted by cell in a grid
of width epsilon over the leading principal axes. Intervals of the sorted vectors are then joined
recursively, pruning pairs whose bounding boxes are more than epsilon apart. Spark prunes down to
block pairs, and each task continues down to leaf intervals. There, one product of low-dimensional
sketches gives an upper bound on the cosines, and full vectors are compared only if that bound
meets the threshold.

The join is exact, but pruning depends on the data: vectors spread evenly over many dimensions
occupy few cells on any axis, which makes the cost quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.llm.batches import sum_batch_matrices, vector_digest
from tonevol.llm.components import with_component
from tonevol.llm.partitioning import with_global_rank, salted_join, saved

MIN_COSINE = 0.95
GRID_AXES = 8
# PCA uses at most this many leading dimensions. The join is exact for any choice of axes.
MAX_AXIS_WIDTH = 4_096
# Maximum number of vector elements per block. Each task holds two blocks.
BLOCK_VALUES = 2**22
LEAF_ROWS = 256
FAN_OUT = 16
# Target distance between typical sketches, in epsilons, and the minimum number of sketch axes.
SKETCH_SPREAD, MIN_SKETCH_AXES = 2.5, 23
# Tolerance that prevents rounding errors from pruning a pair exactly at the threshold.
MARGIN = 1e-6


@dataclass(frozen=True)
class Grid:
    """Orthonormal ``axes``, one per column, and the cosine threshold that determines the cell width."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between unit vectors that meet the cosine threshold."""
        return math.sqrt(2 - 2 * self.min_cosine) + MARGIN


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return zero-padded rows, each scaled by a power of two to avoid overflow when squared."""
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(axes)] @ axes


def _compute_moments(width: int, leading: int, batch: pa.RecordBatch) -> np.ndarray:
    unit_vectors = _normalize_rows(_to_scaled_matrix(batch["vector"], width))[
        :, :leading
    ]
    return np.vstack([unit_vectors.sum(axis=0), unit_vectors.T @ unit_vectors])


def _compute_principal_axes(
    vectors: DataFrame, count: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variances in descending order and their principal axes as columns."""
    leading = min(width, count, MAX_AXIS_WIDTH)
    sums = sum_batch_matrices(
        vectors.select("vector"),
        partial(_compute_moments, width, leading),
        (leading + 1, leading),
    )
    moments = sums / count
    variances, axes = np.linalg.eigh(moments[1:] - np.outer(moments[0], moments[0]))
    return variances[::-1], axes[:, ::-1]


def choose_sketch_width(variances: np.ndarray, epsilon: float) -> int:
    """Return the number of leading axes needed to prune nearly all unrelated vector pairs."""
    below_target = 2 * variances.cumsum() < (SKETCH_SPREAD * epsilon) ** 2
    return max(int(below_target.sum()) + 1, MIN_SKETCH_AXES)


def sketch_vectors(
    unit_vectors: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return low-dimensional float32 sketches and the rounding tolerance for their dot products.

    A sketch holds a vector's projection onto the axes and the norm of its residual. The dot product
    of two sketches is an upper bound on the cosine, reached when the residuals are parallel.
    """
    projections = _project_onto_axes(unit_vectors, axes)
    residual_norms = np.sqrt(np.maximum(1 - np.square(projections).sum(axis=1), 0))
    sketches = np.column_stack([projections, residual_norms]).astype(np.float32)
    return sketches, MARGIN + sketches.shape[1] * float(np.finfo(np.float32).eps)


def _with_grid_rank(vectors: DataFrame, width: int, grid: Grid) -> DataFrame:
    """Add each vector's projected ``point`` and its global ``rank`` in grid cell order."""

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = _project_onto_axes(
            _normalize_rows(_to_scaled_matrix(batch, width)), grid.axes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * points.shape[1], points.ravel()
        )

    cells = F.transform("point", lambda value: F.floor(value / grid.epsilon))
    return with_global_rank(
        vectors.withColumn("point", project("vector")),
        [cells, F.col("point"), F.col("digest")],
    )


def rows_per_block(
    count: int, width: int, cores: int, block_values: int = BLOCK_VALUES
) -> int:
    """Return the largest block size that fits in a task and still gives every core a block pair.

    A block is shuffled once per block it is paired with, so fewer blocks mean less replication.
    """
    num_blocks = math.ceil(math.sqrt(2 * cores))
    return max(1, min(block_values // width, math.ceil(count / num_blocks)))


def find_candidate_block_pairs(
    points: DataFrame, num_blocks: int, grid: Grid
) -> DataFrame:
    """Return the block pairs ``left`` <= ``right`` whose bounding boxes are within epsilon."""
    axes = range(grid.axes.shape[1])

    def bounding_box_aggs(low_col: str, high_col: str) -> list[Column]:
        return [
            F.array(*[F.min(F.col(low_col)[axis]) for axis in axes]).alias("low"),
            F.array(*[F.max(F.col(high_col)[axis]) for axis in axes]).alias("high"),
        ]

    def axis_gap(axis: int) -> Column:
        left = F.col("left_box")
        right = F.col("right_box")
        return F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0.0),
        )

    block_boxes = saved(
        points.groupBy("block").agg(*bounding_box_aggs("point", "point"))
    )
    spans = [1]
    while spans[-1] * FAN_OUT < num_blocks:
        spans.append(spans[-1] * FAN_OUT)
    pairs = points.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    for span in reversed(spans):
        intervals = block_boxes.groupBy(
            F.floor(F.col("block") / span).alias("interval")
        )
        boxes = intervals.agg(F.struct(*bounding_box_aggs("low", "high")))
        for side in ("left", "right"):
            children = F.explode(
                F.sequence(F.col(side) * FAN_OUT, F.col(side) * FAN_OUT + FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"{side}_box"), side
            )
        is_close = sum(axis_gap(axis) ** 2 for axis in axes) <= grid.epsilon**2
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_close).select(
            "left", "right"
        )
    return pairs


def find_candidate_interval_pairs(
    points: np.ndarray,
    left: slice,
    right: slice,
    epsilon: float,
    leaf_rows: int = LEAF_ROWS,
) -> Iterator[tuple[slice, slice]]:
    """Bisect two identical or disjoint intervals into leaf pairs, pruning by bounding box distance."""

    @cache
    def get_bounds(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

    def split_interval(interval: slice) -> list[slice]:
        start, stop = interval.start, interval.stop
        middle = (start + stop) // 2
        return (
            [slice(start, middle), slice(middle, stop)]
            if stop - start > leaf_rows
            else [interval]
        )

    def find_leaf_pairs(lhs: slice, rhs: slice) -> Iterator[tuple[slice, slice]]:
        (lhs_low, lhs_high), (rhs_low, rhs_high) = get_bounds(
            lhs.start, lhs.stop
        ), get_bounds(rhs.start, rhs.stop)
        gaps = np.maximum(np.maximum(lhs_low - rhs_high, rhs_low - lhs_high), 0)
        if gaps @ gaps > epsilon**2:
            return
        child_pairs = [
            (a, b)
            for a in split_interval(lhs)
            for b in split_interval(rhs)
            if a.start <= b.start
        ]
        if len(child_pairs) == 1:
            yield lhs, rhs
        else:
            for pair in child_pairs:
                yield from find_leaf_pairs(*pair)

    return find_leaf_pairs(left, right)


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each edge's endpoints in place, with full path compression."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _join_blocks(grid: Grid, sketch_axes: np.ndarray, rows: pa.Table) -> pa.Table:
    """Join two blocks, or self-join one, returning link counts and a spanning forest instead of all pairs."""
    rows = rows.sort_by("rank")
    ranks, blocks, nodes, copies = (
        rows[name].to_numpy() for name in ("rank", "block", "node", "copies")
    )
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = _to_scaled_matrix(rows["vector"], max(lengths.max(), len(grid.axes)))
    unit_vectors = _normalize_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    sketches, tolerance = sketch_vectors(unit_vectors, sketch_axes)
    right_start = int(np.searchsorted(blocks, blocks[-1]))
    left = slice(0, right_start or len(rows))
    right = slice(right_start, len(rows))

    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for lhs, rhs in find_candidate_interval_pairs(
        _project_onto_axes(unit_vectors, grid.axes), left, right, grid.epsilon
    ):
        if (sketches[lhs] @ sketches[rhs].T).max() < grid.min_cosine - tolerance:
            continue
        cosines = vectors[lhs] @ vectors[rhs].T / np.outer(norms[lhs], norms[rhs])
        is_match = (cosines >= grid.min_cosine) & (lengths[lhs, None] == lengths[rhs])
        is_match &= ranks[lhs, None] < ranks[rhs]
        link_counts[lhs] += is_match @ copies[rhs]
        link_counts[rhs] += copies[lhs] @ is_match
        src, dst = is_match.nonzero()
        _union_components(roots, src + lhs.start, dst + rhs.start)
    return pa.table(
        {"rank": ranks, "links": link_counts, "node": nodes, "other": nodes[roots]}
    ).filter(link_counts > 0)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _self_join(
    vectors: DataFrame,
    count: int,
    width: int,
    min_cosine: float,
    num_axes: int,
    block_values: int,
) -> DataFrame:
    """Return edges from ``node`` to ``other``, with the vector's ``digest`` and a partial ``links`` count."""
    variances, principal_axes = _compute_principal_axes(vectors, count, width)
    grid = Grid(principal_axes[:, :num_axes].copy(), min_cosine)
    sketch_axes = principal_axes[
        :, : choose_sketch_width(variances, grid.epsilon)
    ].copy()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = rows_per_block(count, width, cores, block_values)
    ranked = _with_grid_rank(vectors, width, grid).withColumn(
        "block", F.floor(F.col("rank") / block_rows)
    )

    pairs = find_candidate_block_pairs(ranked, math.ceil(count / block_rows), grid)
    block_assignments = saved(
        pairs.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    )
    grouped_by_pair = (
        ranked.drop("digest", "point")
        .join(block_assignments, "block")
        .groupBy("left", "right")
    )
    schema = "rank long, links long, node long, other long"
    edges = saved(
        grouped_by_pair.applyInArrow(
            lambda table: _join_blocks(grid, sketch_axes, table), schema
        )
    )
    return edges.join(ranked.select("rank", "digest"), "rank").drop("rank")


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    num_axes: int = GRID_AXES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Link and cluster vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it is the component's
    representative). Identical vectors are deduplicated before the join, and tasks return counts and
    spanning forests instead of all pairs.

    A row has no matches if its id is null, or if its ``embedding`` is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions never match. Widely different
    dimensions are joined separately, so an oversized vector adds no cost for the others. Duplicate
    rows match each other, and rows with the same id share a component. Other columns are ignored,
    and empty input produces empty output.
    """
    vector = F.col("embedding")
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.when(
            F.isnotnull("vec_id") & _is_finite_nonzero(vector), vector_digest(vector)
        ).alias("digest"),
    )
    grouped_by_digest = hashed.filter(F.isnotnull("digest")).groupBy("digest")
    distinct_vectors = saved(
        grouped_by_digest.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    # There are at most 32 buckets, and padding within a bucket less than doubles a vector's size.
    size_bucket = F.ceil(F.log2(F.size("vector")))
    bucket_stats = distinct_vectors.groupBy(size_bucket).agg(
        F.count("*").alias("vectors"), F.max(F.size("vector"))
    )
    edges = distinct_vectors.selectExpr(
        "digest", "node", "copies - 1 AS links", "node AS other"
    )
    for bucket_id, count, width in bucket_stats.filter("vectors > 1").collect():
        bucket_vectors = distinct_vectors.filter(size_bucket == bucket_id)
        edges = edges.unionByName(
            _self_join(bucket_vectors, count, width, min_cosine, num_axes, block_values)
        )

    components = with_component(
        edges.groupBy("digest", "node").agg(F.sum("links").alias("n_links")), edges
    )
    members = salted_join(
        saved(hashed.drop("vector")), components, "digest", "vec_id", "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return members.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
