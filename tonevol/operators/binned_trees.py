"""Gradient boosting with log loss (Friedman 2001) over cached columnar blocks of binned rows.

All rows are cached on the executors. For each tree level, one shuffle-free job aggregates residuals
by node, feature and bin, and the driver selects splits from these histograms. Rows are sampled by
key hash and residuals are summed as fixed-point integers, so a model does not depend on row order,
partitioning or storage layout. Models trained on the same rows grow in lockstep and share the blocks
and the jobs.

Market-wide features have the same value for every ticker on a given day. Rows are sorted by these
features, which are then run-length encoded: stored and aggregated once per run of rows that match
on all of them.

Fitted trees are scored with bitmask lookup tables instead of node-by-node traversal. The tables map
a row's bins to its reachable leaves, for several trees at once, and intersecting the masks gives
the row's leaf (Lucchese et al. 2015).
"""

import gc
import json
import math
import operator
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial, reduce
from itertools import chain, islice
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.operators.direction import LABEL
from tonevol.runtime import application_folder
from tonevol.sources.storage import Location

if TYPE_CHECKING:
    from tonevol.operators.boosting import Boosting

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_BITS = 5
BINS = 2**BIN_BITS
# Bin edges are quantiles of a sample of about this many rows. Binning and training then use all rows.
BIN_EDGE_SAMPLE_ROWS = 50_000
# Rows per task: enough to amortize task startup, and few enough to cache as a single partition.
MIN_TASK_ROWS, MAX_TASK_ROWS = 500_000, 5_000_000
# How often the cached log odds are updated and checkpointed. The latter must be a multiple of the former.
TREES_PER_UPDATE, TREES_PER_CHECKPOINT = 5, 50
# A task sorts up to SORTED_ROWS at a time and splits them into blocks.
BLOCK_ROWS, SORTED_ROWS = 64_000, 1_024_000
# A row's weight packs its count (ROW_TICKS) and its fixed-point residual (in ticks) into one integer.
# Both sums fit exactly in 64 bits for up to BLOCKS_PER_SUM blocks.
BLOCKS_PER_SUM = 32
TICKS_PER_UNIT = 2**20
ROW_TICKS = 2**42
# Features are aggregated several at a time in grids (joint histograms) whose marginals are the
# per-feature histograms. A grid's cell count over all nodes of a level is capped to fit the CPU cache.
MAX_GRID_FEATURES, MAX_GRID_CELLS = 3, 2**17
# A feature is run-length encoded if its bin changes on less than this fraction of rows, in date order.
MAX_CHANGE_SHARE = 0.25
# A lookup table entry has one bit per leaf. Trees with more leaves than this fall back to traversal.
MAX_TABLE_LEAVES = 16
# Number of trees per lookup table when scoring a fitted model.
TREES_PER_TABLE = 16
# A de Bruijn sequence: multiplying it by each of the 16 single-bit masks gives distinct top four bits.
DE_BRUIJN = 0x09AF
# Every level waits for the largest task, so rows are shuffled in chunks much smaller than a block to limit skew.
CHUNK_ROWS = 2_000
# Importing NumPy, pandas or Arrow leaves more GC-tracked objects than this; a task leaves far fewer.
MAX_SCANNED_OBJECTS = 5_000
# Upper bound on the log loss's second derivative, so a mean residual divided by it never overshoots.
MAX_CURVATURE = 0.25
# Scales the first tree's gains to match MLlib, which fits that tree to targets of half the magnitude.
FIRST_TREE_GAIN = 0.25
HASH_RANGE = 2**32

IndexedArrays = Mapping[int, np.ndarray] | np.ndarray
# A columnar batch of rows: ``labels``, key ``hashes``, each model's log ``odds``, run ``lengths``, and
# for each grid an array of ``cells`` with one entry per row or per run.
Block = dict[str, IndexedArrays]
# The (grid, axis) of each feature, with axis 0 in a cell's lowest bits. Negative grids are run-length encoded.
FeaturePositions = list[tuple[int, int]]
# For each node of each level, the split feature and the highest bin that goes to the left child.
Levels = list[list[tuple[int, int]]]
NO_SPLIT = (0, BINS - 1)


class Tree(NamedTuple):
    """A complete binary tree whose leaf values are added to the log odds."""

    levels: Levels
    leaves: list[float]


class Ensemble(NamedTuple):
    """Fitted trees, with each feature's bin ``edges`` and total split ``gains``."""

    features: list[str]
    edges: list[list[float]]
    gains: list[float]
    trees: list[Tree]

    @staticmethod
    def from_json(text: str) -> "Ensemble":
        """Deserialize an ensemble written by ``json.dumps``."""
        *metadata, trees = json.loads(text)
        return Ensemble(*metadata, [Tree(*tree) for tree in trees])


# A model's feature positions, its trees not yet in the cached log odds, the levels of the tree being
# grown, and the nodes below those levels that need histograms.
# Uses plain tuples, because a class would be pickled with each job and rebuilt in each task.
_HistogramRequest = tuple[
    FeaturePositions, list[tuple[Levels, list[float]]], Levels, list[int]
]
# Takes a block's log odds and the block, and returns the log odds after applying additional trees.
_LogOddsUpdater = Callable[[np.ndarray, Block], np.ndarray]


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between adjacent distinct values that give roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > BINS:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, BINS) * len(values) / BINS
        )
        midpoints = midpoints.take(quantile_indices, mode="clip")
    return np.unique(midpoints).tolist()


def _bin_features(
    columns: Iterable[pa.Array | pa.ChunkedArray], edges: list[list[float]]
) -> np.ndarray:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    )
    if np.isnan(values).any():
        raise ValueError("features must not be null or NaN")
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, values, strict=True)], np.uint8
    )


def _nodes(
    levels: Levels, bins: IndexedArrays, level: int = 0, node: int = 0
) -> np.ndarray:
    """Traverse from ``node`` and return each row's node index below the last level, numbered left to right."""
    if level == len(levels):
        return np.min_scalar_type(2**level).type(node)
    feature, threshold = levels[level][node]
    goes_right = (bins[feature] > threshold).view(np.uint8)
    left = _nodes(levels, bins, level + 1, 2 * node)
    if level + 1 == len(levels):
        return left + goes_right
    # Branchless arithmetic is many times faster than ``np.where``, which branches for every row.
    node_ids = _nodes(levels, bins, level + 1, 2 * node + 1)
    node_ids -= left
    node_ids *= goes_right
    node_ids += left
    return node_ids


def _add_tree_predictions(
    odds: np.ndarray, trees: Iterable[Tree], bins: IndexedArrays
) -> np.ndarray:
    """Return the log odds with each tree's predictions added."""
    for levels, leaves in trees:
        odds = odds + np.array(leaves, odds.dtype).take(
            _nodes(levels, bins), mode="wrap"
        )
    return odds


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * odds)


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``BLOCK_ROWS`` rows; the last may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= BLOCK_ROWS:
            yield table[:BLOCK_ROWS]
            table = table[BLOCK_ROWS:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_chunks(
    edges: list[list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch(batches):
        hashes, labels, *columns = table.columns
        bins = _bin_features(columns, edges)
        arrays = (
            bins,
            labels.to_numpy().astype(np.uint8),
            hashes.to_numpy().astype(np.uint32),
        )
        offsets = range(CHUNK_ROWS, len(table), CHUNK_ROWS)
        chunks = zip(*(np.split(array, offsets, axis=-1) for array in arrays))
        yield pa.record_batch({"piece": [pickle.dumps(chunk) for chunk in chunks]})


def _places(
    sorted_sample: pa.Table, edges: list[list[float]], depth: int
) -> FeaturePositions:
    """Assign each feature a grid and axis from a date-sorted sample. The layout only affects performance."""
    num_nodes = 2 ** max(depth - 2, 0)
    allowed_dims = [
        ndim
        for ndim in range(1, MAX_GRID_FEATURES + 1)
        if num_nodes * BINS**ndim <= MAX_GRID_CELLS
    ]
    places, num_row_features = [], 0
    for column, feature_edges in zip(sorted_sample.columns, edges, strict=True):
        bins = np.searchsorted(feature_edges, column.to_numpy())
        if np.count_nonzero(np.diff(bins)) < MAX_CHANGE_SHARE * len(bins):
            places.append((-1 - len(places), 0))
        else:
            places.append(divmod(num_row_features, max(allowed_dims, default=1)))
            num_row_features += 1
    return places


def _laid_out(bins: np.ndarray, places: FeaturePositions) -> Block:
    """Encode binned rows as bit-packed grid ``cells`` and run ``lengths``."""
    rle_bins = bins[[grid < 0 for grid, _ in places]]
    run_starts = np.flatnonzero(np.append(True, np.diff(rle_bins).any(axis=0)))
    cells = {}
    for feature_bins, (grid, axis) in zip(bins, places):
        stored_bins = feature_bins[run_starts] if grid < 0 else feature_bins
        cells[grid] = (
            cells.get(grid, 0) | stored_bins.astype(np.uint16) << BIN_BITS * axis
        )
    return {"cells": cells, "lengths": np.diff(run_starts, append=bins.shape[1])}


def _assemble_blocks(
    places: FeaturePositions, models: int, rows: Iterator[Row]
) -> Iterator[Block]:
    """Assemble a partition's chunks into blocks, initializing each model's log odds to zero."""
    chunks = (pickle.loads(row.piece) for row in rows)
    while chunk_batch := list(islice(chunks, SORTED_ROWS // CHUNK_ROWS)):
        bins, labels, hashes = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunk_batch)
        )
        order = np.lexsort([labels, *bins[[grid < 0 for grid, _ in places]]])
        for indices in np.split(order, range(BLOCK_ROWS, len(order), BLOCK_ROWS)):
            features = _laid_out(bins.take(indices, axis=1), places)
            odds = np.zeros((models, len(indices)), "f4")
            yield {
                **features,
                "labels": labels[indices],
                "hashes": hashes[indices],
                "odds": odds,
            }


def _select_block_rows(block: Block, grids: Iterable[int], rows: np.ndarray) -> Block:
    """Select the labels, run lengths and cells of ``grids`` at the indices ``rows``, which must be sorted."""
    lengths = np.searchsorted(rows, block["lengths"].cumsum())
    lengths[1:] -= lengths[:-1]
    runs = np.flatnonzero(lengths)
    cells = {
        grid: block["cells"][grid].take(runs if grid < 0 else rows, mode="wrap")
        for grid in grids
    }
    return {
        "cells": cells,
        "lengths": lengths[runs],
        "labels": block["labels"].take(rows, mode="wrap"),
    }


def _upcast_cells(block: Block) -> Block:
    """Cast the block's cells to NumPy's index type once, to avoid a conversion on every lookup."""
    return {
        **block,
        "cells": {
            grid: cells.astype(np.intp) for grid, cells in block["cells"].items()
        },
    }


def _get_split_feature_bins(
    levels: Levels, places: FeaturePositions, block: Block
) -> IndexedArrays:
    """Decode the per-row bins of the features that ``levels`` split on."""
    bins = {}
    for feature in {feature for level in levels for feature, _ in level}:
        grid, axis = places[feature]
        feature_bins = (block["cells"][grid] >> BIN_BITS * axis).astype(np.uint8)
        feature_bins &= BINS - 1
        bins[feature] = (
            feature_bins.repeat(block["lengths"]) if grid < 0 else feature_bins
        )
    return bins


def _grid_sizes(layout: FeaturePositions) -> dict[int, int]:
    return {grid: BINS ** (last_axis + 1) for grid, last_axis in dict(layout).items()}


def _build_leaf_masks(
    trees: Sequence[Tree], places: FeaturePositions, layout: FeaturePositions
) -> IndexedArrays:
    """Build bitmasks of reachable leaves, indexed by cell and tree, for each grid with a split feature."""
    num_leaves = len(trees[0][1])
    # NumPy copies entries fastest if their size is a power of two.
    full_mask = 2**num_leaves - 1
    width = 2 ** (len(trees) - 1).bit_length()
    make_full_masks = partial(np.full, fill_value=full_mask, dtype=np.uint16)
    feature_masks = defaultdict(partial(make_full_masks, (BINS, width)))
    for tree_index, (levels, _) in enumerate(trees):
        for level in levels:
            leaves_per_child = num_leaves // len(level) // 2
            for node, (feature, threshold) in enumerate(level):
                left_mask = (2**leaves_per_child - 1) << 2 * leaves_per_child * node
                feature_masks[feature][: threshold + 1, tree_index] &= full_mask ^ (
                    left_mask << leaves_per_child
                )
                feature_masks[feature][threshold + 1 :, tree_index] &= (
                    full_mask ^ left_mask
                )
    sizes = _grid_sizes(layout)
    split_grids = {places[feature][0] for feature in feature_masks}
    tables = {grid: make_full_masks((sizes[grid], width)) for grid in split_grids}
    for feature, masks in feature_masks.items():
        grid, axis = places[feature]
        pattern = np.tile(masks, BINS**axis).ravel()
        tables[grid].reshape(-1, len(pattern))[:] &= pattern
    return tables


def _slots(leaf_masks: np.ndarray) -> np.ndarray:
    """Hash each single-bit leaf mask, in place, to a unique slot below ``MAX_TABLE_LEAVES``."""
    leaf_masks *= DE_BRUIJN
    leaf_masks >>= 12
    return leaf_masks


def _predict_by_lookup(
    tables: IndexedArrays, by_slot: np.ndarray, odds: np.ndarray, block: Block
) -> np.ndarray:
    row_masks, run_masks = [], []
    for grid, table in tables.items():
        (run_masks if grid < 0 else row_masks).append(
            table.take(block["cells"][grid], axis=0, mode="wrap")
        )
    if run_masks:
        row_masks.append(
            reduce(operator.iand, run_masks).repeat(block["lengths"], axis=0)
        )
    slots = _slots(reduce(operator.iand, row_masks))
    odds = odds.copy()
    for leaf_values, tree_slots in zip(by_slot.astype(odds.dtype), slots.T):
        odds += leaf_values.take(tree_slots, mode="wrap")
    return odds


def _predict_by_traversal(
    trees: Sequence[Tree], places: FeaturePositions, odds: np.ndarray, block: Block
) -> np.ndarray:
    all_levels = [level for levels, _ in trees for level in levels]
    return _add_tree_predictions(
        odds, trees, _get_split_feature_bins(all_levels, places, block)
    )


def _make_log_odds_updater(
    trees: Sequence[Tree], places: FeaturePositions, layout: FeaturePositions
) -> _LogOddsUpdater:
    """Return a function that adds each tree's predictions to the log odds in order. Trees must have equal depth."""
    if trees and 1 < len(trees[0][1]) <= MAX_TABLE_LEAVES:
        leaf_values = np.array([values for _, values in trees])
        by_slot = np.zeros((len(trees), MAX_TABLE_LEAVES))
        by_slot[:, _slots(1 << np.arange(leaf_values.shape[1], dtype=np.uint16))] = (
            leaf_values
        )
        return partial(
            _predict_by_lookup, _build_leaf_masks(trees, places, layout), by_slot
        )
    return partial(_predict_by_traversal, trees, places)


def _make_recent_tree_updaters(
    requests: Sequence[_HistogramRequest], layout: FeaturePositions
) -> list[_LogOddsUpdater]:
    return [
        _make_log_odds_updater(recent_trees, places, layout)
        for places, recent_trees, _, _ in requests
    ]


def _update_log_odds(
    requests: Sequence[_HistogramRequest],
    layout: FeaturePositions,
    blocks: Iterator[Block],
) -> Iterator[Block]:
    """Yield a partition's blocks with each model's recent trees applied to its log odds."""
    _reduce_worker_overhead()
    updaters = _make_recent_tree_updaters(requests, layout)
    for block in blocks:
        upcast = _upcast_cells(block)
        yield {
            **block,
            "odds": np.array(
                [
                    updater(odds, upcast)
                    for updater, odds in zip(updaters, block["odds"])
                ]
            ),
        }


def _allocate_grids(
    request: _HistogramRequest, layout: FeaturePositions
) -> IndexedArrays:
    """Allocate a zeroed (target nodes, cells) accumulator for each grid that a model uses."""
    (places, _, _, target_nodes), sizes = request, _grid_sizes(layout)
    return {
        grid: np.zeros((len(target_nodes), sizes[grid]), np.int64)
        for grid in dict(places)
    }


def _scatter_add(
    sums: np.ndarray, lines: np.ndarray | None, cells: np.ndarray, weights: np.ndarray
) -> None:
    """Accumulate ``weights`` into ``sums[lines, cells]`` in place, using row 0 if ``lines`` is None."""
    flat_indices = cells if lines is None else lines * sums.shape[1] + cells
    np.add.at(sums.reshape(-1), flat_indices.ravel(), weights.ravel())


def _count(
    request: _HistogramRequest,
    updater: _LogOddsUpdater,
    grids: IndexedArrays,
    odds: np.ndarray,
    is_sampled: np.ndarray,
    block: Block,
) -> None:
    """Accumulate the weights of a block's sampled rows into a model's grids, for one target node per parent."""
    places, _, levels, target_nodes = request
    # Most rows contribute at the root, so zeroing the weights of the rest is cheaper than filtering.
    if levels:
        nodes = _nodes(levels, _get_split_feature_bins(levels, places, block))
        rows = np.flatnonzero(
            is_sampled & reduce(np.logical_or, [nodes == node for node in target_nodes])
        )
        block = _select_block_rows(block, grids, rows)
        odds = odds.take(rows, mode="wrap")
    block = _upcast_cells(block)
    residuals = block["labels"] - _sigmoid(updater(odds, block))
    weights = np.add(
        np.rint(residuals * TICKS_PER_UNIT).astype(np.int32), ROW_TICKS, dtype=np.int64
    )
    if not levels:
        weights *= is_sampled

    lengths = block["lengths"]
    parents = None
    run_parents = None
    if len(target_nodes) == 1:
        run_weights = np.add.reduceat(weights, lengths.cumsum() - lengths)
    else:
        parents = (nodes.take(rows, mode="wrap") // 2).astype(np.intp)
        run_parents = np.arange(len(target_nodes))[:, None]
        run_weights = np.zeros((len(target_nodes), len(lengths)), np.int64)
        _scatter_add(
            run_weights, parents, np.arange(len(lengths)).repeat(lengths), weights
        )
    for grid, sums in grids.items():
        grid_parents, grid_weights = (
            (run_parents, run_weights) if grid < 0 else (parents, weights)
        )
        _scatter_add(sums, grid_parents, block["cells"][grid], grid_weights)


def _marginalize_grids(request: _HistogramRequest, grids: IndexedArrays) -> np.ndarray:
    """Reduce a model's grids to row counts and fixed-point residual sums by node, feature and bin."""
    places, _, _, target_nodes = request
    feature_views = [
        grids[grid].reshape(len(target_nodes), -1, BINS, BINS**axis)
        for grid, axis in places
    ]
    sums = np.stack([np.einsum("nabc->nb", view) for view in feature_views], axis=1)
    counts = (sums + ROW_TICKS // 2) // ROW_TICKS
    return np.array([counts, sums - counts * ROW_TICKS])


def _reduce_worker_overhead() -> None:
    """Reduce the GC and allocator overhead that dominates when a Python worker runs thousands of short tasks."""
    # A full garbage collection follows every task, and would scan all loaded libraries each time.
    if len(gc.get_objects()) > MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()
    # Once glibc has freed a buffer this large, it keeps smaller ones for reuse instead of unmapping them.
    np.empty(2**24, np.uint8)


def _compute_histograms(
    draw: Sequence[int],
    requests: Sequence[_HistogramRequest],
    layout: FeaturePositions,
    blocks: Iterator[Block],
) -> list[np.ndarray]:
    """Sum the histograms of a partition's blocks, concatenating the models along the feature axis."""
    _reduce_worker_overhead()
    multiplier, offset, max_hash = draw
    updaters = _make_recent_tree_updaters(requests, layout)
    total = 0
    for first_block in blocks:
        grids = [_allocate_grids(request, layout) for request in requests]
        for block in chain([first_block], islice(blocks, BLOCKS_PER_SUM - 1)):
            is_sampled = block["hashes"] * multiplier + offset <= max_hash
            for model_args in zip(requests, updaters, grids, block["odds"]):
                _count(*model_args, is_sampled, block)
        total += np.concatenate(list(map(_marginalize_grids, requests, grids)), axis=2)
    return [total]


class _PrepickledFunction:
    """A function wrapper that is pickled once, to avoid serializing the code again for every job."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class _TrainingRows:
    """Training blocks cached on the executors, and the recent trees not yet applied to their log odds.

    For each model, ``lines`` holds its feature indices into ``layout`` and ``trees`` holds its fitted trees.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        lines: list[list[int]],
        layout: FeaturePositions,
    ) -> None:
        application_folder(spark)
        self._spark = spark
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._own_checkpoints: list[Location] = []
        self._included = 0
        self._layout = layout
        self._places = [[layout[index] for index in indices] for indices in lines]
        self._count = _PrepickledFunction(_compute_histograms)
        self._update = _PrepickledFunction(_update_log_odds)
        self.trees: list[list[Tree]] = [[] for _ in lines]

    def histograms(self, builders: Sequence["_GrowingTree"]) -> list[np.ndarray]:
        """Compute each growing tree's histograms over all blocks, using the residuals after ``trees``."""
        if len(self.trees[0]) - self._included == TREES_PER_UPDATE:
            self._catch_up(self._requests(builders))
        blocks = self._cached[-1]
        histogram_fn = partial(
            self._count, builders[0].draw, self._requests(builders), self._layout
        )
        total = sum(self._spark.sparkContext.runJob(blocks, histogram_fn))
        if len(self._cached) > 1:
            if blocks.isCheckpointed():
                self._own_checkpoints.append(
                    Location(self._spark, blocks.getCheckpointFile())
                )
            self._release(keep=1)
        return np.split(
            total, np.cumsum([len(places) for places in self._places])[:-1], axis=2
        )

    def close(self) -> None:
        """Unpersist the cached blocks and delete the checkpoints created by this fit."""
        self._release(keep=0)

    def _requests(self, builders: Sequence["_GrowingTree"]) -> list[_HistogramRequest]:
        return [
            (
                places,
                [tuple(tree) for tree in trees[self._included :]],
                builder.levels,
                builder.wanted,
            )
            for places, trees, builder in zip(
                self._places, self.trees, builders, strict=True
            )
        ]

    def _catch_up(self, requests: Sequence[_HistogramRequest]) -> None:
        blocks = self._cached[-1].mapPartitions(
            partial(self._update, requests, self._layout)
        )
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._included = len(self.trees[0])
        if self._included % TREES_PER_CHECKPOINT == 0:
            blocks.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._own_checkpoints) > keep:
            self._own_checkpoints.pop(0).remove()


def _mean_residuals(sums: np.ndarray) -> np.ndarray:
    return sums[1] / TICKS_PER_UNIT / np.maximum(sums[0], 1)


def _split_gains(left: np.ndarray, right: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return each split's reduction in the residuals' squared error, or 0 if a child has too few rows."""
    size_factor = left[0] / np.maximum(left[0] + right[0], 1) * right[0]
    gains = size_factor * (_mean_residuals(left) - _mean_residuals(right)) ** 2
    return gains * (np.minimum(left[0], right[0]) >= min_leaf_rows)


class _GrowingTree:
    """A level-wise tree builder that subsamples rows per tree and features per node.

    ``draw`` holds the row sampling parameters, which are determined by the seed and ``tree_index``
    regardless of the model. ``gains`` holds each feature's total split gain.
    """

    def __init__(self, tree_index: int, width: int, settings: "Boosting") -> None:
        self._settings = settings
        self._rate = settings.learning_rate if tree_index else 1
        self._random = np.random.default_rng([settings.seed % 2**64, tree_index])
        multiplier, offset = self._random.integers(HASH_RANGE, size=2).tolist()
        self.draw = (
            multiplier | 1,
            offset,
            math.ceil(settings.row_share * HASH_RANGE) - 1,
        )
        self.levels: Levels = []
        self.wanted = [0]
        self.gains = np.zeros(width)
        self._is_open = np.ones(1, bool)
        self._sums = self._totals = None

    def deepen(self, histograms: np.ndarray) -> None:
        """Add a level, given the histograms of the ``wanted`` nodes."""
        if self.levels:
            # Histogram subtraction: only the smaller sibling is aggregated; the other is the parent minus it.
            smaller_nodes, self._sums = np.array(self.wanted), self._sums.repeat(
                2, axis=1
            )
            self._sums[:, smaller_nodes] = histograms
            self._sums[:, smaller_nodes ^ 1] -= histograms
        else:
            self._sums, self._totals = histograms, histograms[:, :, 0].sum(axis=2)
        if self._settings.depth:
            self._split()

    def _split(self) -> None:
        nodes = np.arange(len(self._is_open))
        num_features = len(self.gains)
        left = self._sums.cumsum(axis=3)
        right = left[..., -1:] - left
        feature_ranks = np.array(
            [self._random.permutation(num_features) for _ in nodes]
        )
        is_candidate = self._is_open[:, None] & (
            feature_ranks < math.ceil(self._settings.feature_share * num_features)
        )
        gains = (
            _split_gains(left, right, self._settings.min_leaf_rows)
            * is_candidate[..., None]
        )
        features, thresholds = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), BINS
        )
        self.gains += np.bincount(
            features, gains[nodes, features, thresholds], num_features
        )
        is_split = gains[nodes, features, thresholds] > 0
        features[~is_split], thresholds[~is_split] = NO_SPLIT
        self.levels.append(list(zip(features.tolist(), thresholds.tolist())))
        child_totals = [side[:, nodes, features, thresholds] for side in (left, right)]
        self._totals, self._is_open = np.stack(child_totals, axis=2).reshape(
            2, -1
        ), is_split.repeat(2)
        self.wanted = (
            2 * nodes + self._totals[0].reshape(-1, 2).argmin(axis=1)
        ).tolist()

    def finished(self) -> Tree:
        """Compute the leaf values below the current levels and return the fitted tree."""
        return Tree(
            self.levels,
            (self._rate * _mean_residuals(self._totals) / MAX_CURVATURE).tolist(),
        )


def _task_count(size: int, models: int, num_cores: int) -> int:
    """Return the task count, rounded up to full waves above one per core because each level waits for all tasks."""
    min_tasks = math.ceil(size / MAX_TASK_ROWS)
    if min_tasks > num_cores:
        return math.ceil(min_tasks / num_cores) * num_cores
    return max(min_tasks, min(math.ceil(size * models / MIN_TASK_ROWS), num_cores))


def fit_ensembles(
    train: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    settings: "Boosting",
    size: int,
) -> list[Ensemble]:
    """Fit one ensemble per feature set, as ``fit`` would, using only as many jobs as a single fit."""
    if not (0 < settings.row_share <= 1 and 0 < settings.feature_share <= 1):
        raise ValueError(
            "the shares of rows and features must be above 0 and at most 1"
        )
    spark = train.sparkSession
    feature_names = list(
        dict.fromkeys(name for features in feature_sets for name in features)
    )
    feature_indices = [
        [feature_names.index(name) for name in features] for features in feature_sets
    ]
    key_hash = F.xxhash64(F.lit(settings.seed), *KEY_COLUMNS)
    hashed_df = train.select(key_hash.alias("_hash"), LABEL, *feature_names)
    sample_df = train.where(
        F.shiftrightunsigned(key_hash, 32) < HASH_RANGE * BIN_EDGE_SAMPLE_ROWS / size
    )
    sorted_sample = (
        sample_df.select("date", *feature_names)
        .toArrow()
        .sort_by("date")
        .drop_columns("date")
    )
    edges = [_compute_bin_edges(column.to_numpy()) for column in sorted_sample.columns]
    layout = _places(sorted_sample, edges, settings.depth)

    num_partitions = _task_count(
        size, len(feature_indices), spark.sparkContext.defaultParallelism
    )
    chunks_df = hashed_df.mapInArrow(
        partial(_pack_chunks, edges), "piece binary"
    ).repartition(num_partitions)
    blocks = chunks_df.rdd.mapPartitions(
        partial(_assemble_blocks, layout, len(feature_indices))
    )
    gains = [np.zeros(len(indices)) for indices in feature_indices]
    with closing(
        _TrainingRows(spark, blocks, feature_indices, layout)
    ) as training_rows:
        for tree_index in range(settings.trees):
            builders = [
                _GrowingTree(tree_index, len(indices), settings)
                for indices in feature_indices
            ]
            for _ in range(max(settings.depth, 1)):
                for builder, histograms in zip(
                    builders, training_rows.histograms(builders)
                ):
                    builder.deepen(histograms)
            for builder, trees, model_gains in zip(
                builders, training_rows.trees, gains
            ):
                model_gains += (
                    builder.gains if tree_index else FIRST_TREE_GAIN * builder.gains
                )
                trees.append(builder.finished())
    return [
        Ensemble(
            list(features),
            [edges[index] for index in indices],
            model_gains.tolist(),
            trees,
        )
        for features, indices, model_gains, trees in zip(
            feature_sets, feature_indices, gains, training_rows.trees
        )
    ]


def fit(
    train: DataFrame, features: Sequence[str], settings: "Boosting", size: int
) -> Ensemble:
    """Fit boosted trees on all ``size`` rows of ``train``. The first tree is not shrunk by the learning rate."""
    return fit_ensembles(train, [features], settings, size)[0]


def probability(ensemble: Ensemble) -> Column:
    """Return a column with the probability of label 1, computed from the ensemble's feature columns."""
    places = [(feature, 0) for feature in range(len(ensemble.features))]
    edges = ensemble.edges
    starts = range(0, len(ensemble.trees), TREES_PER_TABLE)
    updaters = [
        _make_log_odds_updater(
            ensemble.trees[start : start + TREES_PER_TABLE], places, places
        )
        for start in starts
    ]

    @F.arrow_udf("double")
    def predict_probability(*columns: pa.Array) -> pa.Array:
        block = {"cells": _bin_features(columns, edges).astype(np.intp)}
        odds = np.zeros(len(columns[0]))
        for updater in updaters:
            odds = updater(odds, block)
        return pa.array(_sigmoid(odds))

    return predict_probability(*ensemble.features)


def compute_staged_losses(ensemble: Ensemble, df: DataFrame) -> list[float]:
    """Compute the mean log loss on ``df`` after each tree, in a single pass."""

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_rows = 0
        losses = np.zeros(len(ensemble.trees))
        for table in _rebatch(batches):
            labels, *columns = table.columns
            bins = _bin_features(columns, ensemble.edges)
            signs = 1 - 2.0 * labels.to_numpy()
            num_rows = num_rows + len(table)
            odds = np.zeros(len(table))
            for tree_index, tree in enumerate(ensemble.trees):
                odds = _add_tree_predictions(odds, [tree], bins)
                losses[tree_index] += (
                    np.maximum(signs * odds, 0).sum()
                    + np.log1p(np.exp(-np.abs(odds))).sum()
                )
        yield pa.record_batch(
            {
                "tree": np.arange(len(losses)),
                "loss": losses,
                "n": [num_rows] * len(losses),
            }
        )

    totals_df = df.select(LABEL, *ensemble.features).mapInArrow(
        sum_partition_losses, "tree long, loss double, n long"
    )
    means_df = totals_df.groupBy("tree").agg(F.try_divide(F.sum("loss"), F.sum("n")))
    return [loss for _, loss in sorted(means_df.collect())]
