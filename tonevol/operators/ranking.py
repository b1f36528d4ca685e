"""Exact running totals and row numbers, without sorting an entire group in a single task.

The sort column is range-partitioned into slices of bounded size, which are summed and sorted
independently. A row's running total is its total within the slice plus that of all preceding slices.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.operators.series import expanding_window
from tonevol.runtime import materialize
from tonevol.settings import SEED

ROWS_PER_SLICE_SETTING = "spark.tonevol.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
# Past this limit slices get larger instead, which bounds the sample used to choose their boundaries.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 30


def sample_slice_quantiles(df: DataFrame, column: str) -> list[float]:
    """Estimate the quantiles that split a column into slices of roughly equal row count.

    The list is empty if one slice is enough, and a value spanning several slices is repeated for each.
    The quantiles come from a sample and affect only load balancing, never results.
    """
    row_count = df.count()
    rows_per_slice = int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    num_slices = min(math.ceil(row_count / rows_per_slice), MAX_SLICES)
    if num_slices <= 1:
        return []
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
    sample = sorted(
        row[0] + 0.0 for row in df.select(column).sample(fraction, SEED).collect()
    )
    step = max(1, len(sample) // num_slices)
    return [value for value in sample[step::step] if math.isfinite(value)]


def compute_slice_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return a column's distinct slice boundaries in ascending order."""
    return sorted(set(sample_slice_quantiles(df, column)))


def with_slice(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add the index ``_slice``: the number of ascending ``boundaries`` at or below the row's value."""
    if not boundaries:
        return df.withColumn("_slice", F.lit(0.0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_value", outputCol="_slice"
    )
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    return bucketizer.transform(df.withColumn("_value", F.col(column) + 0.0)).drop(
        "_value"
    )


def _totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    weight_cols: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    running_window = expanding_window(group_window.orderBy(*order_by))
    before_exprs = {
        f"{name}_before": F.sum(name).over(running_window) - F.col(name)
        for name in weight_cols
    }
    total_exprs = {
        f"{name}_total": F.sum(name).over(group_window) for name in weight_cols
    }
    return df.withColumns({**before_exprs, **total_exprs})


def _slice_totals(
    sliced: DataFrame,
    by: Sequence[str],
    weight_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Aggregate each slice to one row and compute running totals across each group's slices."""
    slice_sums = sliced.groupBy("_slice", *by).agg(
        *[F.sum(name).alias(name) for name in weight_cols]
    )
    return _totals(
        slice_sums,
        by,
        [F.desc("_slice") if descending else F.asc("_slice")],
        weight_cols,
    )


def _apply_slice_offsets(
    sliced: DataFrame,
    slice_totals: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals within each slice, offset by the total of the preceding slices."""
    join_keys = ["_slice", *by]
    slice_window = expanding_window(Window.partitionBy(*join_keys).orderBy(*order_by))
    before_exprs = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(name).over(slice_window)
        - F.col(name)
        for name in weight_cols
    }
    return (
        sliced.join(slice_totals.drop(*weight_cols), join_keys)
        .withColumns(before_exprs)
        .drop("_slice")
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    sort_col: str,
    weight_cols: Sequence[str],
    *,
    descending: bool = False,
    ties: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """For each weight ``w``, add ``w_before`` (the sum over the group's preceding rows) and ``w_total``.

    Rows are ordered by the numeric ``sort_col``, then by the tie-breakers ``ties``. These must be
    non-null and together unique within a group, so aggregate duplicate values first. Set
    ``small_groups`` if group sizes are bounded, for example by the calendar, to skip checkpointing
    and slicing ``df``.
    """
    order_by = [F.desc(sort_col) if descending else F.asc(sort_col), *map(F.asc, ties)]
    input_df = df if small_groups else materialize(df)
    boundaries = [] if small_groups else compute_slice_boundaries(input_df, sort_col)
    if not boundaries:
        return _totals(input_df, by, order_by, weight_cols)
    sliced = with_slice(input_df, sort_col, boundaries)
    # The window already requires a shuffle on the join keys; a shuffle hash join avoids a second sort.
    slice_totals = _slice_totals(sliced, by, weight_cols, descending).hint(
        "shuffle_hash"
    )
    return _apply_slice_offsets(sliced, slice_totals, by, order_by, weight_cols)


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles for a few groups from checkpointed counts ``n`` of each ``value``.

    Quantile p is linearly interpolated at the zero-based position p * (size - 1). Only the
    slices containing these positions are shuffled and sorted.
    """
    n_before = F.col("n_before")
    order_by = [F.asc("value")]
    positions = {name: (F.col("n_total") - 1) * p for name, p in quantiles.items()}
    if boundaries := compute_slice_boundaries(counts, "value"):
        sliced = with_slice(counts, "value", boundaries)
        slice_filters = [
            (n_before - 1 < pos) & (pos < n_before + F.col("n"))
            for pos in positions.values()
        ]
        # Safe to broadcast: at most two slices remain per group and quantile.
        required_slices = F.broadcast(
            _slice_totals(sliced, by, ["n"]).filter(reduce(operator.or_, slice_filters))
        )
        ranked = _apply_slice_offsets(sliced, required_slices, by, order_by, ["n"])
    else:
        ranked = _totals(counts, by, order_by, ["n"])

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(n_before <= index, F.col("value")))
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    return ranked.groupBy(*by).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )


def with_position(
    df: DataFrame, measure: Column, ties: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``measure`` descending, then ``ties`` ascending."""
    weighted = df.withColumns({"_measure": measure, "_row": F.lit(1)})
    ranked = with_running_totals(
        weighted, [], "_measure", ["_row"], descending=True, ties=ties
    )
    return ranked.select(*df.columns, (F.col("_row_before") + 1).alias(output_col))
