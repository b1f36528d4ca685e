"""Correlations and simple linear regressions between pairs of columns."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.functions.moments import pearson, sample_std, has_variation
from tonevol.functions.numeric import linspace_point
from tonevol.functions.significance import correlation_p
from tonevol.operators.frames import explode_range, add_missing_labels

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENT_COLUMNS = (
    "mean_x",
    "mean_y",
    "xx",
    "xy",
    "yx",
    "yy",
    "low_x",
    "low_y",
    "high_x",
    "high_y",
)
_SCALING_COLUMNS = ("mean_x", "mean_y", "std_x", "std_y")


@dataclass(frozen=True)
class _Moments:
    """The count, mean, centred sums of products, minimum and maximum of a set of (x, y) points."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "_Moments":
        """Compute the moments of a 2 x n matrix with one point per column."""
        mean = points.mean(axis=1)
        centred = points - mean[:, None]
        return cls(
            points.shape[1],
            mean,
            centred @ centred.T,
            points.min(axis=1),
            points.max(axis=1),
        )

    def merged(self, other: "_Moments") -> "_Moments":
        """Return the combined moments of both sets of points (Chan et al., 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return _Moments(n, self.mean + delta * (other.n / n), products, low, high)


def _compute_partition_moments(
    pairs: Sequence[tuple[str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, _Moments] = {}
    for batch in batches:
        arrays = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        finite_masks = {name: np.isfinite(array) for name, array in arrays.items()}
        for pair_id, (x, y) in enumerate(pairs):
            if (mask := finite_masks[x] & finite_masks[y]).any():
                moments = _Moments.of(np.array([arrays[x][mask], arrays[y][mask]]))
                totals[pair_id] = (
                    totals[pair_id].merged(moments) if pair_id in totals else moments
                )
    if totals:
        moment_values = zip(
            *([*m.mean, *m.products.flat, *m.low, *m.high] for m in totals.values())
        )
        counts = [moments.n for moments in totals.values()]
        yield pa.record_batch(
            {
                "pair": list(totals),
                "n": counts,
                **dict(zip(_MOMENT_COLUMNS, moment_values)),
            }
        )


def pairwise_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``pairwise_correlations`` plus the ``pair`` index, means and standard deviations.

    All pairs are computed in one pass over Arrow batches without duplicating rows, and only one row
    per pair and task is shuffled. Values are centred before multiplying to avoid precision loss with
    large means. Standard deviations use the population formula (divisor n).
    """
    if not pairs:
        stats_ddl = ", ".join(f"{name} double" for name in ("r", *_SCALING_COLUMNS))
        return df.sparkSession.createDataFrame(
            [], f"pair bigint, x string, y string, n bigint, {stats_ddl}"
        )
    columns = dict.fromkeys(name for pair in pairs for name in pair)
    schema = ", ".join(
        ["pair long", "n long", *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    partition_moments_df = numeric_df.mapInArrow(
        partial(_compute_partition_moments, list(pairs)), schema
    )
    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    means = {axis: F.col(f"mean_{axis}") for axis in "xy"}
    total_count = F.sum(n).over(pair_window)
    mean_deltas = {
        axis: mean - F.sum(n * mean).over(pair_window) / total_count
        for axis, mean in means.items()
    }

    def sum_products(left: str, right: str) -> Column:
        return F.sum(F.col(left + right) + n * F.col(left) * F.col(right))

    r = F.try_divide(
        sum_products("x", "y"), F.sqrt(sum_products("x", "x") * sum_products("y", "y"))
    )
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    clipped_r = F.when(both_vary, F.signum(r) * F.least(F.abs(r), F.lit(1.0)))
    stats_df = (
        partition_moments_df.withColumns(mean_deltas)
        .groupBy("pair")
        .agg(
            F.sum(n).alias("n"),
            clipped_r.alias("r"),
            *[
                (F.sum(n * mean) / F.sum(n)).alias(f"mean_{axis}")
                for axis, mean in means.items()
            ],
            *[
                F.sqrt(sum_products(axis, axis) / F.sum(n)).alias(f"std_{axis}")
                for axis in means
            ],
        )
    )
    all_pairs_df = add_missing_labels(stats_df, "pair", range(len(pairs))).fillna(
        0, ["n"]
    )
    name_columns = [
        F.lit(list(names))[F.col("pair")].alias(axis)
        for axis, names in zip("xy", zip(*pairs))
    ]
    return all_pairs_df.select("pair", *name_columns, "n", "r", *_SCALING_COLUMNS)


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair ``x``, ``y`` over the ``n`` rows where both are finite.

    ``r`` is null if either column is constant over those rows.
    """
    return pairwise_moments(df, pairs).select("x", "y", "n", "r")


def with_correlation_p(correlations_df: DataFrame) -> DataFrame:
    """Add the two-sided p-value ``p``, computed from ``r`` and ``n``."""
    return correlations_df.withColumn("p", correlation_p(F.col("r"), F.col("n")))


def fit_linear_regressions(
    df: DataFrame, x: str, y: str, by: Sequence[str], min_std: float = 0.0
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group, with ``n``, ``r``, ``p`` and x's range.

    ``slope`` and ``intercept`` are null unless the standard deviation of ``x`` exceeds ``min_std``.
    """
    x_col, y_col = F.col(x), F.col(y)
    raw_slope = F.when(has_variation(y_col), F.regr_slope(y_col, x_col)).otherwise(0.0)
    slope = F.when(sample_std(x_col) > min_std, raw_slope)
    fits_df = (
        df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            slope.alias("slope"),
            (F.avg(y_col) - slope * F.avg(x_col)).alias("intercept"),
            pearson(x_col, y_col).alias("r"),
            F.min(x_col).alias("x_min"),
            F.max(x_col).alias("x_max"),
        )
    )
    return with_correlation_p(fits_df)


def generate_fitted_points(fits_df: DataFrame, num_points: int = 100) -> DataFrame:
    """Expand ``fit_linear_regressions`` rows that have a slope into ``fitted`` values at evenly spaced ``x``."""
    x = linspace_point(
        F.col("x_min"), F.col("x_max"), F.col("point_no"), num_points - 1
    )
    return (
        fits_df.dropna(subset=["slope"])
        .withColumn("point_no", explode_range(0, num_points - 1))
        .withColumns({"x": x, "fitted": F.col("intercept") + F.col("slope") * x})
    )
