"""Quantiles, fences, histograms and densities.

The exact figures work on a *distribution*: one row per group and distinct ``value``, with its
count ``n``. Market-wide columns repeat for every ticker, so theirs is tiny at any panel size. A
distribution has a handful of groups, such as variables or splits, but each may be of any size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.functions.moments import has_variation
from tonevol.functions.numeric import linspace_point, fast_round
from tonevol.operators.frames import join_group_stats, explode_range
from tonevol.operators.ranking import exact_quantiles
from tonevol.runtime import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_DECIMALS = 9
# Grid points that one row of the density aggregation covers; more would outgrow code generation.
POINTS_PER_BLOCK = 20


def compute_value_counts(
    df: DataFrame, by: Sequence[str], column: str = "value"
) -> DataFrame:
    """The checkpointed distribution of a column's non-null values in each group."""
    values = df.select(*by, F.col(column).cast("double").alias("value")).dropna(
        subset=["value"]
    )
    return materialize(values.groupBy(*by, "value").agg(F.count("*").alias("n")))


def exact_median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """The exact ``median`` of a column, overall or in a handful of groups."""
    return exact_quantiles(compute_value_counts(df, by, column), by, MEDIAN)


def with_quartiles(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add its group's exact quartiles to every row of a distribution."""
    return join_group_stats(
        counts, F.broadcast(exact_quantiles(counts, by, QUARTILES)), by
    )


def with_group_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add its group's exact quantiles to every row. For groups that the calendar bounds."""
    found = F.percentile(column, list(quantiles.values())).over(Window.partitionBy(*by))
    named = {name: F.get("_quantiles", index) for index, name in enumerate(quantiles)}
    return df.withColumn("_quantiles", found).withColumns(named).drop("_quantiles")


def describe(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group of a distribution: ``n``, mean, sample deviation, extremes and quartiles."""
    # The median lies within one deviation of the mean, so sums taken around it lose no precision.
    size = F.sum("n")
    offset = F.col("value") - F.col("median")
    shift = F.sum(F.col("n") * offset) / size
    squares = F.sum(F.col("n") * offset * offset) - size * shift * shift
    return (
        with_quartiles(counts, by)
        .groupBy(*by)
        .agg(
            size.alias("n"),
            (F.first("median") + shift).alias("mean"),
            F.sqrt(F.try_divide(squares, size - 1)).alias("std"),
            F.min("value").alias("minimum"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.max("value").alias("maximum"),
        )
    )


def fences(reach: float) -> dict[str, Column]:
    """The limits ``reach`` interquartile ranges below a row's ``q1`` and above its ``q3``."""
    margin = (F.col("q3") - F.col("q1")) * reach
    return {
        "lower_fence": fast_round(F.col("q1") - margin, FENCE_DECIMALS),
        "upper_fence": fast_round(F.col("q3") + margin, FENCE_DECIMALS),
    }


def compute_fence_stats(
    values: DataFrame, by: Sequence[str], reach: float
) -> DataFrame:
    """Per group: fences ``reach`` interquartile ranges out, the whiskers, and the count beyond.

    ``values`` has ``value``, its count ``n``, and its group's quartiles.
    """
    value, limits = F.col("value"), fences(reach)
    inside = value.between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        values.withColumns(limits)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *[F.first(name).alias(name) for name in (*QUARTILES, *limits)],
            F.min(F.when(inside, value)).alias("whisker_low"),
            F.max(F.when(inside, value)).alias("whisker_high"),
            F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("n_beyond"),
        )
    )


def histogram(counts: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Equal-width bins from each group's minimum to its maximum, empty ones included.

    The last bin includes its upper edge. A constant gets a range of 1 around its value.
    """
    value = F.col("value")
    padding = F.when(has_variation(value), 0.0).otherwise(0.5)
    ranges = counts.groupBy(*by).agg(
        (F.min(value) - padding).alias("low"),
        (F.max(value) + padding).alias("high"),
        (F.sum(value * F.col("n")) / F.sum("n")).alias("mean"),
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    place = F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1))
    filled = (
        join_group_stats(counts, F.broadcast(ranges), by)
        .groupBy(*by, place.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        join_group_stats(ranges, exact_quantiles(counts, by, MEDIAN), by)
        .withColumn("bin_no", explode_range(0, bins - 1))
        .join(filled, [*by, "bin_no"], "left")
        .select(
            *by,
            bin_no,
            linspace_point(low, high, bin_no, bins).alias("bin_low"),
            linspace_point(low, high, bin_no + 1, bins).alias("bin_high"),
            F.coalesce("n", F.lit(0)).alias("n"),
            "mean",
            "median",
        )
    )


def kde(
    df: DataFrame, column: str, by: Sequence[str], points: int = 200, min_rows: int = 6
) -> DataFrame:
    """Each group's Gaussian kernel density on a grid reaching three bandwidths past its values.

    The bandwidth follows Scott's rule. Constant groups and those below ``min_rows`` are left out.
    For groups that the calendar bounds. Every row adds its kernel to running sums, a block of
    grid points at a time.
    """
    value = F.col(column)
    width = F.col("bandwidth")
    group = Window.partitionBy(*by)
    size = F.count(value).over(group)
    figures = {
        "bandwidth": F.when(
            size >= min_rows, F.stddev_samp(value).over(group) * F.pow(size, -0.2)
        ),
        "low": F.min(value).over(group),
        "high": F.max(value).over(group),
    }
    low = F.col("low")
    high = F.col("high")
    first_point = F.col("block") * POINTS_PER_BLOCK
    distances = {
        "z": (linspace_point(low, high, first_point, points - 1) - value) / width,
        "dz": (high - low) / (points - 1) / width,
    }
    kernels = [
        F.expr(f"sum(exp(-0.5D * pow(z + {k} * dz, 2)))")
        for k in range(POINTS_PER_BLOCK)
    ]
    blocks = (
        df.dropna(subset=[column])
        .withColumns(figures)
        .filter((low < high) & (width > 0))
        .withColumns({"low": low - 3 * width, "high": high + 3 * width})
        .withColumn("block", explode_range(0, (points - 1) // POINTS_PER_BLOCK))
        .withColumns(distances)
        .groupBy(*by, "block")
        .agg(
            F.array(*kernels).alias("sums"),
            F.count("*").alias("n"),
            *[F.first(name).alias(name) for name in ("low", "high", "bandwidth")],
        )
    )
    point_no = first_point + F.col("pos")
    return (
        blocks.select("*", F.posexplode("sums").alias("pos", "sum"))
        .filter(point_no < points)
        .select(
            *by,
            point_no.alias("point_no"),
            linspace_point(low, high, point_no, points - 1).alias("x"),
            (F.col("sum") / (F.col("n") * width * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
            width,
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per group and ``variable``: its exact count ``n`` and an array of quantile ``estimates``.

    One pass with mergeable sketches. An estimate's rank is off by at most ``rank_error * n``.
    Variables without values are left out.
    """
    wanted = f"array({', '.join(f'{p!r}D' for p in probabilities)})"
    accuracy = math.ceil(1 / rank_error)
    sketches = [
        F.expr(
            f"named_struct('variable', '{name}', 'n', count(`{name}`), "
            f"'estimates', percentile_approx(double(`{name}`) + 0D, {wanted}, {accuracy}))"
        )
        for name in columns
    ]
    summary = df.groupBy(*by).agg(F.array(*sketches).alias("sketches"))
    return summary.select(*by, F.inline("sketches")).filter(F.col("n") > 0)
