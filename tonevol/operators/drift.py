"""Year-over-year drift in distributions and rankings.

The panel's quartiles, fences and ticker rankings are pooled across all years. These operators measure
how well those statistics hold for individual calendar years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.functions.numeric import finite_or_null, percent
from tonevol.operators.frames import melt, get_existing_columns
from tonevol.operators.ranking import with_running_totals
from tonevol.operators.series import ticker_window
from tonevol.operators.summaries import RANKING_DECIMALS
from tonevol.runtime import materialize

YEAR = "calendar_year"
BANDS = 5
# Salt the rank join key to avoid skew when many tickers share a median.
SALT_BUCKETS = 1_024


def compute_distribution_distances(
    counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute exact distances between two samples per group, excluding groups that lack either sample.

    ``counts_df`` has one row per group and distinct ``value``, with its counts ``earlier`` and ``later``.
    ``ks`` is the Kolmogorov-Smirnov distance, the maximum absolute difference between the empirical CDFs,
    and ``ks_value`` is the smallest value at which it occurs. ``wasserstein`` is the area between the
    CDFs (earth mover's distance). It exceeds the absolute ``mean_shift`` only if the CDFs cross, as can
    happen when the spread changes.
    """
    value = F.col("value")
    sample_sizes = (F.col("earlier_total") * 1.0, F.col("later_total") * 1.0)

    def compute_cdf_diff(earlier: Column, later: Column) -> Column:
        # Divide only once so that differences that are equal as fractions are also equal as doubles.
        return (earlier * sample_sizes[1] - later * sample_sizes[0]) / (
            sample_sizes[0] * sample_sizes[1]
        )

    prev_cdf_diff = compute_cdf_diff(F.col("earlier_before"), F.col("later_before"))
    cdf_diff = compute_cdf_diff(
        F.expr("earlier_before + earlier"), F.expr("later_before + later")
    )
    cumulative_df = with_running_totals(counts_df, by, "value", ["earlier", "later"])
    # Use summation by parts so no row needs the next value, which may be in another range partition.
    return (
        cumulative_df.filter("earlier_total > 0 AND later_total > 0")
        .groupBy(*by)
        .agg(
            F.sum("earlier").alias("n_earlier"),
            F.sum("later").alias("n"),
            F.max(F.abs(cdf_diff)).alias("ks"),
            F.min_by(value, F.struct(-F.abs(cdf_diff), value)).alias("ks_value"),
            F.sum(value * (F.abs(prev_cdf_diff) - F.abs(cdf_diff))).alias(
                "wasserstein"
            ),
            F.sum(value * (prev_cdf_diff - cdf_diff)).alias("mean_shift"),
        )
    )


def compute_yearly_drift(panel_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Apply ``compute_distribution_distances`` to each variable's finite values in consecutive years.

    A year with no values is not compared with either adjacent year. Repeated values are aggregated
    before the shuffle, and distinct values are sorted within range partitions.
    """
    with_year_df = panel_df.withColumn(YEAR, F.year("date"))
    long_df = melt(
        with_year_df, get_existing_columns(panel_df, variables), [YEAR]
    ).withColumn("value", finite_or_null(F.col("value")))
    stacked_counts = F.expr(
        f"stack(2, {YEAR}, 0L, count, {YEAR} + 1, count, 0L) AS ({YEAR}, earlier, later)"
    )
    counts_df = (
        long_df.dropna()
        .groupBy("variable", YEAR, "value")
        .count()
        .select("variable", "value", stacked_counts)
        .groupBy("variable", YEAR, "value")
        .agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    )
    return compute_distribution_distances(counts_df, ["variable", YEAR])


def rank_tickers_by_year(
    panel_df: DataFrame, column: str, num_bands: int = BANDS
) -> DataFrame:
    """Rank each year's tickers by the ``median`` of their ``n`` values in a clean panel, highest first.

    Ties share the minimum rank ``position`` and therefore the same ``band``: one of ``num_bands``
    quantile buckets of the year's ``n_tickers``, numbered from 1. Neither a whole year nor a heavily
    tied median is shuffled to a single task.
    """
    if num_bands < 1:
        raise ValueError("a ranking needs at least one band")
    by_ticker_year = panel_df.dropna(subset=[column]).groupBy(
        "ticker", F.year("date").alias(YEAR)
    )
    key_exprs = {
        "level": F.round("median", RANKING_DECIMALS),
        "part": F.pmod(F.xxhash64("ticker"), F.lit(SALT_BUCKETS)),
    }
    stats_df = by_ticker_year.agg(
        F.count("*").alias("n"), F.median(column).alias("median")
    )
    medians_df = materialize(stats_df.withColumns(key_exprs))
    join_keys = [YEAR, *key_exprs]
    counts_df = medians_df.groupBy(join_keys).count()
    rank_offset = F.min("count_before").over(Window.partitionBy(YEAR, "level"))
    ranks_df = with_running_totals(
        counts_df, [YEAR], "level", ["count"], descending=True, ties=["part"]
    ).select(
        *join_keys,
        (rank_offset + 1).alias("position"),
        F.col("count_total").alias("n_tickers"),
    )
    band = F.expr(f"int((position - 1) * {num_bands:d} div n_tickers + 1)").alias(
        "band"
    )
    return medians_df.join(ranks_df, join_keys).select(
        *stats_df.columns, "position", "n_tickers", band
    )


def count_band_transitions(ranks_df: DataFrame) -> DataFrame:
    """Count tickers per year-over-year band transition in the output of ``rank_tickers_by_year``.

    ``share_pct`` is their percentage of all tickers from the same ``from_band`` that are still ranked.
    ``from_band`` is null for tickers with no rank in the previous year, including all in the first year.
    """
    year_window = ticker_window().orderBy(YEAR)
    from_band = F.when(
        F.lag(YEAR).over(year_window) == F.col(YEAR) - 1,
        F.lag("band").over(year_window),
    )
    transitions_df = ranks_df.select(
        YEAR, from_band.alias("from_band"), F.col("band").alias("to_band")
    )
    counts_df = transitions_df.groupBy(transitions_df.columns).agg(
        F.count("*").alias("n_tickers")
    )
    from_band_total = F.sum("n_tickers").over(Window.partitionBy(YEAR, "from_band"))
    return counts_df.withColumn(
        "share_pct", percent(F.col("n_tickers"), from_band_total)
    )
