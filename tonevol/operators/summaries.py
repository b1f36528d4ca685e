"""Descriptive statistics for the cleaned panel. Variables missing from the panel are skipped."""

import math
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS, NEWS_MEASURES, NEWS_TONE, VOLATILITY_COLUMNS
from tonevol.functions.labels import display_name
from tonevol.functions.moments import pearson, sample_std
from tonevol.functions.numeric import percent
from tonevol.functions.significance import significance_stars
from tonevol.operators import distributions
from tonevol.operators.clustered_errors import clustered_correlations
from tonevol.operators.correlation import pairwise_correlations, with_correlation_p
from tonevol.operators.frames import (
    melt,
    add_missing_columns,
    get_existing_columns,
    union_by_name,
    add_missing_labels,
)
from tonevol.operators.rank_correlation import rank_correlations
from tonevol.operators.ranking import with_position
from tonevol.operators.sampling import sample_n
from tonevol.operators.series import rolling_mean, tag_periods
from tonevol.settings import TRADING_DAYS

KEY_VARIABLES = (*VOLATILITY_COLUMNS, "returns", "vix", NEWS_TONE, "fear_greed_value")
DESCRIPTIVE_VARIABLES = (
    *VOLATILITY_COLUMNS,
    "returns",
    "vix",
    "fear_greed_value",
    *NEWS_MEASURES,
)
CORRELATION_VARIABLES = (
    *VOLATILITY_COLUMNS,
    "returns",
    "intraday_range",
    "vix",
    "treasury_yield",
    "covid_trend",
    "fear_greed_value",
    "fear_greed_numeric",
    *NEWS_MEASURES,
)
EXPLANATORY_VARIABLES = (
    *NEWS_MEASURES,
    "fear_greed_value",
    "fear_greed_numeric",
    "vix",
    "covid_trend",
)
SENTIMENT_MEASURES = (NEWS_TONE, "fear_greed_numeric", "fear_greed_value")

HISTOGRAM_BINS = 60
SMOOTHING_ROWS = 7
SCATTER_POINTS = 5_000
OUTLIER_REACH, WHISKER_REACH = 3.0, 1.5
BOX_PLOT_STATS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_beyond")
RANKING_DECIMALS = 9


def variable_distributions(panel: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """Return value counts for each requested ``variable`` present in the panel."""
    return distributions.compute_value_counts(
        melt(panel, get_existing_columns(panel, variables)), ["variable"]
    )


def _compute_outlier_fences(value_counts: DataFrame, iqr_factor: float) -> DataFrame:
    with_quartiles = distributions.with_quartiles(value_counts, ["variable"])
    return distributions.compute_fence_stats(with_quartiles, ["variable"], iqr_factor)


def _select_distributions(
    panel: DataFrame, variables: tuple[str, ...], known: DataFrame | None
) -> DataFrame:
    if known is None:
        return variable_distributions(panel, variables)
    return known.filter(F.col("variable").isin(*variables))


def iqr_outliers(
    panel: DataFrame, iqr_factor: float = OUTLIER_REACH, known: DataFrame | None = None
) -> DataFrame:
    """Return the IQR outliers per key variable as a count and as a percentage of all panel rows.

    ``known`` is an optional precomputed ``variable_distributions`` result covering these variables.
    """
    value_counts = _select_distributions(panel, KEY_VARIABLES, known)
    # Volatility is never null in the cleaned panel, so its value counts sum to the row count.
    row_count = (
        value_counts.filter(F.col("variable") == "volatility_21d")
        .agg(F.sum("n"))
        .scalar()
    )
    outliers = _compute_outlier_fences(value_counts, iqr_factor).select(
        "variable",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        F.col("n_beyond").alias("outlier_n"),
        percent(F.col("n_beyond"), row_count).alias("outlier_pct"),
    )
    with_all_variables = add_missing_labels(
        outliers, "variable", get_existing_columns(panel, KEY_VARIABLES)
    )
    return with_all_variables.fillna(0, ["outlier_n", "outlier_pct"])


def describe_columns(panel: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles per descriptive variable.

    ``known`` is an optional precomputed ``variable_distributions`` result covering these variables.
    """
    stats = distributions.describe(
        _select_distributions(panel, DESCRIPTIVE_VARIABLES, known), ["variable"]
    )
    return add_missing_labels(
        stats, "variable", get_existing_columns(panel, DESCRIPTIVE_VARIABLES)
    ).fillna(0, ["n"])


def box_stats(panel: DataFrame, iqr_factor: float = WHISKER_REACH) -> DataFrame:
    """Return box plot statistics for each key variable with non-null values."""
    value_counts = variable_distributions(panel, KEY_VARIABLES)
    return _compute_outlier_fences(value_counts, iqr_factor).select(
        "variable", *BOX_PLOT_STATS
    )


def histograms(panel: DataFrame, bins: int = 60) -> DataFrame:
    """Return a histogram for each key variable with non-null values."""
    return distributions.histogram(
        variable_distributions(panel, KEY_VARIABLES), ["variable"], bins
    )


def ticker_stats(panel: DataFrame) -> DataFrame:
    """Compute volatility, return and annualised Sharpe ratio per ticker, ranked by descending mean volatility."""
    mean_return = F.avg("returns")
    std_return = sample_std(F.col("returns"))
    stats = (
        add_missing_columns(panel, ["returns"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n"),
            F.avg("volatility_21d").alias("mean_vol"),
            F.median("volatility_21d").alias("median_vol"),
            F.max("volatility_21d").alias("max_vol"),
            mean_return.alias("mean_return"),
            std_return.alias("std_return"),
            (F.try_divide(mean_return, std_return) * math.sqrt(TRADING_DAYS)).alias(
                "sharpe"
            ),
        )
    )
    return with_position(stats, F.round("mean_vol", RANKING_DECIMALS), ["ticker"])


def volatility_ranking(panel: DataFrame) -> DataFrame:
    """Return volatility box plot statistics per ticker, ranked by median, along with the overall median."""
    values = panel.select(
        "ticker", F.col("volatility_21d").alias("value"), F.lit(1).alias("n")
    )
    with_quartiles = distributions.with_group_quantiles(
        values, ["ticker"], "value", distributions.QUARTILES
    )
    stats = distributions.compute_fence_stats(with_quartiles, ["ticker"], WHISKER_REACH)
    ranked = with_position(stats, F.round("median", RANKING_DECIMALS), ["ticker"])
    overall_median = distributions.exact_median(panel, "volatility_21d").scalar()
    return ranked.select(
        "ticker", "position", *BOX_PLOT_STATS, overall_median.alias("overall_median")
    )


def peak_volatility(panel: DataFrame) -> DataFrame:
    """Return the row with the highest realised volatility per ticker, breaking ties by earliest date."""
    sort_key = F.struct(-F.col("volatility_21d"), "date")
    peak = F.min_by(F.struct("date", *VOLATILITY_COLUMNS), sort_key)
    return panel.groupBy("ticker").agg(peak.alias("peak")).select("ticker", "peak.*")


def period_stats(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate volatility, return and news tone per ticker, for each period and for dates outside all periods."""
    return (
        tag_periods(add_missing_columns(panel, ["returns", NEWS_TONE]), periods)
        .groupBy("ticker", "period_name")
        .agg(
            F.count("*").alias("n"),
            F.avg("volatility_21d").alias("mean_vol"),
            F.max("volatility_21d").alias("max_vol"),
            F.sum("returns").alias("total_return"),
            F.avg(NEWS_TONE).alias("mean_sentiment"),
            pearson(F.col(NEWS_TONE), F.col("parkinson_vol")).alias("r"),
        )
    )


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """Return the lower triangle of the correlation matrix, using pairwise deletion of nulls."""
    pairs = [
        (col_a, col_b)
        for col_b, col_a in combinations(
            get_existing_columns(panel, CORRELATION_VARIABLES), 2
        )
    ]
    return pairwise_correlations(panel, pairs).toDF(
        "variable_a", "variable_b", "n", "r"
    )


def _correlation_pairs(panel: DataFrame) -> list[tuple[str, str]]:
    return list(
        product(get_existing_columns(panel, EXPLANATORY_VARIABLES), VOLATILITY_COLUMNS)
    )


def volatility_correlations(panel: DataFrame) -> DataFrame:
    """Correlate each sentiment and macro variable with both volatility measures and test for significance."""
    return with_correlation_p(
        pairwise_correlations(panel, _correlation_pairs(panel))
    ).select(
        F.col("x").alias("driver"),
        F.col("y").alias("target"),
        display_name(F.col("x")).alias("driver_label"),
        "n",
        "r",
        "p",
        significance_stars(F.col("p")).alias("stars"),
    )


def volatility_rank_correlations(panel: DataFrame) -> DataFrame:
    """Return the ``volatility_correlations`` pairs with Spearman's ``rho``. Expects a checkpointed panel."""
    pearson_df = pairwise_correlations(panel, _correlation_pairs(panel))
    spearman_df = rank_correlations(
        panel,
        get_existing_columns(panel, EXPLANATORY_VARIABLES),
        VOLATILITY_COLUMNS,
        KEY_COLUMNS,
    )
    return pearson_df.join(spearman_df.drop("n"), ["x", "y"], "left").toDF(
        "driver", "target", "n", "r", "rho"
    )


def clustered_volatility_correlations(panel: DataFrame) -> DataFrame:
    """Return the ``volatility_correlations`` pairs with standard errors clustered by ticker and month.

    A month is about as long as the rolling volatility window, so adjacent days, whose windows
    largely overlap, usually fall in the same cluster. The panel should be checkpointed.
    """
    correlations = clustered_correlations(
        panel, _correlation_pairs(panel), F.col("ticker"), F.trunc("date", "month")
    )
    renames = {
        "x": "driver",
        "y": "target",
        "n_first": "n_tickers",
        "n_second": "n_months",
    }
    return correlations.withColumnsRenamed(renames).withColumn(
        "stars", significance_stars(F.col("p"))
    )


def correlation_report(correlations: DataFrame) -> DataFrame:
    """Pivot ``volatility_correlations`` for display: one row per variable, with cells such as ``0.412***``."""
    formatted_r = F.when(F.isnotnull("r"), F.format_string("%.3f%s", "r", "stars"))
    pivot_cols = [
        F.max(F.when(F.col("target") == name, formatted_r)).alias(name)
        for name in VOLATILITY_COLUMNS
    ]
    variable = F.col("driver_label").alias("variable")
    return correlations.groupBy(variable).agg(F.max("n").alias("n"), *pivot_cols)


def smoothed_tone(panel: DataFrame, window_size: int = SMOOTHING_ROWS) -> DataFrame:
    """Return news tone and its rolling mean over each ticker's last ``window_size`` values."""
    tone = add_missing_columns(panel, [NEWS_TONE]).select(
        *KEY_COLUMNS, F.col(NEWS_TONE).alias("sentiment")
    )
    return rolling_mean(tone, "sentiment", window_size)


def volatility_with_periods(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the volatility of each ticker-day, tagged with its period."""
    return tag_periods(panel, periods).select(
        *KEY_COLUMNS, "period_name", "volatility_21d"
    )


def scatter_points(panel: DataFrame, size: int = SCATTER_POINTS) -> DataFrame:
    """Deterministically sample each sentiment measure paired with volatility. Scans the panel once per measure."""

    def sample_measure(measure: str) -> DataFrame:
        non_null_df = add_missing_columns(panel, [measure]).dropna(subset=[measure])
        x = F.col(measure).cast("double").alias("x")
        points = non_null_df.select(
            F.lit(measure).alias("variable"), *KEY_COLUMNS, x, "volatility_21d"
        )
        return sample_n(points, size, ["variable", *KEY_COLUMNS])

    return union_by_name(map(sample_measure, SENTIMENT_MEASURES))
