"""Exploratory analysis jobs that compute the study's table and chart data from the cleaned panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import NEWS_TONE
from tonevol.functions.moments import pearson
from tonevol.operators import (
    autoregression,
    correlation,
    distributions,
    drift,
    outliers,
    recovery,
    series,
    smoothing,
    summaries,
)
from tonevol.operators.frames import melt, add_missing_columns, get_existing_columns
from tonevol.operators.summaries import (
    HISTOGRAM_BINS,
    SCATTER_POINTS,
    SENTIMENT_MEASURES,
    SMOOTHING_ROWS,
)
from tonevol.plans.inputs import load_cleaned_panel
from tonevol.runtime import materialize
from tonevol.sources.catalog import Catalog

# The (cause, effect) columns for each direction of the Granger causality test.
DIRECTIONS = {
    "sentiment_to_volatility": (NEWS_TONE, "parkinson_vol"),
    "volatility_to_sentiment": ("parkinson_vol", NEWS_TONE),
}
REGRESSED_SERIES = ("parkinson_vol", "returns", "vix", NEWS_TONE)
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
RANK_ERROR = 0.0005
TREND_COLUMNS = (
    "variable",
    "point_no",
    "x",
    "fitted",
    "n",
    "slope",
    "intercept",
    "r",
    "p",
)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each key variable using a threshold of three interquartile ranges."""
    return summaries.iqr_outliers(
        load_cleaned_panel(spark, data_dir, summaries.KEY_VARIABLES)
    )


def outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-days where a key variable is outside its box plot whiskers, with the distance."""
    return outliers.find_outliers(
        materialize(load_cleaned_panel(spark, data_dir, summaries.KEY_VARIABLES))
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for the key variables."""
    return summaries.describe_columns(
        load_cleaned_panel(spark, data_dir, summaries.DESCRIPTIVE_VARIABLES)
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram, mean and median for each key variable."""
    return summaries.histograms(
        load_cleaned_panel(spark, data_dir, summaries.KEY_VARIABLES), bins
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the key variables."""
    return summaries.box_stats(
        load_cleaned_panel(spark, data_dir, summaries.KEY_VARIABLES)
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact year-over-year distribution drift of each key variable."""
    variables = summaries.KEY_VARIABLES
    return drift.compute_yearly_drift(
        load_cleaned_panel(spark, data_dir, variables), variables
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key variables' quartiles and tail quantiles with single-pass sketches, for very large panels."""
    variables = summaries.KEY_VARIABLES
    panel = add_missing_columns(
        load_cleaned_panel(spark, data_dir, variables), variables
    )
    probabilities = [percent / 100 for percent in PERCENTS]
    quantiles = distributions.approx_quantiles(
        panel, variables, probabilities, RANK_ERROR
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(PERCENTS)), "estimates"))
    exploded = quantiles.select(
        "variable", "n", by_percent.alias("percent", "estimate")
    )
    return exploded.select("variable", "percent", "n", "estimate")


def ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, return and Sharpe ratio per ticker, ranked by descending volatility."""
    return summaries.ticker_stats(load_cleaned_panel(spark, data_dir, ["returns"]))


def ticker_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by median volatility, with box plot statistics and the overall median."""
    return summaries.volatility_ranking(load_cleaned_panel(spark, data_dir, []))


def yearly_volatility_ranks(
    spark: SparkSession, data_dir: str, bands: int = drift.BANDS
) -> DataFrame:
    """Rank tickers by descending median volatility within each year and bucket them into bands."""
    return drift.rank_tickers_by_year(
        load_cleaned_panel(spark, data_dir, []), "volatility_21d", bands
    )


def volatility_rank_migration(
    spark: SparkSession, data_dir: str, bands: int = drift.BANDS
) -> DataFrame:
    """Count the tickers that stay in or move between volatility bands year over year."""
    return drift.count_band_transitions(yearly_volatility_ranks(spark, data_dir, bands))


def peak_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each ticker's peak realised volatility."""
    return summaries.peak_volatility(load_cleaned_panel(spark, data_dir, []))


def volatility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's realised volatility surges, with duration and peak, ranked by descending peak."""
    return outliers.find_surge_episodes(
        load_cleaned_panel(spark, data_dir, []), "volatility_21d"
    )


def rolling_sentiment_mean(
    spark: SparkSession, data_dir: str, rows: int = SMOOTHING_ROWS
) -> DataFrame:
    """Compute each ticker's rolling mean of news tone over the last ``rows`` trading days."""
    return summaries.smoothed_tone(
        load_cleaned_panel(spark, data_dir, [NEWS_TONE]), rows
    )


def sentiment_smoothing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the news tone moving average that best tracks each ticker's next-day volatility, and check its stability."""
    panel = add_missing_columns(
        load_cleaned_panel(spark, data_dir, [NEWS_TONE]), [NEWS_TONE]
    )
    return smoothing.evaluate_smoothers(panel, NEWS_TONE, "parkinson_vol")


def tag_crisis_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker-day's volatility, labelled with its crisis period."""
    periods = Catalog(spark, data_dir).read("crisis_periods")
    return summaries.volatility_with_periods(
        load_cleaned_panel(spark, data_dir, []), periods
    )


def crisis_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volatility, return and news tone per ticker for each crisis and for non-crisis days."""
    periods = Catalog(spark, data_dir).read("crisis_periods")
    return summaries.period_stats(
        load_cleaned_panel(spark, data_dir, ["returns", NEWS_TONE]), periods
    )


def crisis_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the key variables' distributions and outlier concentration for each crisis and for non-crisis days."""
    panel = materialize(load_cleaned_panel(spark, data_dir, summaries.KEY_VARIABLES))
    return outliers.period_distributions(
        panel, Catalog(spark, data_dir).read("crisis_periods")
    )


def crisis_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rise in realised volatility and the recovery time for each ticker and crisis."""
    periods = Catalog(spark, data_dir).read("crisis_periods")
    return recovery.compute_recoveries(
        load_cleaned_panel(spark, data_dir, []), "volatility_21d", periods
    )


def crisis_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tickers whose volatility is still elevated, by crisis and sessions since the peak."""
    return recovery.recovery_curves(crisis_recovery(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of twelve market and sentiment variables."""
    return summaries.correlation_matrix(
        load_cleaned_panel(spark, data_dir, summaries.CORRELATION_VARIABLES)
    )


def volatility_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment and macro variables with both volatility measures and test for significance."""
    return summaries.volatility_correlations(
        load_cleaned_panel(spark, data_dir, summaries.EXPLANATORY_VARIABLES)
    )


def volatility_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volatility correlations with rank correlations, which are robust to outliers."""
    panel = materialize(
        load_cleaned_panel(spark, data_dir, summaries.EXPLANATORY_VARIABLES)
    )
    return summaries.volatility_rank_correlations(panel)


def clustered_volatility_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the volatility correlations without assuming that ticker-days are independent."""
    panel = materialize(
        load_cleaned_panel(spark, data_dir, summaries.EXPLANATORY_VARIABLES)
    )
    return summaries.clustered_volatility_correlations(panel)


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the volatility correlations as a report with rounded values and significance markers."""
    return summaries.correlation_report(volatility_correlations(spark, data_dir))


def sentiment_lead_lag(
    spark: SparkSession, data_dir: str, reach: int = 10
) -> DataFrame:
    """Cross-correlate news tone and volatility per ticker at leads and lags of up to ``reach`` sessions."""
    panel = add_missing_columns(
        load_cleaned_panel(spark, data_dir, [NEWS_TONE]), [NEWS_TONE]
    )
    tone = F.col(NEWS_TONE)
    volatility = F.col("shifted")
    return (
        series.with_session_offsets(panel, F.col("parkinson_vol"), reach, "shifted")
        .groupBy("ticker", "session_offset")
        .agg(
            F.regr_count(volatility, tone).alias("n"),
            pearson(tone, volatility).alias("r"),
        )
    )


def sentiment_granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Granger causality between news tone and volatility in both directions for each ticker.

    Each direction is tested with one to five lags. The result is null if there are fewer than 50
    complete rows, the regressors are collinear, or the fit is perfect.
    """
    return autoregression.run_granger_tests(
        load_cleaned_panel(spark, data_dir, [NEWS_TONE]), DIRECTIONS
    )


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ticker's series for a unit root, which can make the study's regressions spurious.

    The result is null if there are fewer than 50 values, the regressors are collinear, or the fit is perfect.
    """
    return autoregression.run_unit_root_tests(
        load_cleaned_panel(spark, data_dir, REGRESSED_SERIES), REGRESSED_SERIES
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_POINTS
) -> DataFrame:
    """Draw a deterministic uniform sample of each sentiment measure for plotting against volatility."""
    panel = load_cleaned_panel(spark, data_dir, SENTIMENT_MEASURES)
    return summaries.scatter_points(materialize(panel.drop("parkinson_vol")), size)


def _trend_lines(points: DataFrame) -> DataFrame:
    fits = correlation.fit_linear_regressions(
        points, "x", "volatility_21d", ["variable"]
    )
    return correlation.generate_fitted_points(fits.filter(F.col("n") > 2)).select(
        *TREND_COLUMNS
    )


def sentiment_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression line of volatility on each sentiment measure using all rows."""
    panel = load_cleaned_panel(spark, data_dir, SENTIMENT_MEASURES)
    return _trend_lines(
        melt(
            panel,
            get_existing_columns(panel, SENTIMENT_MEASURES),
            ["volatility_21d"],
            value="x",
        )
    )


def scatter_trend_lines(
    spark: SparkSession, data_dir: str, size: int = SCATTER_POINTS
) -> DataFrame:
    """Fit regression lines to the ``scatter_sample`` points, to overlay on the scatter plots."""
    return _trend_lines(scatter_sample(spark, data_dir, size))
