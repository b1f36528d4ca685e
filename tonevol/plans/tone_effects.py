"""Jobs that test whether low news tone precedes high volatility, and whether stress amplifies the effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import CALM_REGIME, KEY_COLUMNS, NEUTRAL_TONE, STRESS_REGIME
from tonevol.operators import hypotheses
from tonevol.operators.contrasts import OVERLAP_SESSIONS, TONE_CONTRASTS, mean_contrasts
from tonevol.operators.frames import add_missing_labels
from tonevol.operators.multiple_testing import control_discovery_rate
from tonevol.operators.sampling import sample_n
from tonevol.plans.inputs import load_cleaned_panel
from tonevol.runtime import cached, materialize, output_folder
from tonevol.sources.panel_files import write_tables

ALL_ROWS = "all"


def sentiment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker-day with next-day volatility, tone group, signed tone components and market regime."""
    return hypotheses.sentiment_days(
        load_cleaned_panel(spark, data_dir, hypotheses.INPUT_COLUMNS)
    )


def asymmetry_tables(days: DataFrame) -> dict[str, DataFrame]:
    """Build the H1 test, group means and regression tables. ``days`` should be cached."""
    return {
        "sentiment_asymmetry_test": hypotheses.asymmetry_test(days),
        "sentiment_group_means": hypotheses.group_means(days),
        "asymmetry_regression": hypotheses.asymmetry_regression(days),
    }


def amplification_tables(days: DataFrame) -> dict[str, DataFrame]:
    """Build the H2 test, regime slopes and regression tables. ``days`` should be cached."""
    regression = materialize(hypotheses.interaction_regression(days))
    return {
        "crisis_amplification_test": hypotheses.amplification_test(days, regression),
        "regime_slopes": hypotheses.regime_slopes(days),
        "interaction_regression": regression,
    }


def sentiment_asymmetry_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test per ticker whether volatility is higher after low-tone than after high-tone days.

    Also writes the test results, group means and regression to ``output_dir``.
    """
    folder = output_folder(spark, output_dir, "asymmetry")
    with cached(sentiment_days(spark, data_dir)) as days:
        written_tables = write_tables(spark, asymmetry_tables(days), folder)
    return written_tables["sentiment_asymmetry_test"]


def crisis_amplification_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test per ticker whether the tone-volatility relationship differs between stress and calm regimes.

    Also writes the test results, regime slopes and regression to ``output_dir``.
    """
    folder = output_folder(spark, output_dir, "amplification")
    with cached(sentiment_days(spark, data_dir)) as days:
        written_tables = write_tables(spark, amplification_tables(days), folder)
    return written_tables["crisis_amplification_test"]


def false_discovery_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose asymmetry or crisis effect stays significant after false discovery rate control.

    Across thousands of tickers, about 5% test significant by chance. Each hypothesis' tests over all
    tickers form one family, with its false discovery rate controlled at 5%.
    """
    with cached(sentiment_days(spark, data_dir)) as days:
        test_results = materialize(hypotheses.run_primary_tests(days))
    return control_discovery_rate(test_results, ["hypothesis"])


def sentiment_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean next-day volatility after low, neutral and high tone."""
    return hypotheses.group_means(sentiment_days(spark, data_dir))


def volatility_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of next-day volatility per ticker and tone group."""
    return hypotheses.volatility_density(sentiment_days(spark, data_dir))


def _regression_days(
    spark: SparkSession, data_dir: str, complete_rows: bool
) -> DataFrame:
    days = sentiment_days(spark, data_dir)
    if not complete_rows:
        return days
    return days.join(
        load_cleaned_panel(spark, data_dir).dropna(), list(KEY_COLUMNS), "left_semi"
    )


def asymmetry_regression(
    spark: SparkSession, data_dir: str, complete_rows: bool = False
) -> DataFrame:
    """Regress next-day volatility on negative and positive tone per ticker, with robust standard errors.

    With ``complete_rows``, drops days with a null in any panel column, even one the model does not use.
    """
    return hypotheses.asymmetry_regression(
        _regression_days(spark, data_dir, complete_rows)
    )


def interaction_regression(
    spark: SparkSession, data_dir: str, complete_rows: bool = False
) -> DataFrame:
    """Regress next-day volatility on tone, regime and their interaction per ticker, with robust standard errors.

    With ``complete_rows``, drops days with a null in any panel column, even one the model does not use.
    """
    return hypotheses.interaction_regression(
        _regression_days(spark, data_dir, complete_rows)
    )


def regime_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope and correlation of next-day volatility against tone, per ticker and regime."""
    return hypotheses.regime_slopes(sentiment_days(spark, data_dir))


def regime_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points on the fitted line of next-day volatility against tone, per ticker and regime."""
    return hypotheses.regime_lines(sentiment_days(spark, data_dir))


def group_regime_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ticker's mean next-day volatility by tone group and regime."""
    return hypotheses.regime_pivot(sentiment_days(spark, data_dir))


def group_regime_contrasts(
    spark: SparkSession, data_dir: str, lags: int = OVERLAP_SESSIONS
) -> DataFrame:
    """Test per ticker which differences between the cells of ``group_regime_pivot`` are significant.

    ``amplification`` is the low-minus-high tone contrast in the stress regime minus that in the calm
    regime. Standard errors account for autocorrelation up to ``lags`` sessions.
    """
    days = sentiment_days(spark, data_dir)
    return mean_contrasts(
        days, "vol_next", ["sent_group", "regime"], TONE_CONTRASTS, lags
    )


def regime_sample(spark: SparkSession, data_dir: str, size: int = 400) -> DataFrame:
    """Return a deterministic sample of days per ticker and regime, for plotting."""
    sampled_df = sample_n(
        sentiment_days(spark, data_dir), size, KEY_COLUMNS, by=["ticker", "regime"]
    )
    return sampled_df.select(*KEY_COLUMNS, "regime", "sentiment", "vol_next")


def pooled_asymmetry_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the asymmetry test pooled across all tickers, overall and within each regime."""
    non_neutral_df = sentiment_days(spark, data_dir).filter(
        F.col("sent_group") != NEUTRAL_TONE
    )
    days = materialize(non_neutral_df.select("sent_group", "regime", "vol_next"))
    scoped_df = days.withColumn("scope", F.explode(F.array(F.lit(ALL_ROWS), "regime")))
    test_results = hypotheses.asymmetry_test(scoped_df, ["scope"])
    all_scopes_df = add_missing_labels(
        test_results, "scope", [ALL_ROWS, STRESS_REGIME, CALM_REGIME]
    )
    return all_scopes_df.fillna({"n_neg": 0, "n_pos": 0, "supported": False})


def pooled_interaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tone-by-regime regression pooled across all tickers, with robust standard errors."""
    days = sentiment_days(spark, data_dir).drop(
        *KEY_COLUMNS, "sent_group", "sent_neg", "sent_pos", "regime"
    )
    return hypotheses.interaction_regression(materialize(days), by=())
