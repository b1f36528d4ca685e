"""Statistical tests of the two hypotheses about news tone and next-day volatility.

*Asymmetry*: volatility is higher after low-tone days than after high-tone days.
*Amplification*: the relationship between tone and volatility differs between stressed and calm markets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.columns import (
    CALM_REGIME,
    HIGH_TONE,
    KEY_COLUMNS,
    LOW_TONE,
    NEWS_TONE,
    STRESS_REGIME,
)
from tonevol.functions.labels import market_regime, quantile_group
from tonevol.functions.moments import pearson, sample_std
from tonevol.functions.significance import is_true, significance_stars
from tonevol.operators.correlation import fit_linear_regressions, generate_fitted_points
from tonevol.operators.distributions import kde, with_group_quantiles
from tonevol.operators.frames import add_missing_columns, get_existing_columns
from tonevol.operators.regression import ols_hc3
from tonevol.operators.series import ticker_date_window, ticker_window
from tonevol.operators.two_sample import mann_whitney, welch_test
from tonevol.settings import SIGNIFICANCE

CONTROLS = ("vix", "covid_trend")
INPUT_COLUMNS = (NEWS_TONE, *CONTROLS)
Z_95_ROUNDED = 1.96
# Dispersion and correlation values below this threshold are considered negligible.
EPSILON = 1e-8
MIN_DENSITY = 1e-12


def sentiment_days(panel: DataFrame) -> DataFrame:
    """Derive test inputs from a clean panel: next-day volatility, tone group, piecewise tone and regime.

    Thresholds are computed per ticker: quartiles before incomplete rows are dropped, and medians
    after. ``sent_neg`` is an absolute value, so below a positive median it also increases with
    positive tone.
    """
    tone = F.col("sentiment")
    median_tone = F.col("median_tone")
    panel = add_missing_columns(panel, [NEWS_TONE, "vix"])
    daily_df = panel.select(
        *KEY_COLUMNS,
        F.col(NEWS_TONE).alias("sentiment"),
        F.lead("parkinson_vol").over(ticker_date_window()).alias("vol_next"),
        *get_existing_columns(panel, CONTROLS),
    )
    medians = {
        "median_tone": F.percentile(tone, 0.5).over(ticker_window()),
        "median_vix": F.percentile("vix", 0.5).over(ticker_window()),
    }
    regime = market_regime(F.col("vix"), F.col("median_vix"))
    stress_dummy = (regime == STRESS_REGIME).cast("int")
    return (
        with_group_quantiles(
            daily_df, ["ticker"], "sentiment", {"q1": 0.25, "q3": 0.75}
        )
        .dropna(subset=["vol_next", "sentiment", "vix"])
        .withColumns(medians)
        .select(
            *daily_df.columns,
            quantile_group(tone, F.col("q1"), F.col("q3")).alias("sent_group"),
            F.abs(F.least(tone, median_tone)).alias("sent_neg"),
            F.greatest(tone, median_tone).alias("sent_pos"),
            regime.alias("regime"),
            stress_dummy.alias("regime_dummy"),
            (tone * stress_dummy + 0.0).alias("sent_x_regime"),
        )
    )


def group_means(daily_df: DataFrame) -> DataFrame:
    """Compute mean next-day volatility and its 95% CI half-width per ticker and tone group."""
    half_width = Z_95_ROUNDED * sample_std(F.col("vol_next")) / F.sqrt(F.count("*"))
    return daily_df.groupBy("ticker", "sent_group").agg(
        F.count("*").alias("n"),
        F.avg("vol_next").alias("mean_vol_next"),
        half_width.alias("half_width"),
    )


def volatility_density(daily_df: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of next-day volatility per ticker and tone group."""
    density = F.when(F.col("density") < MIN_DENSITY, 0.0).otherwise(F.col("density"))
    return kde(daily_df, "vol_next", ["ticker", "sent_group"]).withColumn(
        "density", density
    )


def regime_pivot(daily_df: DataFrame) -> DataFrame:
    """Compute mean next-day volatility per ticker and tone group, pivoted by regime."""
    pivot_df = (
        daily_df.groupBy("ticker", "sent_group")
        .pivot("regime", [CALM_REGIME, STRESS_REGIME])
        .avg("vol_next")
    )
    return pivot_df.withColumnsRenamed({CALM_REGIME: "calm", STRESS_REGIME: "stress"})


def _is_low_tone() -> Column:
    """Return true for low-tone days, false for high-tone days and null otherwise."""
    group = F.col("sent_group")
    return F.when(group.isin(LOW_TONE, HIGH_TONE), group == LOW_TONE)


def asymmetry_test(daily_df: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Compare low-tone and high-tone days per group. ``supported`` is based on Welch's t-test."""
    is_low = _is_low_tone()
    welch_df = welch_test(daily_df, "vol_next", is_low, by)
    mann_whitney_df = mann_whitney(
        daily_df, "vol_next", is_low, by, small_groups="ticker" in by
    )
    return welch_df.join(mann_whitney_df, list(by), "left").select(
        *by,
        F.col("n_a").alias("n_neg"),
        F.col("n_b").alias("n_pos"),
        F.col("mean_a").alias("mean_neg"),
        F.col("mean_b").alias("mean_pos"),
        "mean_diff",
        "t",
        "dof",
        "p_welch",
        "cohens_d",
        "u",
        "p_rank",
        is_true(F.col("p_welch") < SIGNIFICANCE).alias("supported"),
    )


def asymmetry_regression(
    daily_df: DataFrame, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Regress next-day volatility on the low and high tone components and available controls."""
    return ols_hc3(
        daily_df,
        "vol_next",
        ["sent_neg", "sent_pos", *get_existing_columns(daily_df, CONTROLS)],
        by,
    )


def interaction_regression(
    daily_df: DataFrame, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Regress next-day volatility on tone, regime, their interaction and available controls."""
    terms = [
        "sentiment",
        "regime_dummy",
        "sent_x_regime",
        *get_existing_columns(daily_df, CONTROLS),
    ]
    return ols_hc3(daily_df, "vol_next", terms, by)


def fit_regime_regressions(daily_df: DataFrame) -> DataFrame:
    """Fit a linear regression of next-day volatility on tone per ticker and regime."""
    return fit_linear_regressions(
        daily_df, "sentiment", "vol_next", ["ticker", "regime"], EPSILON
    )


def regime_lines(daily_df: DataFrame) -> DataFrame:
    """Generate points along the fitted lines from ``fit_regime_regressions``."""
    return generate_fitted_points(fit_regime_regressions(daily_df)).select(
        "ticker", "regime", "point_no", "x", "fitted"
    )


def regime_slopes(daily_df: DataFrame) -> DataFrame:
    """Return the slope, correlation and significance of each fit from ``fit_regime_regressions``."""
    stars = significance_stars(F.col("p"), otherwise="n.s.")
    return fit_regime_regressions(daily_df).select(
        "ticker", "regime", "n", "slope", "r", "p", stars.alias("stars")
    )


def amplification_test(daily_df: DataFrame, regression_df: DataFrame) -> DataFrame:
    """Compare the regimes per ticker, using the output of ``interaction_regression``.

    The test is two-sided: a weaker relationship under stress also counts as ``supported``.
    """
    regimes = {"stress": STRESS_REGIME, "calm": CALM_REGIME}

    def regime_volatility(regime: str) -> Column:
        return F.when(F.col("regime") == regimes[regime], F.col("vol_next"))

    regime_stats = daily_df.groupBy("ticker").agg(
        F.median("vix").alias("vix_median"),
        *[F.count(regime_volatility(name)).alias(f"n_{name}") for name in regimes],
        *[F.avg(regime_volatility(name)).alias(f"mean_vol_{name}") for name in regimes],
        *[
            pearson(F.col("sentiment"), regime_volatility(name)).alias(f"r_{name}")
            for name in regimes
        ],
    )
    abs_calm_corr = F.when(
        F.isnotnull("r_calm"), F.greatest(F.abs("r_calm"), F.lit(EPSILON))
    )
    interaction = regression_df.filter(F.col("term") == "sent_x_regime").select(
        "ticker",
        F.col("coef").alias("interaction_coef"),
        F.col("p").alias("interaction_p"),
    )
    return (
        regime_stats.withColumn("amplification", F.abs("r_stress") / abs_calm_corr)
        .join(interaction, "ticker", "left")
        .withColumn("supported", is_true(F.col("interaction_p") < SIGNIFICANCE))
    )


def run_primary_tests(daily_df: DataFrame) -> DataFrame:
    """Return ``effect`` and ``p_value`` per ticker and ``hypothesis``. The input should be cached."""
    asymmetry = welch_test(daily_df, "vol_next", _is_low_tone(), ["ticker"])
    interaction = interaction_regression(daily_df).filter(
        F.col("term") == "sent_x_regime"
    )
    joined_df = asymmetry.join(
        interaction.select("ticker", "coef", "p"), "ticker", "left"
    )
    stack_expr = F.stack(
        F.lit(2), F.lit("H1"), "mean_diff", "p_welch", F.lit("H2"), "coef", "p"
    )
    return joined_df.select(
        "ticker", stack_expr.alias("hypothesis", "effect", "p_value")
    )
