"""Check statistical tests, correlations and regressions against known values and reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    create_df,
    records,
    to_pandas,
)
from tonevol.columns import (
    CALM_REGIME,
    HIGH_TONE,
    LOW_TONE,
    STRESS_REGIME,
    VOLATILITY_COLUMNS,
)
from tonevol.operators import summaries, two_sample
from tonevol.operators.regression import ols_hc3
from tonevol.plans import explore, tone_effects

ASYMMETRY_TERMS = ["sent_neg", "sent_pos", "vix", "covid_trend"]
INTERACTION_TERMS = ["sentiment", "regime_dummy", "sent_x_regime", "vix", "covid_trend"]
TOLERANCE = 1e-6


@pytest.fixture
def days(any_dir):
    return to_pandas(run_sql_definition("sentiment_days", any_dir))


def compare_low_and_high_tone(days):
    samples = (
        days.vol_next[days.sent_group == group] for group in (LOW_TONE, HIGH_TONE)
    )
    return brute_force.two_sample_test(*samples)


def expected_significance_stars(p, otherwise):
    return (
        "*" * sum(p is not None and p < level for level in (0.05, 0.01, 0.001))
        or otherwise
    )


def test_two_sample_tests_match_known_values(spark):
    rows = [(value, True) for value in (3, 4, 5, 6)] + [
        (value, False) for value in (1, 2, 3)
    ]
    df = create_df(spark, [*rows, (99, None), (None, True)], "x double, first boolean")
    welch = two_sample.welch_test(df, "x", F.col("first"), []).first()
    mann_whitney = two_sample.mann_whitney(df, "x", F.col("first"), []).first()
    assert (welch.t, welch.dof, welch.cohens_d) == pytest.approx(
        (2.886751, 4.959184, 2.165064)
    )
    assert tuple(mann_whitney) == pytest.approx((11.5, 0.037231), abs=1e-6)


def test_regression_matches_known_values(spark):
    df = create_df(
        spark, zip((1, 2, 3, 4, 5, None), (2, 4, 5, 4, 5, 9)), "x double, y double"
    )
    fit_df = (
        ols_hc3(df, "y", ["x"], min_rows=5)
        .orderBy("term")
        .select("coef", "std_err", "p", "r2")
    )
    assert [tuple(row) for row in fit_df.collect()] == [
        pytest.approx((2.2, 1.689237, 0.192792, 0.6), abs=1e-6),
        pytest.approx((0.6, 0.429760, 0.162676, 0.6), abs=1e-6),
    ]


def test_regression_skips_only_small_or_degenerate_groups(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 50))
    groups = {
        "fine": (a, b, noise),
        "far from zero": (a + 1e6, b * 1e-6, noise),
        "too small": (a[:49], b[:49], noise[:49]),
        "constant term": (a, np.full(50, 0.1), noise),
        "dependent terms": (a, 0.3 - 0.7 * a, noise),
        "perfect fit": (a, b, 0.1 + 0.3 * a - b),
        "constant outcome": (a, b, np.full(50, 0.1)),
        "full leverage": (a, np.eye(50)[0], noise),
    }
    rows = [(name, *row) for name, columns in groups.items() for row in zip(*columns)]
    df = create_df(
        spark, rows, "name string, a double, b double, y double"
    ).repartition(3)
    fitted_groups = {
        row.name for row in ols_hc3(df, "y", ["a", "b"], ["name"]).collect()
    }
    assert fitted_groups == {"fine", "far from zero"}


def test_asymmetry_test_matches_reference_and_writes_supporting_tables(
    spark, any_dir, days, tmp_path
):
    result_df = tone_effects.sentiment_asymmetry_test(spark, any_dir, tmp_path)
    expected = [
        {"ticker": ticker, **compare_low_and_high_tone(group)}
        for ticker, group in days.groupby("ticker")
    ]
    assert_same_rows(result_df, expected, TOLERANCE)
    group_means_df = spark.read.parquet(f"{tmp_path}/sentiment_group_means.parquet")
    assert_same_rows(
        group_means_df, run_sql_definition("sentiment_group_means", any_dir)
    )
    assert spark.read.parquet(f"{tmp_path}/asymmetry_regression.parquet").count()


@pytest.mark.usefixtures("thin_slices")
def test_pooled_asymmetry_test_matches_reference(spark, any_dir, days):
    scopes = {
        "all": days,
        **{
            regime: days[days.regime == regime]
            for regime in (STRESS_REGIME, CALM_REGIME)
        },
    }
    expected = [
        {"scope": scope, **compare_low_and_high_tone(subset)}
        for scope, subset in scopes.items()
    ]
    assert_same_rows(
        tone_effects.pooled_asymmetry_test(spark, any_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize(
    ("job", "terms"),
    [
        (tone_effects.asymmetry_regression, ASYMMETRY_TERMS),
        (tone_effects.interaction_regression, INTERACTION_TERMS),
    ],
)
def test_per_ticker_regressions_match_reference(spark, any_dir, days, job, terms):
    expected = [
        {"ticker": ticker, **term}
        for ticker, group in days.groupby("ticker")
        for term in brute_force.robust_regression(group, "vol_next", terms)
    ]
    assert_same_rows(job(spark, any_dir), expected, TOLERANCE)


def test_regression_can_be_limited_to_complete_rows(spark, data_dir):
    complete_keys = to_pandas(run_sql_definition("clean_panel", data_dir)).dropna()[
        ["ticker", "date"]
    ]
    spy_days = (
        to_pandas(run_sql_definition("sentiment_days", data_dir))
        .merge(complete_keys)
        .query("ticker == 'SPY'")
    )
    fit_df = tone_effects.asymmetry_regression(spark, data_dir, complete_rows=True)
    expected = brute_force.robust_regression(spy_days, "vol_next", ASYMMETRY_TERMS)
    assert expected
    assert_same_rows(fit_df.where("ticker = 'SPY'").drop("ticker"), expected, TOLERANCE)


def test_pooled_regression_matches_reference(spark, any_dir, days):
    expected = brute_force.robust_regression(days, "vol_next", INTERACTION_TERMS)
    assert_same_rows(
        tone_effects.pooled_interaction_regression(spark, any_dir), expected, TOLERANCE
    )


def test_amplification_test_matches_reference_and_writes_supporting_tables(
    spark, any_dir, days, tmp_path
):
    def compare_regimes(group):
        stress = group[group.regime == STRESS_REGIME]
        calm = group[group.regime == CALM_REGIME]
        r_stress, r_calm = (
            brute_force.correlation(pdf.sentiment, pdf.vol_next)[0]
            for pdf in (stress, calm)
        )
        terms = brute_force.robust_regression(group, "vol_next", INTERACTION_TERMS)
        interaction = terms[3] if terms else {}
        return {
            "vix_median": group.vix.median(),
            "n_stress": len(stress),
            "n_calm": len(calm),
            "mean_vol_stress": stress.vol_next.mean() if len(stress) else None,
            "mean_vol_calm": calm.vol_next.mean(),
            "r_stress": r_stress,
            "r_calm": r_calm,
            "amplification": (
                None if None in (r_stress, r_calm) else abs(r_stress / r_calm)
            ),
            "interaction_coef": interaction.get("coef"),
            "interaction_p": interaction.get("p"),
            "supported": interaction.get("p", 1) < 0.05,
        }

    expected = [
        {"ticker": ticker, **compare_regimes(group)}
        for ticker, group in days.groupby("ticker")
    ]
    result_df = tone_effects.crisis_amplification_test(spark, any_dir, tmp_path)
    assert_same_rows(result_df, expected, TOLERANCE)
    for table in ("regime_slopes", "interaction_regression"):
        assert spark.read.parquet(f"{tmp_path}/{table}.parquet").count()


def test_regime_slopes_match_reference(spark, any_dir, days):
    expected = []
    for (ticker, regime), group in days.groupby(["ticker", "regime"]):
        r, p = brute_force.correlation(group.sentiment, group.vol_next)
        slope = (
            np.polyfit(group.sentiment, group.vol_next, 1)[0]
            if group.sentiment.std() > 1e-8
            else None
        )
        stats = {
            "n": len(group),
            "slope": slope,
            "r": r,
            "p": p,
            "stars": expected_significance_stars(p, "n.s."),
        }
        expected.append({"ticker": ticker, "regime": regime, **stats})
    assert_same_rows(tone_effects.regime_slopes(spark, any_dir), expected, TOLERANCE)


def test_volatility_correlations_and_report_match_reference(spark, any_dir):
    panel = to_pandas(run_sql_definition("clean_panel", any_dir))
    correlations = explore.volatility_correlations(spark, any_dir).collect()
    report = {
        row["variable"]: row
        for row in records(explore.correlation_report(spark, any_dir))
    }
    assert len(correlations) == len(summaries.EXPLANATORY_VARIABLES) * len(
        VOLATILITY_COLUMNS
    )
    for variable, target, label, n, r, p, stars in correlations:
        pairs = panel[[variable, target]].dropna()
        assert (label, n, stars) == (
            variable.replace("_", " ").title(),
            len(pairs),
            expected_significance_stars(p, ""),
        )
        expected = brute_force.correlation(pairs[variable], pairs[target])
        assert (r, p) == pytest.approx(expected, rel=TOLERANCE, abs=0)
        assert report[label][target] == f"{r:.3f}{stars}"


def fit_reference_trend_lines(points):
    for variable, group in points.dropna().groupby("variable"):
        slope, intercept = np.polyfit(group.x, group.volatility_21d, 1)
        r, p = brute_force.correlation(group.x, group.volatility_21d)
        fit = {"n": len(group), "slope": slope, "intercept": intercept, "r": r, "p": p}
        for point_no, x in enumerate(np.linspace(group.x.min(), group.x.max(), 100)):
            point = {"point_no": point_no, "x": x, "fitted": intercept + slope * x}
            yield {"variable": variable, **point, **fit}


def test_full_panel_trend_lines_match_reference(spark, any_dir):
    panel = to_pandas(run_sql_definition("clean_panel", any_dir))
    points = panel.melt("volatility_21d", explore.SENTIMENT_MEASURES, value_name="x")
    assert_same_rows(
        explore.sentiment_trend_lines(spark, any_dir),
        fit_reference_trend_lines(points),
        TOLERANCE,
    )


def test_sampled_trend_lines_match_reference(spark, odd_dir):
    points = to_pandas(explore.scatter_sample(spark, odd_dir, size=100))
    trend_lines_df = explore.scatter_trend_lines(spark, odd_dir, size=100)
    assert_same_rows(trend_lines_df, fit_reference_trend_lines(points), TOLERANCE)
