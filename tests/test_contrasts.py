"""Tests for mean contrasts against a regression on cell dummies with a full Bartlett weight matrix."""

import math

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    assert_same_rows,
    day,
    run_sql_definition,
    create_df,
    to_pandas,
)
from tonevol.columns import HIGH_TONE, LOW_TONE
from tonevol.operators.contrasts import mean_contrasts
from tonevol.plans import tone_effects

GAP_CONTRAST = {"gap": {("a",): 1, ("b",): -1}}


def create_series_df(spark, tickers):
    rows = [
        (name, day(n), *row)
        for name, columns in tickers.items()
        for n, row in enumerate(zip(*columns))
    ]
    return create_df(
        spark, rows, "ticker string, date date, label string, y double"
    ).repartition(3)


def generate_moving_average_noise(rng, size):
    return np.convolve(rng.normal(size=size + 20), np.ones(21) / 21, "valid")


def reference_contrast(labels, values, weights, lags):
    dummies = (labels[:, None] == np.array(list("abc"))).astype(float)
    pseudoinverse = np.linalg.pinv(dummies)
    means = pseudoinverse @ values
    influences = weights @ pseudoinverse * (values - dummies @ means)
    lag_matrix = np.abs(np.subtract.outer(range(len(values)), range(len(values))))
    hac_se = math.sqrt(
        influences @ np.maximum(1 - lag_matrix / (lags + 1), 0) @ influences
    )
    cells = [
        (weight, values[labels == label])
        for weight, label in zip(weights, "abc")
        if weight
    ]
    naive_se = math.sqrt(
        sum(weight**2 * cell.var(ddof=1) / len(cell) for weight, cell in cells)
    )
    p_value = math.erfc(abs(weights @ means) / hac_se / math.sqrt(2))
    return (
        sum(len(cell) for _, cell in cells),
        weights @ means,
        naive_se,
        hac_se,
        p_value,
    )


@pytest.mark.parametrize("lags", [0, 1, 20])
def test_standard_errors_match_regression_including_series_shorter_than_lags(
    spark, lags
):
    rng = np.random.default_rng(lags)
    tickers = {
        name: (
            rng.permutation(list("abc") * repeats),
            generate_moving_average_noise(rng, 3 * repeats),
        )
        for name, repeats in {"LONG": 50, "SHORT": 3}.items()
    }
    weights = {"gap": np.array([1, -1, 0]), "bend": np.array([0.5, 0.5, -1])}
    contrasts = {
        name: dict(zip(zip("abc"), row.tolist())) for name, row in weights.items()
    }
    assert_rows(
        mean_contrasts(
            create_series_df(spark, tickers), "y", ["label"], contrasts, lags
        ).drop("stars"),
        [
            (t, name, *reference_contrast(*tickers[t], weights[name], lags))
            for t in tickers
            for name in weights
        ],
    )


def test_handles_empty_single_row_and_constant_cells(spark):
    tickers = {
        "EMPTY": ("aab", [1.0, 2.0, None]),
        "SINGLE": ("aab", [1.0, 2.0, 4.0]),
        "FLAT": ("aaabbb", [0.1] * 3 + [0.7] * 3),
        "ELSEWHERE": (["c", None], [1.0, 2.0]),
    }
    assert_rows(
        mean_contrasts(create_series_df(spark, tickers), "y", ["label"], GAP_CONTRAST),
        [
            ("EMPTY", "gap", 2, None, None, None, None, ""),
            ("SINGLE", "gap", 3, -2.5, None, None, None, ""),
            ("FLAT", "gap", 6, -0.6, 0.0, 0.0, None, ""),
            ("ELSEWHERE", "gap", 0, None, None, None, None, ""),
        ],
    )


def test_hac_errors_give_fewer_false_positives_than_naive_errors_for_persistent_regimes(
    spark,
):
    rng = np.random.default_rng(5)
    labels = ("a" * 40 + "b" * 40) * 8
    tickers = {
        f"T{i}": (labels, generate_moving_average_noise(rng, len(labels)))
        for i in range(100)
    }
    results = to_pandas(
        mean_contrasts(create_series_df(spark, tickers), "y", ["label"], GAP_CONTRAST)
    )
    assert (
        (results.p < 0.05).mean()
        < 0.25
        < 0.5
        < (results.estimate.abs() > 1.96 * results.naive_error).mean()
    )


def test_rejects_negative_lags(spark):
    with pytest.raises(ValueError, match="lags"):
        mean_contrasts(
            create_series_df(spark, {}), "y", ["label"], GAP_CONTRAST, lags=-1
        )


def test_job_matches_sql_definition(spark, any_dir):
    actual = tone_effects.group_regime_contrasts(spark, any_dir)
    assert_same_rows(
        actual.drop("p", "stars"), run_sql_definition("tone_contrasts", any_dir)
    )


def test_amplification_equals_difference_in_differences_of_pivot(spark, planted_dir):
    pivot = to_pandas(tone_effects.group_regime_pivot(spark, planted_dir)).set_index(
        ["sent_group", "ticker"]
    )
    regime_diff = pivot.stress - pivot.calm
    actual = tone_effects.group_regime_contrasts(spark, planted_dir).where(
        "contrast = 'amplification'"
    )
    assert_rows(
        actual.select("ticker", "estimate"),
        (regime_diff[LOW_TONE] - regime_diff[HIGH_TONE]).items(),
    )
