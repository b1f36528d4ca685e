"""Test moving averages against pandas, and span selection on synthetic data with a known span."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows, day, create_df
from tonevol.operators.smoothing import smooth_series, evaluate_smoothers


def create_panel_df(spark, columns_by_ticker):
    rows = [
        (ticker, day(n), *row)
        for ticker, columns in columns_by_ticker.items()
        for n, row in enumerate(zip(*columns))
    ]
    return create_df(
        spark, rows, "ticker string, date date, x double, y double"
    ).repartition(3)


def test_moving_averages_match_pandas_on_long_series_with_gaps(spark):
    values = pd.Series(np.random.default_rng(2).normal(5, 1, 1_300)).mask(
        lambda x: x < 4
    )
    panel_df = create_panel_df(
        spark, {"A": [values.astype(object).where(pd.notna, None)] * 2}
    )
    non_null = values.dropna()
    means = {
        ("rolling", span): non_null.rolling(span, min_periods=1).mean()
        for span in (1, 2, 50)
    }
    means |= {("exponential", span): non_null.ewm(span=span).mean() for span in (2, 50)}
    assert_rows(
        smooth_series(panel_df, "x", [50, 1, 2, 2]).drop("ticker", "x", "y"),
        [
            (day(n), *smoother, value)
            for smoother, mean in means.items()
            for n, value in mean.items()
        ],
        tolerance=1e-13,
    )


def test_selects_true_span_without_using_holdout_rows(spark):
    signal = pd.Series(np.random.default_rng(3).normal(size=201))
    rolling_mean = signal.rolling(7, min_periods=1).mean()
    ewm_mean = signal.ewm(span=3).mean()
    outcomes = {
        "WEEKLY": rolling_mean,
        "FADING": -ewm_mean,
        "TURNED": rolling_mean.where(signal.index < 160, 99 * signal),
    }
    panel_df = create_panel_df(
        spark,
        {
            ticker: (signal, outcome.shift(fill_value=0.0))
            for ticker, outcome in outcomes.items()
        },
    )
    assert_rows(
        evaluate_smoothers(panel_df, "x", "y", [1, 3, 7])
        .where("is_chosen")
        .drop("is_chosen"),
        [
            ("WEEKLY", "rolling", 7, 160, 1.0, 40, 1.0),
            ("FADING", "exponential", 3, 160, -1.0, 40, -1.0),
            ("TURNED", "rolling", 7, 160, 1.0, 40, rolling_mean[160:200].corr(signal)),
        ],
    )


def test_selects_shortest_span_on_tie_and_none_for_constant_series(spark):
    columns_by_ticker = {
        "TIED": ([0.1, 0.7, 0.2, 0.9], [1.0, 2.0, 3.0, 4.0]),
        "STUCK": ([0.1] * 30, np.arange(30.0)),
        "ONE": ([0.1], [1.0]),
        "SILENT": ([None, None], [1.0, 2.0]),
    }
    results = evaluate_smoothers(
        create_panel_df(spark, columns_by_ticker), "x", "y", [3, 7]
    ).collect()
    assert [row[:3] for row in results if row.is_chosen] == [("TIED", "rolling", 3)]
    assert {(row.ticker, row.r_early is None) for row in results} == {
        ("TIED", False),
        ("STUCK", True),
        ("ONE", True),
    }


@pytest.mark.parametrize("spans", [[], [0, 3]])
def test_rejects_empty_or_non_positive_spans(spark, spans):
    with pytest.raises(ValueError, match="spans"):
        smooth_series(create_panel_df(spark, {}), "x", spans)
