"""Test crisis recoveries and recovery curves against hand-computed values."""

import math

import pytest

from tests.support import assert_rows, day, create_df
from tonevol.operators.recovery import compute_recoveries, recovery_curves

PERIODS_SCHEMA = "period_name string, start_date date, end_date date"


def create_series_df(spark, **values_by_ticker):
    rows = [
        (ticker, day(n), value)
        for ticker, values in values_by_ticker.items()
        for n, value in enumerate(values)
    ]
    return create_df(spark, rows, "ticker string, date date, value double")


def test_classifies_each_recovery_status(spark):
    series_df = create_series_df(
        spark,
        BACK=[50, 1, 3, 4, 10, 10, 6, None, math.nan, 2, 99],
        GONE=[2, 2, 2, 4, 3, 8, 7, 6],
        LAST=[0, 0, 0, 5],
        FLAT=[0.1] * 8,
        NEW=[None, None, None, None, 9, 1],
        EARLY=[1, 2],
    )
    periods_df = create_df(
        spark,
        [("crash", day(3), day(5)), ("backwards", day(5), day(3))],
        PERIODS_SCHEMA,
    )
    assert_rows(
        compute_recoveries(series_df, "value", periods_df, baseline_sessions=2),
        [
            ("BACK", "crash", 2, 2.0, day(4), 10.0, 5.0, 2, day(9), 3, "recovered"),
            ("GONE", "crash", 2, 2.0, day(5), 8.0, 4.0, None, None, 2, "still raised"),
            ("LAST", "crash", 2, 0.0, day(3), 5.0, None, None, None, 0, "still raised"),
            ("FLAT", "crash", 2, 0.1, day(3), 0.1, 1.0, None, None, None, "unaffected"),
            (
                "NEW",
                "crash",
                0,
                None,
                day(4),
                9.0,
                None,
                None,
                None,
                None,
                "no baseline",
            ),
        ],
    )


def test_overlapping_periods_have_independent_baselines(spark):
    periods_df = create_df(
        spark, [("wide", day(1), day(3)), ("outside", day(2), day(2))], PERIODS_SCHEMA
    )
    result_df = compute_recoveries(
        create_series_df(spark, AAA=[1, 5, 9, 3, 2, 1]), "value", periods_df
    )
    assert_rows(
        result_df.select("period_name", "n_before", "baseline", "sessions_raised"),
        [("wide", 1, 1.0, 3), ("outside", 2, 3.0, 1)],
    )


def test_rejects_zero_baseline_sessions(spark):
    with pytest.raises(ValueError, match="at least one"):
        compute_recoveries(
            create_series_df(spark),
            "value",
            create_df(spark, [], PERIODS_SCHEMA),
            baseline_sessions=0,
        )


def test_censored_tickers_stay_at_risk_until_last_observation(spark):
    outcomes = [
        ("crash", 0, "still raised"),
        ("crash", 2, "recovered"),
        ("crash", 2, "still raised"),
        ("crash", 5, "recovered"),
        ("crash", 8, "recovered"),
        ("crash", None, "unaffected"),
        ("slump", 4, "still raised"),
        ("lull", None, "no baseline"),
    ]
    assert_rows(
        recovery_curves(
            create_df(
                spark,
                outcomes,
                "period_name string, sessions_raised int, status string",
            )
        ),
        [
            ("crash", 0, 5, 0, 1, 1.0, 0.0),
            ("crash", 2, 4, 1, 1, 3 / 4, 3 / 4 * math.sqrt(1 / 12)),
            ("crash", 5, 2, 1, 0, 3 / 8, 3 / 8 * math.sqrt(1 / 12 + 1 / 2)),
            ("crash", 8, 1, 1, 0, 0.0, None),
            ("slump", 4, 1, 0, 1, 1.0, 0.0),
        ],
    )
