"""Tests for search trends, period tagging, rolling means and pivots against hand-computed values."""

from datetime import date

import pytest

from tests.made_up import NAN
from tests.support import (
    TABLES,
    assert_rows,
    collect_column,
    day,
    create_df,
    append_input_rows,
)
from tonevol.columns import CALM_REGIME, HIGH_TONE, LOW_TONE, STRESS_REGIME
from tonevol.operators import hypotheses, series
from tonevol.plans import explore, feeds
from tonevol.plans.inputs import FeedOptions
from tonevol.settings import Period
from tonevol.sources.market import rescale_trend_chunks

WEEK = Period(day(0), day(6))


def test_earlier_chunk_takes_precedence_even_when_null(spark, tmp_path):
    append_input_rows(
        tmp_path,
        "search_trends",
        [(day(3), 2021, 99), (day(4), 2021, 98), (day(6), 2021, 7)],
    )
    append_input_rows(
        tmp_path,
        "search_trends",
        [(day(-1), 2020, 80), (day(2), 2020, 40), (day(3), 2020, None)],
    )
    append_input_rows(
        tmp_path, "search_trends", [(day(4), 2020, 0), (day(7), 2021, 100)]
    )
    assert collect_column(
        feeds.daily_search_trend(spark, tmp_path, WEEK), "covid_trend"
    ) == [0, 0, 40, 40, 0, 0, 7]


def test_yearly_csv_files_are_unioned_and_optionally_rescaled(spark, tmp_path):
    csv_dir = tmp_path / "search_trends.csv"
    csv_dir.mkdir()
    chunks = {2020: {1: 100, 2: "<1", 3: 20}, 2021: {3: 80, 5: 100}}
    for year, points in chunks.items():
        lines = [f"{day(offset)},{year},{value}" for offset, value in points.items()]
        (csv_dir / f"{year}.csv").write_text(
            "\n".join(["date,chunk_year,coronavirus", *lines])
        )
    unscaled = feeds.daily_search_trend(spark, tmp_path, WEEK)
    rescaled = feeds.daily_search_trend(
        spark, tmp_path, WEEK, FeedOptions(chain_trends=True)
    )
    assert collect_column(unscaled, "covid_trend") == [0, 100, 100, 20, 20, 100, 100]
    assert collect_column(rescaled, "covid_trend") == [0, 100, 100, 20, 20, 25, 25]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([10, 100, 50, 100, 25, 100], [1.25, 12.5, 12.5, 25, 25, 100]),
        ([100, 50, 100, 0, 30, 100], [100, 50, 50, 0, 15, 50]),
        ([100, None, 60, 100, 50, None], [100, None, 60, 100, 100, None]),
        ([0, 0, 0, None, 0, 0], [0, 0, 0, None, 0, 0]),
    ],
)
def test_chunks_are_rescaled_using_overlapping_weeks(spark, values, expected):
    weeks = [
        (day(0), 2020),
        (day(1), 2020),
        (day(1), 2021),
        (day(2), 2021),
        (day(2), 2022),
        (day(3), 2022),
    ]
    chunks = create_df(
        spark,
        [(*week, value) for week, value in zip(weeks, values)] * 2,
        TABLES["search_trends"],
    )
    assert (
        collect_column(
            rescale_trend_chunks(chunks), "coronavirus", ["date", "chunk_year"]
        )
        == expected
    )


def test_row_is_tagged_once_per_matching_period(spark):
    periods = [
        ("long", date(2020, 12, 31), date(2023, 1, 1)),
        ("one day", date(2023, 1, 1), date(2023, 1, 1)),
        ("reversed", date(2024, 1, 1), date(2020, 1, 1)),
        ("unused", date(2019, 1, 1), date(2019, 2, 1)),
    ]
    tags = [
        (date(2020, 12, 30), "outside"),
        (date(2020, 12, 31), "long"),
        (date(2022, 6, 1), "long"),
        (date(2023, 1, 1), "long"),
        (date(2023, 1, 1), "one day"),
        (date(2023, 1, 2), "outside"),
        (None, "outside"),
    ]
    dates_df = create_df(spark, [(row_date,) for row_date in dict(tags)], "date date")
    assert_rows(
        series.tag_periods(
            dates_df, create_df(spark, periods, TABLES["crisis_periods"])
        ),
        tags,
    )
    untagged = series.tag_periods(
        dates_df, create_df(spark, [], TABLES["crisis_periods"])
    )
    assert_rows(untagged, [(row_date, "outside") for row_date in dict(tags)])


def test_rolling_mean_window_counts_rows_not_days(spark, tmp_path):
    sentiment = {
        0: None,
        1: NAN,
        2: 1.0,
        3: 3.0,
        4: None,
        50: 1.0,
        51: 2.0,
        52: 2.0,
        400: 9.0,
        401: -6.0,
    }
    daily_scores = [
        ("A", day(offset), score) for offset, score in sentiment.items()
    ] + [("B", day(9), None)]
    volatility = {"volatility_21d": 0.2, "parkinson_vol": 0.2}
    rows = [
        dict(zip(("ticker", "date", "polygon_sentiment_mean"), row), **volatility)
        for row in daily_scores
    ]
    append_input_rows(
        tmp_path, "saved_panel", [{"row_id": -n, **row} for n, row in enumerate(rows)]
    )
    smoothed = explore.rolling_sentiment_mean(spark, tmp_path)
    # Cleaning forward-fills day 4 from day 3; the first two days have no earlier value to fill from.
    expected = zip(
        [2, 3, 4, 50, 51, 52, 400, 401],
        [1, 3, 3, 1, 2, 2, 9, -6],
        [1, 2, 7 / 3, 2, 2, 2, 3, 2],
    )
    assert_rows(
        smoothed,
        [
            ("A", day(offset), *values, min(n, 7))
            for n, (offset, *values) in enumerate(expected, 1)
        ],
    )


def test_pivot_returns_null_for_empty_cells_and_keeps_unseen_regime_columns(spark):
    schema = "ticker string, sent_group string, regime string, vol_next double"
    calm = [
        ("A", LOW_TONE, CALM_REGIME, 0.1),
        ("A", LOW_TONE, CALM_REGIME, 0.4),
        ("B", LOW_TONE, CALM_REGIME, 0.0),
    ]
    stress = [("A", LOW_TONE, STRESS_REGIME, 0.7), ("A", HIGH_TONE, STRESS_REGIME, 0.5)]
    assert_rows(
        hypotheses.regime_pivot(create_df(spark, calm + stress, schema)),
        [
            ("A", LOW_TONE, 0.25, 0.7),
            ("A", HIGH_TONE, None, 0.5),
            ("B", LOW_TONE, 0.0, None),
        ],
    )
    only_calm = hypotheses.regime_pivot(create_df(spark, calm, schema))
    assert_rows(only_calm, [("A", LOW_TONE, 0.25, None), ("B", LOW_TONE, 0.0, None)])
