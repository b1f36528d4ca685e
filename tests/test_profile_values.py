"""Test gap, coverage, cardinality and volume profiles against hand-computed values for synthetic rows."""

import json

import pytest

from tests.made_up import INF, NAN
from tests.support import (
    assert_rows,
    day,
    create_df,
    get_shuffle_partition_sizes,
    append_input_rows,
    to_pandas,
)
from tonevol.operators import gaps, profiling
from tonevol.plans import feeds, quality
from tonevol.settings import Period

COLUMNS = (
    "ticker",
    "date",
    "vix",
    "polygon_sentiment_mean",
    "fear_greed_value",
    "volatility_21d",
)
ROWS = [
    ("SPY", day(0), None, 0.0, 7, NAN),
    ("SPY", day(1), NAN, -0.0, 7, 0.2),
    ("SPY", day(1), 20.0, 0.9, 3, 0.2),
    ("SPY", day(2), 20.0, 0.0, 3, 0.2),
    ("SPY", day(5), INF, 0.5, None, 0.2),
    ("SPY", day(6), 20.0, 0.5, 9, 0.2),
    ("spy", day(3), -INF, NAN, None, 0.2),
    ("Ä", day(1), 10.0, INF, None, 0.2),
    ("Ä", day(2), NAN, 0.5, None, 0.2),
    ("ZZ", day(9), INF, -0.25, None, INF),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("profiles")
    rows = [
        {"row_id": n, "parkinson_vol": 0.1, **dict(zip(COLUMNS, row))}
        for n, row in enumerate(ROWS)
    ]
    append_input_rows(input_dir, "saved_panel", rows[:4])
    append_input_rows(input_dir, "saved_panel", rows[4:])
    return input_dir


def test_missing_profile_counts_only_null_and_nan_and_uses_lower_grade_at_threshold(
    spark,
):
    def make_column(missing_values, fill_value):
        return [*missing_values, *[fill_value] * (20 - len(missing_values))]

    columns = {
        "a double": make_column([NAN], INF),
        "Z int": make_column([None], 0),
        "b double": make_column([None, NAN], -0.0),
        "c string": make_column([None] * 10, "NaN"),
        "d double": make_column([NAN] * 11, -INF),
        "e string": make_column([], ""),
    }
    assert_rows(
        profiling.missing_profile(
            create_df(spark, zip(*columns.values()), ", ".join(columns))
        ),
        [
            ("d", 11, 55.0, "high", 1),
            ("c", 10, 50.0, "medium", 2),
            ("b", 2, 10.0, "medium", 3),
            ("Z", 1, 5.0, "low", 4),
            ("a", 1, 5.0, "low", 5),
        ],
    )


def test_coverage_counts_infinities_and_duplicates_but_not_nan(spark, folder):
    coverage_df = quality.source_coverage(spark, folder)
    assert_rows(
        coverage_df.where("column_name = 'vix' OR ticker = 'Ä'"),
        [
            ("SPY", "vix", 6, 4, 400 / 6, 70.0),
            ("spy", "vix", 1, 1, 100.0, 70.0),
            ("ZZ", "vix", 1, 1, 100.0, 70.0),
            ("Ä", "vix", 2, 1, 50.0, 70.0),
            ("Ä", "polygon_sentiment_mean", 2, 2, 100.0, 90.0),
            ("Ä", "fear_greed_value", 2, 0, 0.0, 50.0),
            ("Ä", "news_sentiment_mean", 2, 0, 0.0, 0.0),
            ("Ä", "twitter_sentiment_mean", 2, 0, 0.0, 0.0),
        ],
    )


def test_mode_breaks_ties_by_smallest_value_and_treats_signed_zeros_as_equal(
    spark, folder
):
    profile_df = quality.constant_profile(spark, folder)
    assert_rows(
        profile_df.where("distinct_n > 0 OR column_name = 'returns'"),
        [
            ("vix", 2, 20.0, 3, 30.0),
            ("polygon_sentiment_mean", 4, 0.0, 3, 30.0),
            ("fear_greed_value", 3, 3.0, 2, 20.0),
            ("volatility_21d", 1, 0.2, 8, 80.0),
            ("parkinson_vol", 1, 0.1, 10, 100.0),
            ("returns", 0, None, 0, 0.0),
        ],
    )


def test_panel_overview_before_and_after_cleaning(spark, folder):
    assert_rows(
        quality.panel_overview(spark, folder),
        [
            ("raw", 10, day(0), day(9), ["SPY", "ZZ", "spy", "Ä"], 4, 6, 4),
            ("clean", 7, day(1), day(6), ["SPY", "spy", "Ä"], 3, 4, 2),
        ],
    )


def test_coverage_gaps_span_consecutive_sessions_per_ticker(spark, folder):
    assert_rows(
        quality.coverage_gaps(spark, folder).where(
            "column_name = 'vix' OR ticker = 'SPY'"
        ),
        [
            ("SPY", "vix", day(0), day(0), 1, "leading"),
            ("SPY", "vix", day(5), day(5), 1, "inner"),
            ("SPY", "fear_greed_value", day(5), day(5), 1, "inner"),
            ("SPY", "news_sentiment_mean", day(0), day(6), 5, "whole"),
            ("SPY", "twitter_sentiment_mean", day(0), day(6), 5, "whole"),
            ("spy", "vix", day(3), day(3), 1, "whole"),
            ("ZZ", "vix", day(9), day(9), 1, "whole"),
            ("Ä", "vix", day(2), day(2), 1, "trailing"),
        ],
    )


def test_stale_run_ends_at_gap_but_not_at_later_duplicate(spark, folder):
    assert_rows(
        quality.stale_stretches(spark, folder, min_sessions=2),
        [
            ("SPY", "vix", day(1), day(2), 2, 20.0, False),
            ("SPY", "polygon_sentiment_mean", day(0), day(2), 3, 0.0, False),
            ("SPY", "polygon_sentiment_mean", day(5), day(6), 2, 0.5, True),
            ("SPY", "fear_greed_value", day(0), day(1), 2, 7.0, False),
        ],
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "'SPY' AS ticker", "date '2020-01-01' AS date", "id + 1 AS vix"
    )
    runs_df = gaps.find_value_runs(skewed_df, ["vix"])
    assert runs_df.collect() == [("SPY", "vix", day(0), day(0), 1, 1.0, True, True)]
    assert sum(map(sum, get_shuffle_partition_sizes(runs_df))) < 20_000


def test_active_and_inactive_source_days_cover_whole_period(spark, tmp_path):
    def make_page(*timestamps):
        return json.dumps(
            {"results": [{"published_utc": timestamp} for timestamp in timestamps]}
        )

    body = make_page(
        "2019-12-31",
        "2020-01-02T23:30:00-05:00",
        "2020-01-03",
        "2020-01-11",
        "soon",
        None,
    )
    append_input_rows(
        tmp_path,
        "news_pages",
        [(1, "A", None, body), (2, "B", None, body), (3, "A", None, "<html>")],
    )
    timestamps = ["2020-01-01"] * 98 + ["2020-01-05", "2020-01-06", "2020-01-11", None]
    append_input_rows(
        tmp_path,
        "posts",
        [(1, "A", timestamp, None, None, None) for timestamp in timestamps],
    )
    period = Period(day(0), day(10))
    expected_volumes = [("news", 6, 6 / 11, 2), ("posts", 100, 100 / 11, 3)]
    assert_rows(feeds.source_volume(spark, tmp_path, period), expected_volumes)
    assert_rows(
        feeds.source_silences(spark, tmp_path, period),
        [
            ("news", day(0), day(1), 2),
            ("news", day(3), day(9), 7),
            ("posts", day(1), day(3), 3),
            ("posts", day(6), day(10), 5),
        ],
    )


def test_post_tone_is_stale_for_most_sessions_in_sample_panel(spark, data_dir):
    stale_counts = (
        to_pandas(quality.stale_stretches(spark, data_dir))
        .groupby("column_name")
        .sessions.sum()
    )
    sessions_df = (
        spark.read.parquet(f"{data_dir}/saved_panel.parquet")
        .select("ticker", "date")
        .distinct()
    )
    assert (
        stale_counts.get("vix", 0)
        == 0
        < 0.8 * sessions_df.count()
        < stale_counts["twitter_sentiment_mean"]
    )
