"""Test price features and daily series against known values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, day, create_df
from tonevol.operators import daily_tone, prices, series, tone
from tonevol.settings import Period

BARS_SCHEMA = (
    "ticker string, date date, bar_id bigint, "
    "open double, high double, low double, close double, volume bigint"
)
FIVE_DAYS = Period(day(0), day(4))


def make_stable_bars(day_offsets):
    return [
        ("A", day(n), n, 100.0, 102.0, 100.0, 100.0 + n % 2, (100, 0, 50)[n % 3])
        for n in day_offsets
    ]


def compute_tone_totals(spark, scores):
    scored_df = create_df(
        spark, [(day(n), score) for n, score in scores], "date date, score double"
    )
    return daily_tone.aggregate_tone(tone.add_polarity_flags(scored_df), ["date"])


def test_volatility_requires_full_window(spark):
    features_df = prices.price_features(
        create_df(spark, make_stable_bars(range(25)), BARS_SCHEMA)
    )
    assert [
        value is None for value in collect_column(features_df, "volatility_21d")
    ] == [True] * 21 + [False] * 4
    assert collect_column(features_df, "parkinson_vol") == pytest.approx(
        [None] * 20 + [0.188791] * 5, abs=1e-6
    )
    assert collect_column(features_df, "volume_change")[:4] == [
        None,
        None,
        None,
        math.log(2),
    ]


def test_late_bar_recomputes_only_following_window(spark):
    existing_bars = [
        *make_stable_bars(n for n in range(60) if n != 10),
        ("B", day(0), 99, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    stored_df = prices.add_price_features(create_df(spark, existing_bars, BARS_SCHEMA))
    duplicate_bar = ("A", day(50), 500, 1.0, 1.0, 1.0, 1.0, 1)
    updated_df = prices.compute_incremental_features(
        stored_df,
        create_df(spark, [*make_stable_bars([10]), duplicate_bar], BARS_SCHEMA),
    )
    assert collect_column(updated_df, "date") == [day(n) for n in range(10, 32)]


def test_affected_months_span_trading_halt_but_stay_within_window(spark):
    stored_df = create_df(
        spark, make_stable_bars([*range(70), *range(200, 400)]), BARS_SCHEMA
    )
    stored_masks_df = prices.build_trading_day_masks(stored_df).withColumnRenamed(
        "days", "stored"
    )
    new_masks_df = prices.build_trading_day_masks(
        create_df(spark, make_stable_bars([190]), BARS_SCHEMA)
    ).withColumnRenamed("days", "arriving")
    affected_df = prices.find_affected_months(
        stored_masks_df.join(new_masks_df, ["ticker", "date"], "full")
    )
    assert [
        month_start.month for month_start in collect_column(affected_df, "date")
    ] == [2, 3, 7, 8]


def test_each_metric_is_forward_filled_independently(spark):
    totals_df = compute_tone_totals(spark, [(-1, 0.5), (1, 1.0), (1, -1.0), (3, 1.0)])
    daily_df = daily_tone.post_series(totals_df, FIVE_DAYS, "feed")
    assert collect_column(daily_df, "twitter_sentiment_mean") == [None, 0, 0, 1, 1]
    assert collect_column(daily_df, "twitter_sentiment_std") == pytest.approx(
        [None] + [math.sqrt(2)] * 4
    )
    assert collect_column(daily_df, "twitter_tweet_count") == [0, 2, 0, 1, 0]


def test_forward_fill_respects_max_fill_days(spark):
    daily_df = daily_tone.news_series(
        compute_tone_totals(spark, [(0, 0.5)]), FIVE_DAYS, max_fill_days=2
    )
    assert collect_column(daily_df, "polygon_sentiment_mean") == [
        0.5,
        0.5,
        0.5,
        None,
        None,
    ]


@pytest.mark.parametrize(("scores", "count"), [([], None), ([(-9, 0.5)], 0)])
def test_counts_are_null_only_for_empty_source(spark, scores, count):
    daily_df = daily_tone.news_series(compute_tone_totals(spark, scores), FIVE_DAYS)
    assert collect_column(daily_df, "polygon_article_count") == [count] * 5


def test_daily_mean_is_independent_of_partitioning(spark):
    scored_df = spark.range(5000).select(
        (F.pmod(F.hash("id"), F.lit(20001)) / 1e4 - 1).alias("score")
    )
    totals = [
        daily_tone.aggregate_tone(tone.add_polarity_flags(scored_df.repartition(n)), [])
        for n in (1, 7)
    ]
    single_partition_row, multi_partition_row = (
        daily_tone.with_tone_metrics(df).first() for df in totals
    )
    assert single_partition_row == multi_partition_row


def test_asof_join_ignores_stale_future_and_other_ticker_rows(spark):
    left_df = create_df(
        spark, [("A", day(n)) for n in (0, 1, 8, 9)], "ticker string, date date"
    )
    right_df = create_df(
        spark, [("A", day(1), 5), ("B", day(0), 6)], "ticker string, date date, n int"
    )
    joined_df = series.asof_join(left_df, {"side": right_df}, max_age_days=7)
    assert collect_column(joined_df.select("date", "side.n"), "n") == [None, 5, 5, None]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(day(1), day(0))
