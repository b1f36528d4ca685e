"""Tests for price bar validation, quarantining and gap counts. All bars are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.made_up import INF, NAN
from tests.support import (
    assert_rows,
    day,
    settings,
    get_shuffle_partition_sizes,
    append_input_rows,
)
from tonevol.operators.bar_checks import with_status
from tonevol.plans import feeds

VALID_OHLCV = (10.0, 12.0, 9.0, 11.0, 100)
# (ticker, day offset, open, high, low, close, volume, expected status)
BARS = [
    *[("SPY", offset, *VALID_OHLCV, "sound") for offset in (-9, 1, 2, 3, 6, 7, 8, 9)],
    ("SPY", 10, NAN, 12.0, 9.0, 11.0, 100, "incomplete"),
    ("SPY", 10, *VALID_OHLCV, "repeated"),
    ("A", 0, 5.0, 5.0, 5.0, 5.0, 0, "sound"),
    ("A", 2, *VALID_OHLCV, "sound"),
    ("A", 4, *VALID_OHLCV, "sound"),
    ("A", 7, 10.0, 12.0, 0.0, 11.0, 100, "impossible"),
    ("A", 8, *VALID_OHLCV, "sound"),
    ("A", 11, 10.0, INF, 9.0, 11.0, 100, "incomplete"),
    ("spy", 4, 8.0, 12.0, 9.0, 11.0, 100, "impossible"),
    ("spy", 4, None, None, None, None, None, "repeated"),
    ("spy", 5, 10.0, 12.0, 9.0, 13.0, 100, "impossible"),
    ("B", 1, 10.0, 12.0, 9.0, 11.0, -1, "impossible"),
    ("B", 3, 10.0, 12.0, 9.0, 11.0, None, "incomplete"),
]


def write_price_bars(input_dir, bars):
    rows = [
        (bar_id, ticker, day(offset), *ohlcv, None)
        for bar_id, (ticker, offset, *ohlcv, _) in enumerate(bars)
    ]
    append_input_rows(input_dir, "price_bars", rows[::-1])


def read_sorted_bars(path):
    return sorted(pq.read_table(path).to_pylist(), key=lambda bar: bar["bar_id"])


def test_splits_valid_and_quarantined_bars_unchanged_and_reports_counts(
    spark, tmp_path
):
    write_price_bars(tmp_path, BARS)
    assert_rows(
        feeds.validate_price_bars(spark, tmp_path, tmp_path / "checked"),
        [
            ("SPY", 10, 1, 1, 0, 8, day(-9), day(10), 1, 1),
            # Day 4 has a valid bar but is not a trading session, so days 3, 6 and 7 form a single gap.
            ("A", 6, 0, 1, 1, 4, day(0), day(11), 6, 3),
            ("spy", 3, 1, 0, 2, 0, day(4), day(5), 0, 0),
            ("B", 2, 0, 1, 1, 0, day(1), day(3), 3, 3),
        ],
    )
    bars_with_status = list(
        zip(
            read_sorted_bars(tmp_path / "price_bars.parquet"),
            [status for *_, status in BARS],
        )
    )
    valid = [bar for bar, status in bars_with_status if status == "sound"]
    quarantined = [
        {**bar, "status": status}
        for bar, status in bars_with_status
        if status != "sound"
    ]
    assert read_sorted_bars(tmp_path / "checked/price_bars.parquet") == valid
    assert repr(
        read_sorted_bars(tmp_path / "checked/quarantined_bars.parquet")
    ) == repr(quarantined)
    assert feeds.price_features(spark, tmp_path / "checked").count() == len(valid) - 1


def test_reports_no_missing_sessions_without_benchmark(spark, tmp_path):
    write_price_bars(tmp_path, BARS[-2:])
    assert_rows(
        feeds.validate_price_bars(spark, tmp_path),
        [("B", 2, 0, 1, 1, 0, day(1), day(3), 0, 0)],
    )


def test_does_not_overwrite_raw_bars(spark, tmp_path):
    write_price_bars(tmp_path, BARS)
    with pytest.raises(FileExistsError, match="price_bars"):
        feeds.validate_price_bars(spark, tmp_path, tmp_path)
    assert len(read_sorted_bars(tmp_path / "price_bars.parquet")) == len(BARS)


def test_duplicate_bars_do_not_cause_shuffle_skew(spark):
    ohlcv_exprs = [
        f"1D AS {name}" for name in ("open", "high", "low", "close", "volume")
    ]
    bars = spark.range(200_000).selectExpr(
        "id AS bar_id", "'SPY' AS ticker", "current_date AS date", *ohlcv_exprs
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        counts = with_status(bars).groupBy("status").count()
        assert dict(counts.collect()) == {"sound": 1, "repeated": 199_999}
    largest_shuffle = max(get_shuffle_partition_sizes(counts), key=sum)
    assert max(largest_shuffle) < sum(largest_shuffle) / 6
