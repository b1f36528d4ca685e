"""Returns and volatility measures from daily bars."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS, PRICE_COLUMNS
from tonevol.functions.numeric import log_ratio, safe_divide
from tonevol.operators.frames import dedup_first, union_by_name
from tonevol.operators.series import (
    expanding_window,
    ticker_date_window,
    trailing_window,
    ticker_window,
)
from tonevol.settings import TRADING_DAYS, VOLATILITY_WINDOW


def log_change(column: str) -> Column:
    """Return the log ratio to the ticker's previous value, e.g. log return or log volume change."""
    return log_ratio(F.col(column), F.lag(column).over(ticker_date_window()))


def intraday_range(high: Column, low: Column, close: Column) -> Column:
    """Return the daily high-low range as a fraction of the close."""
    return safe_divide(high - low, close)


def _over_full_window(
    agg_func: Callable[[Column], Column], value: Column, window_size: int
) -> Column:
    """Aggregate the last ``window_size`` values, returning null unless all are present."""
    # NaN propagates through the aggregate, which avoids a second sliding aggregate to count non-nulls.
    rolling_agg = agg_func(F.coalesce(value, F.lit(math.nan))).over(
        trailing_window(window_size)
    )
    return F.when(
        F.row_number().over(ticker_date_window()) >= window_size,
        F.nanvl(rolling_agg, F.lit(None)),
    )


def realized_volatility(
    returns: Column,
    window_size: int = VOLATILITY_WINDOW,
    periods_per_year: int = TRADING_DAYS,
) -> Column:
    """Return the annualised rolling standard deviation of returns, or null for an incomplete window."""
    return _over_full_window(F.stddev_samp, returns, window_size) * math.sqrt(
        periods_per_year
    )


def parkinson_volatility(
    log_range: Column,
    window_size: int = VOLATILITY_WINDOW,
    periods_per_year: int = TRADING_DAYS,
) -> Column:
    """Return the annualised mean of the last ``window_size`` daily Parkinson estimates.

    The study averages daily standard deviations, whereas Parkinson (1980) averages variances.
    """
    scale = math.sqrt(periods_per_year / (4 * math.log(2)))
    return _over_full_window(F.avg, F.abs(log_range), window_size) * scale


def add_price_features(bars: DataFrame) -> DataFrame:
    """Add the five price features to bars that are unique by ticker and date."""
    high, low = F.col("high"), F.col("low")
    daily_df = bars.withColumns(
        {
            "returns": log_change("close"),
            "volume_change": log_change("volume"),
            "intraday_range": intraday_range(high, low, F.col("close")),
            "_log_range": log_ratio(high, low),
        }
    )
    rolling_features = {
        "volatility_21d": realized_volatility(F.col("returns")),
        "parkinson_vol": parkinson_volatility(F.col("_log_range")),
    }
    return daily_df.withColumns(rolling_features).drop("_log_range")


def deduplicate_bars(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the one with the lowest ``bar_id``."""
    return dedup_first(bars, KEY_COLUMNS, ["bar_id"], *extra_aggs)


def price_features(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and compute price features, returning one row per ticker and date."""
    return add_price_features(deduplicate_bars(bars)).select(*PRICE_COLUMNS)


def build_trading_day_masks(df: DataFrame) -> DataFrame:
    """Build a bitmask of the ``days`` with data per ticker and month. ``date`` is the month start."""
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("date")
    )
    return df.groupBy("ticker", F.trunc("date", "month").alias("date")).agg(
        F.bit_or(day_bit).alias("days")
    )


def find_affected_months(months: DataFrame) -> DataFrame:
    """Find the months of stored data needed to process each ticker's incoming bars.

    ``months`` holds the bitmasks from ``build_trading_day_masks`` in its ``stored`` and ``arriving``
    columns. The result spans from one volatility window before the first incoming bar to one after
    the last. The window is measured in rows, not days, since a trading halt can last any length of time.
    """
    month_stats = {
        "n": F.coalesce(F.bit_count("stored"), F.lit(0)),
        "has_arrivals": F.isnotnull("arriving"),
    }
    months = months.withColumns(month_stats).withColumn(
        "end", F.sum("n").over(expanding_window(ticker_date_window()))
    )
    start = F.col("end") - F.col("n")
    end = F.col("end")
    has_arrivals = F.col("has_arrivals")
    bounds = {
        "first": F.min(F.when(has_arrivals, start)).over(ticker_window())
        - VOLATILITY_WINDOW,
        "last": F.max(F.when(has_arrivals, end)).over(ticker_window())
        + VOLATILITY_WINDOW,
    }
    overlaps = (end > F.col("first")) & (start < F.col("last"))
    return months.withColumns(bounds).filter(overlaps).select(*KEY_COLUMNS)


def compute_incremental_features(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute the feature rows to upsert for the incoming bars, including ``bar_id``.

    An inserted or replaced bar affects its own row and one volatility window after it. ``stored_df``
    only needs to cover the months returned by ``find_affected_months``.
    """
    existing_bars = stored_df.join(
        incoming_df.select("ticker").distinct(), "ticker", "left_semi"
    ).select(*incoming_df.columns, F.col("bar_id").alias("_stored_id"))
    is_new = ~F.min("bar_id").eqNullSafe(F.min("_stored_id"))
    bars = deduplicate_bars(
        union_by_name([existing_bars, incoming_df]), is_new.alias("_is_new")
    )
    return (
        add_price_features(bars)
        .withColumn(
            "_revised", F.max("_is_new").over(trailing_window(VOLATILITY_WINDOW + 1))
        )
        .filter("_revised")
        .select(*PRICE_COLUMNS, "bar_id")
    )
