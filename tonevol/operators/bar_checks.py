"""Data quality checks for raw price bars, run before building the panel."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import OHLCV_COLUMNS, KEY_COLUMNS
from tonevol.functions.numeric import finite_or_null
from tonevol.operators.series import expanding_window, ticker_date_window

REPEATED, INCOMPLETE, IMPOSSIBLE, SOUND = STATUSES = (
    "repeated",
    "incomplete",
    "impossible",
    "sound",
)


def with_status(bars: DataFrame) -> DataFrame:
    """Add a ``status`` column based on the first matching rule, leaving the other columns unchanged.

    A bar is ``repeated`` (a duplicate) if a lower ``bar_id`` has the same ticker and date, and
    ``incomplete`` if any OHLCV value is null or non-finite. It is ``impossible`` unless open and close
    are within [low, high], low is positive and volume is non-negative. Otherwise it is ``sound`` (valid).

    The first bar per key is found by aggregation and joined back on its unique id, which avoids skew
    when one ticker and date has many duplicates.
    """
    first_ids_df = (
        bars.groupBy(*KEY_COLUMNS)
        .agg(F.min("bar_id").alias("_first"))
        .drop(*KEY_COLUMNS)
    )
    missing_value_checks = (
        finite_or_null(F.col(name).cast("double")).isNull() for name in OHLCV_COLUMNS
    )
    low, high = F.col("low"), F.col("high")
    in_range = F.col("open").between(low, high) & F.col("close").between(low, high)
    status = (
        F.when(F.isnull("_first"), REPEATED)
        .when(reduce(operator.or_, missing_value_checks), INCOMPLETE)
        .when((low > 0) & in_range & (F.col("volume") >= 0), SOUND)
        .otherwise(IMPOSSIBLE)
    )
    joined_df = bars.join(first_ids_df, F.col("bar_id") == F.col("_first"), "left")
    return joined_df.select(*bars.columns, status.alias("status"))


def _build_session_calendar(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return cumulative benchmark session counts per bar date: ``before`` (exclusive) and ``through`` (inclusive)."""
    dates_df = bars.groupBy("date").agg(
        F.max(F.col("ticker") == benchmark).cast("long").alias("is_session")
    )
    cumulative_sessions = F.sum("is_session").over(
        expanding_window(Window.orderBy("date"))
    )
    return dates_df.select(
        "date",
        (cumulative_sessions - F.col("is_session")).alias("before"),
        cumulative_sessions.alias("through"),
    )


def audit_bars(bars_with_status: DataFrame, benchmark: str) -> DataFrame:
    """Summarise each ticker's bar counts by ``status``, date range, and sessions without a valid bar.

    Sessions are the dates on which the benchmark has a bar of any status. Gaps are derived from
    cumulative session counts, so no rows are generated for missing sessions. ``longest_gap`` is the
    maximum number of consecutive missing sessions.
    """
    status_counts = {
        f"n_{status}": F.count_if(F.col("status") == status) for status in STATUSES
    }
    daily_counts_df = bars_with_status.groupBy(*KEY_COLUMNS).agg(
        *[count.alias(name) for name, count in status_counts.items()]
    )
    sessions_before = F.col("before")
    sessions_through = F.col("through")
    is_covered = (F.col("n_sound") > 0) & (sessions_through > sessions_before)
    preceding_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    last_covered_session = F.coalesce(
        F.max(F.when(is_covered, sessions_through)).over(preceding_window),
        F.min(sessions_before).over(expanding_window(ticker_date_window())),
    )
    gap_length = (
        F.when(is_covered, sessions_before).otherwise(sessions_through)
        - last_covered_session
    )
    return (
        daily_counts_df.join(
            F.broadcast(_build_session_calendar(bars_with_status, benchmark)), "date"
        )
        .withColumn("gap", gap_length)
        .groupBy("ticker")
        .agg(
            sum(map(F.sum, status_counts)).alias("n_bars"),
            *[F.sum(name).alias(name) for name in status_counts],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (
                F.max(sessions_through)
                - F.min(sessions_before)
                - F.count_if(is_covered)
            ).alias("missing_sessions"),
            F.max("gap").alias("longest_gap"),
        )
    )
