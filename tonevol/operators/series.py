"""Operators on daily time series.

A series has at most one row per date and ticker, so every window partition here is bounded by the
calendar length, regardless of the size or skew of the source feed.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.operators.frames import union_by_name
from tonevol.settings import Period

OUTSIDE_PERIODS = "outside"


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker."""
    return Window.partitionBy("ticker")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return ticker_window().orderBy("date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a per-ticker window over the last ``window_size`` rows, including the current row."""
    return ticker_date_window().rowsBetween(1 - window_size, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def calendar_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Build a date spine with one row per calendar day of the period."""
    days = spark.range(period.calendar_days, numPartitions=1)
    return days.select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("date")
    )


def null_series(
    spark: SparkSession, period: Period, schema: Mapping[str, str]
) -> DataFrame:
    """Build a placeholder for an unavailable source, with its columns null on every day."""
    null_exprs = {
        name: F.lit(None).cast(data_type) for name, data_type in schema.items()
    }
    return calendar_spine(spark, period).withColumns(null_exprs)


def forward_fill_columns(
    columns: Iterable[str], window: WindowSpec, limit: int | None = None
) -> dict[str, Column]:
    """Return a forward-fill expression for each column, looking back at most ``limit`` rows."""
    fill_window = (
        expanding_window(window)
        if limit is None
        else window.rowsBetween(-limit, Window.currentRow)
    )
    return {name: F.last(name, ignorenulls=True).over(fill_window) for name in columns}


def densify_daily(
    series: DataFrame,
    period: Period,
    carry: Sequence[str] = (),
    zero: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Reindex a market-wide series to one row per calendar day of the period.

    The ``carry`` columns are forward-filled for at most ``limit`` days, but never from dates
    outside the calendar. Remaining nulls in the ``zero`` columns are filled with 0, unless the
    series is empty: an empty source means missing data, not zero activity.
    """
    spine = calendar_spine(series.sparkSession, period)
    has_rows = F.max("_observed").over(Window.partitionBy())
    daily = (
        spine.join(series.withColumn("_observed", F.lit(True)), "date", "full")
        .withColumn("_observed", has_rows)
        .filter(period.on_calendar())
    )
    filled = daily.withColumns(
        forward_fill_columns(carry, Window.orderBy("date"), limit)
    )
    zero_fill_exprs = {
        name: F.coalesce(name, F.when(F.col("_observed"), 0)) for name in zero
    }
    return filled.withColumns(zero_fill_exprs).drop("_observed")


def forward_fill_daily(series: DataFrame, period: Period) -> DataFrame:
    """Forward-fill each row daily until the ticker's next row or the end of the period.

    ``age_days`` is the number of days since the original row.
    """
    next_date = F.coalesce(
        F.lead("date").over(ticker_date_window()), F.date_add(F.lit(period.end), 1)
    )
    return (
        series.filter(period.on_calendar())
        .withColumn("_days", F.datediff(next_date, "date"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .withColumn("date", F.date_add("date", F.col("age_days")))
        .drop("_days")
    )


def asof_join(
    left_df: DataFrame, right_dfs: Mapping[str, DataFrame], max_age_days: int
) -> DataFrame:
    """As-of join each of ``right_dfs`` by ticker, matching the latest row at most ``max_age_days`` old.

    Each right side becomes a struct column named after its key, holding the matched date and values,
    or null if there is no match. All sides are joined in a single shuffle.
    """
    struct_dfs = [
        right_df.select(
            *KEY_COLUMNS, F.struct(*right_df.drop("ticker").columns).alias(name)
        )
        for name, right_df in right_dfs.items()
    ]
    unioned = union_by_name([left_df.withColumn("_is_row", F.lit(True)), *struct_dfs])
    right_first_window = ticker_window().orderBy("date", F.asc_nulls_first("_is_row"))
    fresh_matches = {
        name: F.when(F.datediff("date", f"{name}.date") <= max_age_days, F.col(name))
        for name in right_dfs
    }
    filled = unioned.withColumns(forward_fill_columns(right_dfs, right_first_window))
    return filled.filter("_is_row").withColumns(fresh_matches).drop("_is_row")


def assign_to_sessions(sessions: DataFrame, daily: DataFrame) -> DataFrame:
    """Assign each row of ``daily`` to its ticker's first ``session`` on or after its date.

    Rows outside the date range of the ticker's sessions are dropped. Each session also gets a
    placeholder row of nulls, so empty sessions still appear when grouping by session.
    """
    unioned = union_by_name(
        [sessions.select(*KEY_COLUMNS, F.col("date").alias("session")), daily]
    )
    # The default frame of an ordered window includes all rows of the same date.
    lookahead_window = ticker_window().orderBy(F.desc("date"))
    bounds = {
        "session": F.min("session").over(lookahead_window),
        "_opened": F.min("session").over(ticker_window()),
    }
    in_range = F.isnotnull("session") & (F.col("date") >= F.col("_opened"))
    return unioned.withColumns(bounds).filter(in_range).drop("_opened")


def with_session_offsets(
    df: DataFrame, value: Column, max_offset: int, output_col: str
) -> DataFrame:
    """Explode each row into one row per ``session_offset`` from ``-max_offset`` to ``max_offset``.

    ``output_col`` holds ``value`` from that many rows later, or null beyond either end of the series.
    """
    window = ticker_date_window()
    shifted_values = F.array(
        *[F.lead(value, k).over(window) for k in range(-max_offset, max_offset + 1)]
    )
    return (
        df.withColumn("_neighbours", shifted_values)
        .select(
            *df.columns, F.posexplode("_neighbours").alias("session_offset", output_col)
        )
        .withColumn("session_offset", F.col("session_offset") - max_offset)
    )


def rolling_mean(df: DataFrame, column: str, window_size: int) -> DataFrame:
    """Add the mean and count of the ticker's last ``window_size`` values. Nulls are dropped first."""
    window = trailing_window(window_size)
    return df.filter(F.isnotnull(column)).withColumns(
        {
            "rolling_mean": F.avg(column).over(window),
            "n": F.count(column).over(window).cast("int"),
        }
    )


def _join_periods(df: DataFrame, periods: DataFrame, how: str) -> DataFrame:
    """Join rows to periods by date, exploding periods by year to turn the range join into an equi-join."""
    start = F.col("start_date")
    end = F.col("end_date")
    years = F.explode(F.sequence(F.year(start), F.year(end)))
    periods_by_year = periods.filter(start <= end).select(
        "period_name", start, end, years.alias("_year")
    )
    join_condition = (F.year("date") == F.col("_year")) & F.col("date").between(
        start, end
    )
    return df.join(periods_by_year, join_condition, how).select(
        *df.columns, "period_name"
    )


def inside_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each row once per period containing its date, with that ``period_name``."""
    return _join_periods(df, periods, "inner")


def tag_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``period_name``, with one row per period containing the date, or 'outside' if none does."""
    return _join_periods(df, periods, "left").fillna({"period_name": OUTSIDE_PERIODS})
