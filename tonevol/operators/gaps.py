"""Detect data gaps and stale values: the date ranges behind the coverage and constancy metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.numeric import finite_or_null
from tonevol.operators.series import expanding_window, ticker_date_window
from tonevol.settings import Period

# Two trading weeks.
STALE_SESSIONS = 10


def _daily_values(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ticker and date, taking the first finite value of each column."""

    def first_finite(name: str) -> Column:
        # Adding zero normalises -0.0 to 0.0.
        value = finite_or_null(F.col(name).cast("double")) + 0.0
        sort_key = F.col("row_id") if "row_id" in panel.columns else value
        return F.min_by(value, F.when(value.isNotNull(), sort_key)).alias(name)

    return panel.groupBy(*KEY_COLUMNS).agg(*map(first_finite, columns))


def find_value_runs(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find runs of consecutive sessions with the same ``value``, per ticker and numeric column.

    A session is a date on which the ticker has a row. NaN and infinity are treated as null.
    Duplicate rows resolve to the first non-null value by ``row_id``, or to the smallest value if
    that column is absent. Each run has a date range, a length in ``sessions``, and ``opens`` and
    ``closes`` flags marking the start and end of the ticker's history.

    Deduplicating first limits each window partition to one row per date. All columns then share
    a single sort.
    """
    window = ticker_date_window()
    current_session = F.struct("session", "date")
    session_columns = {
        "session": F.row_number().over(window),
        "closes": F.lead("date").over(window).isNull(),
    }
    daily_df = _daily_values(panel, columns).withColumns(session_columns)

    def build_run_state(name: str) -> Column:
        value = F.col(name)
        is_start = (F.col("session") == 1) | ~value.eqNullSafe(
            F.lag(value).over(window)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            value.alias("value"),
            F.last(F.when(is_start, current_session), ignorenulls=True)
            .over(expanding_window(window))
            .alias("start"),
            (F.col("closes") | ~value.eqNullSafe(F.lead(value).over(window))).alias(
                "ends"
            ),
        )

    run_states = daily_df.select(
        *KEY_COLUMNS,
        *session_columns,
        F.array(*map(build_run_state, columns)).alias("runs")
    )
    return (
        run_states.select(*KEY_COLUMNS, *session_columns, F.inline("runs"))
        .filter("ends")
        .select(
            "ticker",
            "column_name",
            F.col("start.date").alias("first_date"),
            F.col("date").alias("last_date"),
            (F.col("session") - F.col("start.session") + 1)
            .cast("long")
            .alias("sessions"),
            "value",
            (F.col("start.session") == 1).alias("opens"),
            "closes",
        )
    )


def coverage_gaps(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find runs of missing or non-finite values per ticker and column, classified by ``kind``.

    Cleaning forward-fills 'inner' and 'trailing' gaps. It cannot fill a 'leading' gap or one that
    spans the 'whole' history.
    """
    opens, closes = F.col("opens"), F.col("closes")
    kind = (
        F.when(opens & closes, "whole")
        .when(opens, "leading")
        .when(closes, "trailing")
        .otherwise("inner")
    )
    gaps = find_value_runs(panel, columns).filter(F.isnull("value"))
    return gaps.withColumn("kind", kind).drop("value", "opens", "closes")


def find_stale_runs(
    panel: DataFrame, columns: Sequence[str], min_sessions: int = STALE_SESSIONS
) -> DataFrame:
    """Find runs where a column is constant for at least ``min_sessions``. A gap ends a run.

    Runs that reach the ticker's last session are flagged as ``ongoing``.
    """
    stale_runs = find_value_runs(panel, columns).filter(
        F.isnotnull("value") & (F.col("sessions") >= min_sessions)
    )
    return stale_runs.drop("opens").withColumnRenamed("closes", "ongoing")


def find_source_gaps(
    records: DataFrame, sources: Sequence[str], period: Period
) -> DataFrame:
    """Find runs of consecutive calendar ``days`` on which a ``source`` has no records.

    A listed source with no records gets one gap spanning the period. Only distinct dates are shuffled.
    """
    sentinel_dates = F.lit(
        [period.start - timedelta(days=1), period.end + timedelta(days=1)]
    )
    source_column = F.explode(F.lit(list(sources))).alias("source")
    sources_df = records.sparkSession.range(1, numPartitions=1).select(source_column)
    observed_dates = (
        records.filter(period.on_calendar()).select("source", "date").distinct()
    )
    padded_dates = observed_dates.union(
        sources_df.withColumn("date", F.explode(sentinel_dates))
    )
    previous_date = F.lag("date").over(Window.partitionBy("source").orderBy("date"))
    return padded_dates.select(
        "source",
        F.date_add(previous_date, 1).alias("first_date"),
        F.date_sub("date", 1).alias("last_date"),
        (F.datediff("date", previous_date) - 1).alias("days"),
    ).filter("days > 0")
