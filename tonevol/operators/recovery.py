"""Peak increase and recovery time of each ticker's series for each crisis period.

The input has one row per ticker and date, so the calendar length bounds the work per ticker.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.numeric import finite_or_null, safe_divide, fast_round
from tonevol.operators.series import (
    inside_periods,
    expanding_window,
    ticker_date_window,
)

BASELINE_SESSIONS = 63
# Round the baseline so floating-point error in the mean of equal values does not count as an increase.
BASELINE_DECIMALS = 9
NO_BASELINE = "no baseline"
UNAFFECTED = "unaffected"
RECOVERED = "recovered"
STILL_RAISED = "still raised"


def _baseline_and_peak(
    sessions: DataFrame, periods: DataFrame, baseline_sessions: int
) -> DataFrame:
    """Compute the pre-period baseline and in-period peak for each ticker and period."""
    baseline_window = ticker_date_window().rowsBetween(-baseline_sessions, -1)
    levels = sessions.withColumn(
        "level", fast_round(F.avg("value").over(baseline_window), BASELINE_DECIMALS)
    )
    peak_sort_key = F.struct(-F.col("value"), "date")
    return (
        inside_periods(levels, periods)
        .groupBy("ticker", "period_name")
        .agg(
            F.least(F.min("session") - 1, F.lit(baseline_sessions)).alias("n_before"),
            F.min_by("level", "date").alias("baseline"),
            F.min_by("date", peak_sort_key).alias("peak_date"),
            F.max("value").alias("peak"),
            F.min_by("session", peak_sort_key).alias("peak_session"),
        )
    )


def compute_recoveries(
    df: DataFrame,
    column: str,
    periods: DataFrame,
    baseline_sessions: int = BASELINE_SESSIONS,
) -> DataFrame:
    """Compute peak and recovery metrics for each ticker and each period in which it has data.

    ``baseline`` is the mean of up to ``baseline_sessions`` values just before the period, and
    ``n_before`` is the number used. ``peak`` is the period's maximum, with ties broken by earliest date.
    Durations are in sessions from the peak and may extend past the period: ``half_life`` until half the
    increase has reversed, and ``sessions_raised`` until the return to baseline on ``recovery_date``. If
    a ticker's data ends before it recovers, ``sessions_raised`` counts up to its last session.

    With no baseline or no increase, these three columns are null and ``status`` gives the reason. Rows
    without a finite value do not count as sessions. Overlapping periods are measured independently.
    """
    if baseline_sessions < 1:
        raise ValueError("a baseline needs at least one session")
    values = df.select(
        *KEY_COLUMNS, finite_or_null(F.col(column)).alias("value")
    ).dropna(subset=["value"])
    sessions = values.withColumn("session", F.row_number().over(ticker_date_window()))
    shocks = _baseline_and_peak(sessions, periods, baseline_sessions)
    baseline = F.col("baseline")
    peak = F.col("peak")
    elapsed = F.col("session") - F.col("peak_session")

    def get_first_crossing(threshold: Column, time_expr: Column) -> Column:
        return F.min(
            F.when((peak > baseline) & (F.col("value") <= threshold), time_expr)
        )

    censored_duration = F.max(F.when(peak > baseline, elapsed))
    # Use a shuffle hash join: both sides are already partitioned by ticker and grow with the panel.
    recoveries = (
        shocks.hint("shuffle_hash")
        .join(sessions, "ticker")
        .filter(elapsed >= 0)
        .groupBy(*shocks.columns)
        .agg(
            safe_divide(peak, baseline).alias("peak_to_baseline"),
            get_first_crossing((baseline + peak) / 2, elapsed).alias("half_life"),
            get_first_crossing(baseline, F.col("date")).alias("recovery_date"),
            F.coalesce(get_first_crossing(baseline, elapsed), censored_duration).alias(
                "sessions_raised"
            ),
        )
    )
    status = (
        F.when(baseline.isNull(), NO_BASELINE)
        .when(peak <= baseline, UNAFFECTED)
        .when(F.isnull("recovery_date"), STILL_RAISED)
        .otherwise(RECOVERED)
    )
    return recoveries.drop("peak_session").withColumn("status", status)


def recovery_curves(recoveries: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per period from the output of ``compute_recoveries``.

    ``share_raised`` is the share of tickers that stay above baseline for longer than ``sessions``. There
    is one row per duration at which an ``at_risk`` ticker has ``recovered`` or is ``censored`` because
    its data ends. Dropping censored tickers would understate recovery times, so they remain at risk
    while observed (Kaplan and Meier, 1958). ``error`` is Greenwood's standard error of
    ``share_raised``, and is null once the share reaches zero.
    """
    event_counts = (
        recoveries.dropna(subset=["sessions_raised"])
        .groupBy("period_name", F.col("sessions_raised").alias("sessions"))
        .agg(
            F.count_if(F.col("status") == RECOVERED).alias("recovered"),
            F.count_if(F.col("status") == STILL_RAISED).alias("censored"),
        )
    )
    period_window = Window.partitionBy("period_name")
    at_risk = F.col("at_risk")
    recovered = F.col("recovered")
    asc_window, desc_window = (
        expanding_window(period_window.orderBy(order("sessions")))
        for order in (F.asc, F.desc)
    )
    survival = F.product(1 - recovered / at_risk).over(asc_window)
    relative_variance = F.sum(
        F.try_divide(recovered / at_risk, at_risk - recovered)
    ).over(asc_window)
    return event_counts.withColumn(
        "at_risk", F.sum(recovered + F.col("censored")).over(desc_window)
    ).select(
        "period_name",
        "sessions",
        at_risk,
        recovered,
        "censored",
        survival.alias("share_raised"),
        F.when(recovered < at_risk, survival * F.sqrt(relative_variance)).alias(
            "error"
        ),
    )
