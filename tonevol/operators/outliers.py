"""Report the outliers in a clean panel by date, period and episode.

The study retains all outliers on the assumption that they correspond to crises. These operators list
them so that the assumption can be checked, using the same IQR fences as the summary tables. The fences
are rounded, which can leave a high-precision constant outside them, so values between the quartiles
are never flagged here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.numeric import percent
from tonevol.operators import distributions
from tonevol.operators.distributions import QUARTILES
from tonevol.operators.frames import melt, get_existing_columns
from tonevol.operators.ranking import exact_quantiles
from tonevol.operators.series import (
    expanding_window,
    tag_periods,
    ticker_date_window,
    ticker_window,
)
from tonevol.operators.summaries import (
    KEY_VARIABLES,
    OUTLIER_REACH,
    WHISKER_REACH,
    variable_distributions,
)
from tonevol.runtime import concurrently, materialize


def _is_outlier(iqr_multiplier: float) -> Column:
    value = F.col("value")
    return ~value.between(
        *distributions.fences(iqr_multiplier).values()
    ) & ~value.between(F.col("q1"), F.col("q3"))


def _count_outliers(iqr_multiplier: float) -> Column:
    return F.sum(F.when(_is_outlier(iqr_multiplier), F.col("n")).otherwise(0))


def find_outliers(
    panel: DataFrame,
    variables: tuple[str, ...] = KEY_VARIABLES,
    iqr_multiplier: float = WHISKER_REACH,
    extreme_iqr_multiplier: float = OUTLIER_REACH,
) -> DataFrame:
    """Find values more than ``iqr_multiplier`` IQRs outside their variable's quartiles.

    Each row has the ticker, date, ``variable``, ``value``, ``side``, ``distance`` from the nearest
    quartile in IQRs, and an ``is_extreme`` flag. The distance is null if the IQR is zero. The panel
    is scanned twice, so it should be persisted; its rows are not shuffled.
    """
    quartiles = exact_quantiles(
        variable_distributions(panel, variables), ["variable"], QUARTILES
    )
    long_df = melt(panel, get_existing_columns(panel, variables), KEY_COLUMNS).join(
        F.broadcast(quartiles), "variable"
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return long_df.filter(_is_outlier(iqr_multiplier)).select(
        *KEY_COLUMNS,
        "variable",
        value,
        F.when(value > F.col("median"), "high").otherwise("low").alias("side"),
        F.try_divide(F.greatest(q1 - value, value - q3), q3 - q1).alias("distance"),
        _is_outlier(extreme_iqr_multiplier).alias("is_extreme"),
    )


def period_distributions(
    panel: DataFrame, periods: DataFrame, variables: tuple[str, ...] = KEY_VARIABLES
) -> DataFrame:
    """Compute exact summary and box-plot statistics per variable, for each period and outside all periods.

    ``outlier_n`` counts the period's values beyond the panel-wide outer fences. ``outlier_lift`` is
    the period's outlier rate divided by the panel's, or null if the panel has no outliers. Rows count
    towards every period that contains them, and empty periods are omitted. Skew is tolerated: one
    period may contain most of the panel. The panel is scanned twice, so it should be persisted.
    """
    group_keys = ["period_name", "variable"]
    outlier_count = _count_outliers(OUTLIER_REACH)
    total_count = F.sum("n")

    def compute_panel_stats() -> DataFrame:
        counts_with_quartiles = distributions.with_quartiles(
            variable_distributions(panel, variables), ["variable"]
        )
        return materialize(
            counts_with_quartiles.groupBy("variable", "q1", "q3").agg(
                (outlier_count / total_count).alias("usual_rate")
            )
        )

    def compute_period_stats() -> tuple[DataFrame, DataFrame]:
        long_df = melt(
            tag_periods(panel, periods),
            get_existing_columns(panel, variables),
            ["period_name"],
        )
        counts = distributions.compute_value_counts(long_df, group_keys)
        return counts, materialize(distributions.describe(counts, group_keys))

    results = concurrently(
        panel.sparkSession,
        {"panel": compute_panel_stats, "periods": compute_period_stats},
    )
    counts, period_stats = results["periods"]
    counts_with_quartiles = counts.join(
        F.broadcast(period_stats.select(*group_keys, *QUARTILES)), group_keys
    )
    inlier_value = F.when(~_is_outlier(WHISKER_REACH), F.col("value"))
    whiskers = counts_with_quartiles.groupBy(*group_keys).agg(
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        _count_outliers(WHISKER_REACH).alias("n_beyond"),
    )
    outlier_stats = (
        counts.join(F.broadcast(results["panel"]), "variable")
        .groupBy(*group_keys)
        .agg(
            outlier_count.alias("outlier_n"),
            percent(outlier_count, total_count).alias("outlier_pct"),
            F.try_divide(outlier_count / total_count, F.first("usual_rate")).alias(
                "outlier_lift"
            ),
        )
    )
    return period_stats.join(whiskers, group_keys).join(outlier_stats, group_keys)


def find_surge_episodes(
    panel: DataFrame, column: str, iqr_multiplier: float = WHISKER_REACH
) -> DataFrame:
    """Find each ticker's surge episodes in ``column``, ranked by descending peak in ``position``.

    An episode is a run of sessions above the ticker's upper quartile that exceeds its upper fence
    at least once, so a dip below the fence does not split it. Ties within and between episodes are
    broken by earliest date. Sessions with missing values are skipped, and an episode that reaches the
    ticker's last observation is flagged as ``ongoing``. A clean panel needs no additional shuffle.
    """
    value, date = F.col("value"), F.col("date")
    non_null_df = panel.select(
        *KEY_COLUMNS, F.col(column).cast("double").alias("value")
    ).dropna(subset=["value"])
    is_above_q3 = value > F.col("q3")
    run_columns = {
        "calm_so_far": F.count_if(~is_above_q3).over(
            expanding_window(ticker_date_window())
        ),
        "is_latest": F.lead(date).over(ticker_date_window()).isNull(),
    }
    episodes = (
        distributions.with_group_quantiles(non_null_df, ["ticker"], "value", QUARTILES)
        .withColumns(run_columns)
        .filter(is_above_q3)
        .groupBy("ticker", "calm_so_far")
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count("*").alias("sessions"),
            F.count_if(_is_outlier(iqr_multiplier)).alias("n_beyond"),
            F.min_by(date, F.struct(-value, date)).alias("peak_date"),
            F.max(value).alias("peak"),
            F.try_divide(F.max(value), F.first("median")).alias("peak_to_median"),
            F.max("is_latest").alias("ongoing"),
        )
        .filter("n_beyond > 0")
    )
    position = F.row_number().over(ticker_window().orderBy(F.desc("peak"), "peak_date"))
    return episodes.select(
        "ticker",
        position.alias("position"),
        *episodes.drop("ticker", "calm_so_far").columns,
    )
