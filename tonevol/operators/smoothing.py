"""Per-ticker moving averages, with span selection evaluated on a holdout set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.moments import pearson
from tonevol.operators.series import ticker_date_window, trailing_window, ticker_window
from tonevol.operators.summaries import RANKING_DECIMALS

ROLLING, EXPONENTIAL = "rolling", "exponential"
# Spans in trading sessions, from one day to one quarter.
SPANS = (1, 3, 7, 14, 21, 63)
TRAIN_PERCENT = 80
# A weight this small is lost to floating-point rounding when added to the latest value's weight.
DOUBLE_PRECISION = 2.0**-53


def _decay_factor(span: int) -> float:
    """Return the exponential decay factor with the same mean lag as a rolling mean of ``span`` rows."""
    return (span - 1) / (span + 1)


def _with_decayed_sums(
    series: DataFrame, column: str, spans: Sequence[int]
) -> DataFrame:
    """For each span, add ``_sum<span>``: the ticker's exponentially weighted running sum.

    Each iteration adds the decayed partial sum from ``lag`` rows back, doubling the rows covered.
    """
    sums, lag = series.withColumns({f"_sum{span}": F.col(column) for span in spans}), 1
    while weights := {
        f"_sum{s}": _decay_factor(s) ** lag
        for s in spans
        if _decay_factor(s) ** lag > DOUBLE_PRECISION
    }:
        lagged_sums = {
            name: F.lag(name, lag, 0.0).over(ticker_date_window()) * weight
            for name, weight in weights.items()
        }
        sums, lag = (
            sums.withColumns(
                {name: F.col(name) + lagged_sums[name] for name in weights}
            ),
            2 * lag,
        )
    return sums


def smooth_series(
    series: DataFrame, column: str, spans: Sequence[int] = SPANS
) -> DataFrame:
    """Return the ``smoothed`` value of ``column`` for each input row, ``smoother`` and ``span``.

    The rolling mean uses the ticker's last ``span`` values, or as many as exist. The exponential mean
    uses all values so far, with weights decaying by a factor of (span - 1) / (span + 1) per row. A span
    of 1 is the raw value and appears only once. Missing values are dropped first, and there is no lookahead.
    """
    spans = sorted(set(spans))
    if not spans or spans[0] < 1:
        raise ValueError("give one or more spans of at least one row")
    # Smooth the offsets from the first value so that a constant series stays exactly constant.
    first_value = F.first(column).over(ticker_date_window())
    row_number = F.row_number().over(ticker_date_window())
    offsets = series.dropna(subset=[column]).withColumn(
        "_offset", F.col(column).cast("double") - first_value
    )

    def build_mean_struct(smoother: str, span: int, offset: Column) -> Column:
        return F.struct(
            F.lit(smoother).alias("smoother"),
            F.lit(span).alias("span"),
            first_value + offset,
        )

    means = [
        build_mean_struct(ROLLING, span, F.avg("_offset").over(trailing_window(span)))
        for span in spans
    ]
    for span in filter(_decay_factor, spans):
        total_weight = (1 - F.pow(F.lit(_decay_factor(span)), row_number)) / (
            1 - _decay_factor(span)
        )
        means.append(
            build_mean_struct(EXPONENTIAL, span, F.col(f"_sum{span}") / total_weight)
        )
    with_means = _with_decayed_sums(offsets, "_offset", spans).withColumn(
        "_means", F.array(*means)
    )
    return with_means.select(
        *series.columns, F.inline("_means").alias("smoother", "span", "smoothed")
    )


def evaluate_smoothers(
    panel: DataFrame, signal: str, target: str, spans: Sequence[int] = SPANS
) -> DataFrame:
    """Correlate the smoothed ``signal`` with the next row's ``target`` per ticker, smoother and span.

    A ticker's rows with both values are split by date: the first ``TRAIN_PERCENT`` percent form the
    training (early) set and the rest the holdout (late) set. ``is_chosen`` flags the smoother with the
    largest absolute ``r_early``, so its ``r_late`` is out of sample. Ties go to the shorter span, then
    to the rolling mean. A correlation is null if either side is constant, and a smoother with a null
    ``r_early`` is never chosen. Input already partitioned by ticker is not shuffled.
    """
    next_target = F.lead(target).over(ticker_date_window()).alias("following")
    observations = panel.select(
        *KEY_COLUMNS, F.col(signal).alias("signal"), next_target
    ).dropna(subset=["signal"])
    running_count, total_count = (
        F.count("following").over(window)
        for window in (ticker_date_window(), ticker_window())
    )
    split_df = observations.withColumn(
        "is_early", 100 * running_count <= TRAIN_PERCENT * total_count
    )

    def build_split_metrics(split_name: str, in_split: Column) -> list[Column]:
        outcome = F.when(in_split, F.col("following"))
        return [
            F.count(outcome).alias(f"n_{split_name}"),
            pearson(F.col("smoothed"), outcome).alias(f"r_{split_name}"),
        ]

    abs_corr = F.round(F.abs("r_early"), RANKING_DECIMALS)
    rank = F.row_number().over(
        ticker_window().orderBy(abs_corr.desc(), "span", F.col("smoother") != ROLLING)
    )
    return (
        smooth_series(split_df, "signal", spans)
        .groupBy("ticker", "smoother", "span")
        .agg(
            *build_split_metrics("early", F.col("is_early")),
            *build_split_metrics("late", ~F.col("is_early")),
        )
        .withColumn("is_chosen", (rank == 1) & F.isnotnull("r_early"))
    )
