"""Per-ticker contrasts of cell means, with autocorrelation-robust standard errors.

Volatility is averaged over 21 sessions, so consecutive days share most of their data, and standard
errors that assume independence can be far too small. This module follows Newey and West (1987).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import CALM_REGIME, HIGH_TONE, KEY_COLUMNS, LOW_TONE, STRESS_REGIME
from tonevol.functions.significance import normal_two_sided, significance_stars
from tonevol.operators.series import ticker_date_window, trailing_window

# Maps each cell, identified by its labels, to the weight of its mean.
Contrast = Mapping[tuple[str, ...], float]

# Maximum lag, in sessions, at which two volatility windows still overlap.
OVERLAP_SESSIONS = 20
TONE_CONTRASTS: Mapping[str, Contrast] = {
    "low_minus_high_in_calm": {
        (LOW_TONE, CALM_REGIME): 1,
        (HIGH_TONE, CALM_REGIME): -1,
    },
    "low_minus_high_in_stress": {
        (LOW_TONE, STRESS_REGIME): 1,
        (HIGH_TONE, STRESS_REGIME): -1,
    },
    "stress_minus_calm_after_low": {
        (LOW_TONE, STRESS_REGIME): 1,
        (LOW_TONE, CALM_REGIME): -1,
    },
    "stress_minus_calm_after_high": {
        (HIGH_TONE, STRESS_REGIME): 1,
        (HIGH_TONE, CALM_REGIME): -1,
    },
    "amplification": {
        (LOW_TONE, STRESS_REGIME): 1,
        (HIGH_TONE, STRESS_REGIME): -1,
        (LOW_TONE, CALM_REGIME): -1,
        (HIGH_TONE, CALM_REGIME): 1,
    },
}


def _contrast_weight(contrast: Contrast) -> Column:
    weights = [
        F.when(F.col("cell") == F.lit(list(cell)), float(weight))
        for cell, weight in contrast.items()
    ]
    return F.coalesce(*weights, F.lit(0.0))


def _variance_contribution(influence: Column, lags: int) -> Column:
    """Return a row's contribution to the Bartlett-weighted variance of its ticker's total ``influence``.

    Two rows k apart share lags + 1 - k sliding windows of lags + 1 rows. Adding up the squared window
    sums, including partial windows at both ends, therefore weights every pair correctly without a self-join.
    """
    trailing_sum = F.sum(influence).over(trailing_window(lags + 1))
    leading_sum = F.sum(influence).over(
        ticker_date_window().rowsBetween(Window.currentRow, lags)
    )
    tail_sum = F.when(
        F.lead("date", lags).over(ticker_date_window()).isNull(), leading_sum
    ).otherwise(0.0)
    return (trailing_sum**2 + tail_sum**2) / (lags + 1)


def mean_contrasts(
    series_df: DataFrame,
    column: str,
    label_columns: Sequence[str],
    contrasts: Mapping[str, Contrast],
    lags: int = OVERLAP_SESSIONS,
) -> DataFrame:
    """Compute the weighted sum of the cell means of ``column`` for each ticker and ``contrast``.

    ``series_df`` has one row per ticker and date, assigned to a cell by ``label_columns``. Rows with a
    missing value are dropped first. ``n`` counts the rows in the contrast's cells. ``naive_error`` is
    Welch's standard error, while ``error`` and the two-sided ``p`` account for autocorrelation up to
    ``lags`` rows apart. They require a series several times longer than ``lags``.

    ``estimate`` is null if a cell is empty, and the errors are null if a cell has fewer than two rows.
    If all cells are constant, the errors are 0 and ``p`` is null. Input that is already partitioned by
    ticker is not shuffled.
    """
    if lags < 0:
        raise ValueError("the number of lags cannot be negative")
    value = F.col("value")
    cell_window = Window.partitionBy("ticker", "cell")
    values_df = series_df.select(
        *KEY_COLUMNS,
        F.array(*label_columns).alias("cell"),
        F.col(column).alias("value")
    )
    is_constant = F.min(value).over(cell_window) == F.max(value).over(cell_window)
    cell_stats = {
        "size": F.count("*").over(cell_window),
        "is_first": F.col("date") == F.min("date").over(cell_window),
        "residual": F.when(is_constant, 0.0).otherwise(
            value - F.avg(value).over(cell_window)
        ),
    }
    cell_size = F.col("size")
    weight = F.col("weight")
    mean_influence = F.col("residual") / F.col("size")
    terms = [
        F.struct(
            F.lit(name).alias("contrast"),
            F.lit(sum(map(bool, contrast.values()))).alias("cells"),
            _contrast_weight(contrast).alias("weight"),
            _variance_contribution(F.get("influences", index), lags).alias("variance"),
        )
        for index, (name, contrast) in enumerate(contrasts.items())
    ]
    has_all_cells = F.count_if((weight != 0) & F.col("is_first")) == F.first("cells")
    has_enough_rows = has_all_cells & (F.min(F.when(weight != 0, cell_size)) > 1)
    naive_variance = F.sum(
        F.try_divide((weight * mean_influence) ** 2 * cell_size, cell_size - 1)
    )
    return (
        values_df.dropna(subset=["value"])
        .withColumns(cell_stats)
        .withColumn(
            "influences",
            F.array(
                *[_contrast_weight(c) * mean_influence for c in contrasts.values()]
            ),
        )
        .withColumn("terms", F.array(*terms))
        .select("ticker", value, *cell_stats, F.inline("terms"))
        .groupBy("ticker", "contrast")
        .agg(
            F.count_if(weight != 0).alias("n"),
            F.when(has_all_cells, F.sum(weight * value / cell_size)).alias("estimate"),
            F.when(has_enough_rows, F.sqrt(naive_variance)).alias("naive_error"),
            F.when(has_enough_rows, F.sqrt(F.sum("variance"))).alias("error"),
        )
        .withColumn("p", normal_two_sided(F.try_divide("estimate", "error")))
        .withColumn("stars", significance_stars(F.col("p")))
    )
