"""False discovery rate (FDR) control for test families of any size (Benjamini and Hochberg, 1995)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.functions.significance import is_true
from tonevol.operators.ranking import (
    with_running_totals,
    compute_slice_boundaries,
    with_slice,
)
from tonevol.operators.series import expanding_window
from tonevol.runtime import materialize
from tonevol.settings import SIGNIFICANCE


def _enforce_monotonic_q_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each ``q_value`` with its group's minimum over rows with an equal or larger ``p_value``.

    The p-values are range-partitioned into slices that are sorted independently. Only the
    per-slice minima are combined across slices.
    """
    sliced_df = with_slice(df, "p_value", compute_slice_boundaries(df, "p_value"))
    slice_keys = [*by, "_slice"]
    desc_window = Window.partitionBy(*by).orderBy(F.desc("_slice"))
    higher_slices = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_minima = sliced_df.groupBy(*slice_keys).agg(F.min("q_value").alias("least"))
    upper_bounds = slice_minima.select(
        *slice_keys, F.min("least").over(higher_slices).alias("ceiling")
    )
    slice_window = expanding_window(
        Window.partitionBy(*slice_keys).orderBy(F.desc("p_value"))
    )
    q_value = F.least(F.min("q_value").over(slice_window), "ceiling")
    return sliced_df.join(upper_bounds, slice_keys).select(
        *by, "p_value", q_value.alias("q_value")
    )


def control_discovery_rate(
    tests: DataFrame, by: Sequence[str], fdr: float = SIGNIFICANCE
) -> DataFrame:
    """Add ``n_tests``, the adjusted ``q_value`` and a ``discovery`` flag based on ``p_value``.

    The ``by`` columns must be non-null and identify a small number of test families. Rows with a null
    p-value are excluded from the correction: their q-value is null and ``discovery`` is false. Tied
    p-values are aggregated first, so they share a q-value and any number of ties is supported.
    ``tests`` is scanned three times, so it should be persisted.
    """
    p_value_counts = (
        tests.filter(F.isnotnull("p_value"))
        .groupBy(*by, "p_value")
        .agg(F.count("*").alias("n"))
    )
    ranked_df = with_running_totals(p_value_counts, by, "p_value", ["n"])
    # Divide first so that the largest p-value is preserved exactly.
    raw_q_value = F.col("p_value") * (
        F.col("n_total") / (F.col("n_before") + F.col("n"))
    )
    adjusted_df = _enforce_monotonic_q_values(
        materialize(ranked_df.select(*by, "p_value", raw_q_value.alias("q_value"))), by
    )
    family_sizes = tests.groupBy(*by).agg(F.count("p_value").alias("n_tests"))
    return (
        tests.join(F.broadcast(family_sizes), list(by))
        .join(adjusted_df, [*by, "p_value"], "left")
        .select(
            *tests.columns,
            "n_tests",
            "q_value",
            is_true(F.col("q_value") < fdr).alias("discovery")
        )
    )
