"""Arithmetic and parsing that return null on invalid input instead of an error, NaN or infinity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the result is undefined or infinite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the natural logarithm of the ratio, or null if the ratio is not positive."""
    return F.ln(safe_divide(numerator, denominator))


def fast_round(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, avoiding the per-row decimal allocation of ``round``."""
    return F.rint(value * 10**decimals) / 10**decimals + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0 or either is null."""
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Stricter than a cast, which accepts ``1d`` and ``NaN``."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed string of digits as the given integer type."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def threshold_band(
    value: Column, thresholds: Sequence[float], labels: Sequence[str | float]
) -> Column:
    """Bucket a value by ascending, inclusive upper bounds. Values above all bounds get the last label."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError("give one label more than there are cuts")
    band = F.when(value > thresholds[-1], labels[-1])
    for threshold, label in zip(thresholds, labels):
        band = band.when(value <= threshold, label)
    return band


def linspace_point(
    start: Column, stop: Column, index: Column, num_intervals: int
) -> Column:
    """Return point ``index`` on a grid of ``num_intervals`` equal intervals from ``start`` to ``stop``."""
    return start + index * (stop - start) / num_intervals
