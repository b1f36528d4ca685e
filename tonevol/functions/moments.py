"""Aggregate expressions that detect constant data without floating-point error.

Merging partial moments can yield a variance of about 1e-34 when the true variance is 0, so
constant data is detected by comparing the minimum and maximum instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(value: Column) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no non-null values."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Compute the sample variance: exactly 0 if constant, null for fewer than two values."""
    return F.when(has_variation(value), F.var_samp(value)).when(F.count(value) > 1, 0.0)


def sample_std(value: Column) -> Column:
    """Compute the sample standard deviation: exactly 0 if constant, null for fewer than two values."""
    return F.sqrt(sample_variance(value))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either side is constant in them."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_variation(x) & has_variation(y), F.signum(r) * F.least(F.abs(r), F.lit(1.0))
    )
