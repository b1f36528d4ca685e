"""Column expressions for p-values and significance stars.

Spark SQL has no special functions, so these call its bundled Commons Math via ``reflect``. Spark
treats such calls as non-deterministic, so apply these to aggregated rows, outside of ``agg``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *double_args
    ).cast("double")


def _flush_to_zero(probability: Column) -> Column:
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def _erfc(z: Column) -> Column:
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def normal_upper_tail(z: Column) -> Column:
    """Return P(Z > z) for a standard normal Z."""
    return _flush_to_zero(_erfc(z) / 2)


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| > |z|) for a standard normal Z."""
    return _flush_to_zero(_erfc(F.abs(z)))


def _student_two_tailed_probability(t: Column, dof: Column) -> Column:
    t_squared, half = t * t, F.lit(0.5)
    denominator = dof + t_squared
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / denominator, dof / 2, half
    )
    # For small t and large dof, dof / denominator loses precision near 1, so use the complement.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / denominator, half, dof / 2
    )
    return F.when(
        denominator.isNotNull(),
        F.when(t_squared < 1, 1 - central_prob).otherwise(tail_prob),
    )


def student_two_sided(t: Column, dof: Column) -> Column:
    """Return P(|T| > |t|) for Student's t-distribution with ``dof`` degrees of freedom."""
    return _flush_to_zero(_student_two_tailed_probability(t, dof))


def student_upper_tail(t: Column, dof: Column) -> Column:
    """Return P(T > t) for Student's t-distribution with ``dof`` degrees of freedom."""
    tail_prob = _student_two_tailed_probability(t, dof) / 2
    return F.when(t > 0, _flush_to_zero(tail_prob)).otherwise(1 - tail_prob)


def fisher_upper_tail(
    f: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return P(F > f) for the F-distribution with the given degrees of freedom."""
    x = denominator_dof / (denominator_dof + numerator_dof * f)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", x, denominator_dof / 2, numerator_dof / 2
    )
    return F.when(f.isNotNull(), _flush_to_zero(tail_prob))


def correlation_p(r: Column, n: Column) -> Column:
    """Return the two-sided p-value for correlation ``r`` over ``n`` pairs, or null if ``n`` < 3."""
    t = r * F.sqrt(F.try_divide(n - 2, (1 - r) * (1 + r)))
    return F.when(
        n > 2, F.when(F.abs(r) == 1, 0.0).otherwise(student_two_sided(t, n - 2))
    )


def significance_stars(p: Column, otherwise: str = "") -> Column:
    """Return '***', '**' or '*' for a p-value below 0.001, 0.01 or 0.05, respectively."""
    return (
        F.when(p < 0.001, "***")
        .when(p < 0.01, "**")
        .when(p < 0.05, "*")
        .otherwise(otherwise)
    )


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so a test that cannot be computed never supports a hypothesis."""
    return F.coalesce(condition, F.lit(False))
