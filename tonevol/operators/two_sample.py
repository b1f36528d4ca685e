"""One-sided two-sample tests of whether values in sample a are greater than those in sample b.

Both samples come from one DataFrame: ``in_sample_a`` is true for sample a and false for sample b.
Rows where it is null are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.functions.moments import sample_variance
from tonevol.functions.significance import normal_upper_tail, student_upper_tail
from tonevol.operators.ranking import with_running_totals


def welch_test(
    df: DataFrame, value_col: str, in_sample_a: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute sample sizes, means, Welch's t-test and Cohen's d per group.

    The test results and d are null if either sample has fewer than two rows or both are constant.
    """
    samples = {
        "a": F.when(in_sample_a, F.col(value_col)),
        "b": F.when(~in_sample_a, F.col(value_col)),
    }
    moments = df.groupBy(*group_cols).agg(
        *[F.count(values).alias(f"n_{name}") for name, values in samples.items()],
        *[F.avg(values).alias(f"mean_{name}") for name, values in samples.items()],
        *[
            sample_variance(values).alias(f"var_{name}")
            for name, values in samples.items()
        ],
    )
    squared_std_errors = moments.selectExpr(
        "*",
        "mean_a - mean_b AS mean_diff",
        "var_a / n_a AS err_a",
        "var_b / n_b AS err_b",
    )
    statistics = squared_std_errors.selectExpr(
        *group_cols,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "mean_diff",
        "try_divide(mean_diff, sqrt(err_a + err_b)) AS t",
        "try_divide(pow(err_a + err_b, 2), pow(err_a, 2) / (n_a - 1) + pow(err_b, 2) / (n_b - 1))"
        " AS dof",
        "try_divide(mean_diff, sqrt((var_a + var_b) / 2)) AS cohens_d",
    )
    return statistics.withColumn(
        "p_welch", student_upper_tail(F.col("t"), F.col("dof"))
    )


def value_counts_by_sample(
    df: DataFrame, value_col: str, in_sample_a: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Count the rows in samples ``a`` and ``b`` per group and distinct non-null ``value``."""
    valid_df = df.filter(in_sample_a.isNotNull() & F.isnotnull(value_col))
    return valid_df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count_if(in_sample_a).alias("a"), F.count_if(~in_sample_a).alias("b")
    )


def compute_u_statistic(
    df: DataFrame,
    value_col: str,
    in_sample_a: Column,
    group_cols: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``n_a``, ``n_b`` and ``u`` (the number of pairs with a > b, ties counting 0.5) per group.

    Uses running totals over the distinct values to avoid materializing the pairs. ``u`` is null if
    either sample is empty. ``tie_sum`` is the sum of t**3 - t, where t is each value's frequency.
    """
    value_counts = value_counts_by_sample(df, value_col, in_sample_a, group_cols)
    cumulative_counts = with_running_totals(
        value_counts, group_cols, "value", ["b"], small_groups=small_groups
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(a), 0) AS n_a"),
        F.expr("coalesce(sum(b), 0) AS n_b"),
        F.expr("if(sum(a) > 0 AND sum(b) > 0, sum(a * (b_before + b / 2)), NULL) AS u"),
        F.expr("sum(double(a + b - 1) * (a + b) * (a + b + 1)) AS tie_sum"),
        F.count("*").alias("n_values"),
    )


def mann_whitney(
    df: DataFrame,
    value_col: str,
    in_sample_a: Column,
    group_cols: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Compute the exact Mann-Whitney ``u`` and its p-value ``p_rank`` per group.

    The p-value uses the normal approximation with tie and continuity corrections.
    """
    n_pairs = F.col("n_a").cast("double") * F.col("n_b")
    n = F.col("n_a") + F.col("n_b") + 0.0
    variance = n_pairs / 12 * (n + 1 - F.try_divide("tie_sum", n * (n - 1)))
    z = F.when(
        F.col("n_values") > 1,
        F.try_divide(F.col("u") - n_pairs / 2 - 0.5, F.sqrt(variance)),
    )
    statistics = compute_u_statistic(
        df, value_col, in_sample_a, group_cols, small_groups
    ).withColumn("z", z)
    return statistics.select(
        *group_cols, "u", normal_upper_tail(F.col("z")).alias("p_rank")
    )
