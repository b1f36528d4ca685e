"""Grouped ordinary least squares with HC3 robust standard errors (MacKinnon and White 1985).

The first aggregation reduces each group to one row of means and covariances, on which the normal
equations are solved. The second sums the leverage-scaled residuals. Rows are never collected,
so a group can be a single ticker or the whole panel.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.functions.numeric import finite_or_null
from tonevol.functions.significance import normal_two_sided
from tonevol.operators.frames import join_group_stats

MIN_ROWS = 50
Z_95 = 1.959963985
# Fractions of unexplained variance below which a term counts as collinear and a fit as perfect.
DEPENDENCE_TOLERANCE = 1e-10
PERFECTION_TOLERANCE = 1e-12
LEVERAGE_TOLERANCE = 1e-9


def _matrix_column_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of a group's symmetric matrix."""
    return f"s_{min(i, j)}_{max(i, j)}"


def _sql_sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _covariances(df: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Compute per-group means and covariances of ``v_0`` to ``v_k``: the terms, then the outcome."""
    variable_indices = range(k + 1)
    aggregates = [
        "count(*) AS n",
        *[f"avg(v_{i}) AS mean_{i}" for i in variable_indices],
        *[
            f"if(min(v_{i}) < max(v_{i}), var_pop(v_{i}), NULL) AS var_{i}"
            for i in variable_indices
        ],
        *[
            f"covar_pop(v_{i}, v_{j}) AS {_matrix_column_name(i, j)}"
            for i, j in combinations(variable_indices, 2)
        ],
    ]
    diagonal = [f"var_{i} AS {_matrix_column_name(i, i)}" for i in variable_indices]
    return df.groupBy(*by).agg(*map(F.expr, aggregates)).selectExpr("*", *diagonal)


def _solve_normal_equations(matrix: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Compute the slopes and the inverse centred cross-product matrix from ``_covariances`` output.

    Applying the sweep operator to every term (Goodnight 1979) leaves the negated inverse in the terms'
    block and the slopes in the outcome's column. A collinear term makes all of them NaN.
    """
    upper_triangle = list(combinations_with_replacement(range(k + 1), 2))
    for p in range(k):
        pivot = f"if({_matrix_column_name(p, p)} > {DEPENDENCE_TOLERANCE} * var_{p}, {_matrix_column_name(p, p)}, NULL)"
        sweep_exprs = {
            _matrix_column_name(
                i, j
            ): f"{_matrix_column_name(i, j)} - {_matrix_column_name(i, p)} * {_matrix_column_name(p, j)} * scale"
            for i, j in upper_triangle
        }
        sweep_exprs.update(
            {
                _matrix_column_name(i, p): f"{_matrix_column_name(i, p)} * scale"
                for i in range(k + 1)
            }
        )
        sweep_exprs[_matrix_column_name(p, p)] = "-scale"
        matrix = matrix.withColumn("scale", F.expr(f"1 / {pivot}"))
        matrix = matrix.withColumns(
            {name: F.expr(expr) for name, expr in sweep_exprs.items()}
        )
    solution_exprs = {
        "share": "try_divide(1, n)",
        "variance": f"var_{k}",
        **{f"mean_{i}": f"mean_{i}" for i in range(k + 1)},
        **{f"slope_{j}": _matrix_column_name(j, k) for j in range(k)},
        **{
            _matrix_column_name(i, j): f"try_divide(-{_matrix_column_name(i, j)}, n)"
            for i, j in upper_triangle
            if j < k
        },
    }
    # Coalescing to NaN removes null checks, keeping the second pass's generated code small enough to compile.
    return matrix.selectExpr(
        *by,
        *[
            f"coalesce({expr}, double('nan')) AS {name}"
            for name, expr in solution_exprs.items()
        ],
    )


def _aggregate_hc3_stats(df: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Compute per-group estimates and fit statistics from rows joined to ``_solve_normal_equations`` output.

    A row's influence on each coefficient is its weight ``pull`` times its residual. The HC3 variance
    is the sum of squared influences, with residuals scaled by 1 / (1 - leverage).
    """
    term_indices = range(k)

    def dot(left_prefix: str, right_prefix: str) -> str:
        return _sql_sum(f"{left_prefix}_{j} * {right_prefix}_{j}" for j in term_indices)

    weight_exprs = [
        _sql_sum(f"{_matrix_column_name(i, j)} * d_{j}" for j in term_indices)
        + f" AS pull_{i}"
        for i in term_indices
    ]
    residuals = (
        df.selectExpr("*", *[f"v_{i} - mean_{i} AS d_{i}" for i in range(k + 1)])
        .selectExpr("*", *weight_exprs, f"d_{k} - {dot('slope', 'd')} AS residual")
        .selectExpr("*", f"share + {dot('pull', 'd')} AS leverage")
        .selectExpr("*", "try_divide(residual, 1 - leverage) AS scaled")
    )
    intercept = (f"mean_{k} - {dot('slope', 'mean')}", f"share - {dot('pull', 'mean')}")
    estimates_sql = ", ".join(
        f"struct(max({coef}) AS coef, sqrt(sum(pow(({weight}) * scaled, 2))) AS std_err)"
        for coef, weight in [
            intercept,
            *[(f"slope_{j}", f"pull_{j}") for j in term_indices],
        ]
    )
    return residuals.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.expr(f"array({estimates_sql}) AS estimates"),
        F.expr("try_divide(avg(residual * residual), max(variance)) AS unexplained"),
        F.max("leverage").alias("leverage"),
    )


def ols_hc3(
    df: DataFrame,
    outcome: str,
    terms: Sequence[str],
    by: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit OLS per group and return each term's coefficient, HC3 error, z-test and 95% confidence interval.

    The intercept comes first. Rows with a missing model value are dropped. A group is omitted if it has
    fewer than ``min_rows`` rows, collinear terms, a perfect fit or a row with leverage 1.
    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    k, model_cols = len(terms), [*terms, outcome]
    variable_exprs = [
        f"coalesce(double(`{name}`), 0D) AS v_{i}" for i, name in enumerate(model_cols)
    ]
    observations = df.dropna(subset=model_cols).selectExpr(*by, *variable_exprs)
    solutions = _solve_normal_equations(_covariances(observations, by, k), by, k)
    # Without the hint, Spark estimates the wide summaries as the larger side and broadcasts the observations.
    joined = join_group_stats(
        observations, solutions.hint("shuffle_hash") if by else solutions, by
    )

    n, unexplained = F.col("n"), F.col("unexplained")
    fits = _aggregate_hc3_stats(joined, by, k).filter(
        (n >= min_rows)
        & (finite_or_null(unexplained) > PERFECTION_TOLERANCE)
        & (F.col("leverage") < 1 - LEVERAGE_TOLERANCE)
    )
    coef = F.col("estimate.coef")
    std_err = F.col("estimate.std_err")
    z = F.try_divide(coef, std_err)
    return fits.select(
        "*", F.posexplode("estimates").alias("index", "estimate")
    ).select(
        *by,
        F.get(F.lit(["intercept", *terms]), F.col("index")).alias("term"),
        coef,
        std_err,
        z.alias("z"),
        normal_two_sided(z).alias("p"),
        (coef - Z_95 * std_err).alias("ci_low"),
        (coef + Z_95 * std_err).alias("ci_high"),
        n,
        (1 - unexplained).alias("r2"),
        (1 - unexplained * F.try_divide(n - 1, n - 1 - k)).alias("adj_r2"),
    )
