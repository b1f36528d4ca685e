"""ROC curves and AUC for scores against binary labels, with 1 as the positive class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.operators.distributions import approx_quantiles
from tonevol.operators.ranking import with_running_totals
from tonevol.operators.two_sample import compute_u_statistic, value_counts_by_sample


def roc_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``n``, ``n_up`` and the exact ``auc`` per group. ``auc`` is null if a class is missing."""
    u_stats = compute_u_statistic(
        df, score_col, F.col(label_col) == 1, by, small_groups
    )
    return u_stats.selectExpr(
        *by, "n_a + n_b AS n", "n_a AS n_up", "u / n_a / n_b AS auc"
    )


def subset_aucs(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str],
    subsets: Mapping[str, Column],
) -> DataFrame:
    """Compute ``roc_auc`` for each named ``subset`` of every group in one sort. Subsets may overlap."""
    count_exprs = {
        f"{class_name}_{index}": F.count_if(in_subset & (F.col(label_col) == label))
        for index, in_subset in enumerate(subsets.values())
        for class_name, label in (("up", 1), ("down", 0))
    }
    score_counts = (
        df.dropna(subset=[score_col])
        .groupBy(*by, score_col)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    ranked = with_running_totals(
        score_counts, by, score_col, [f"down_{i}" for i in range(len(subsets))]
    )
    subset_stats = [
        F.struct(
            F.lit(name).alias("subset"),
            F.expr(f"sum(up_{i} + down_{i}) AS n"),
            F.expr(f"sum(up_{i}) AS n_up"),
            F.expr(f"sum(up_{i} * (down_{i}_before + down_{i} / 2)) AS wins"),
        )
        for i, name in enumerate(subsets)
    ]
    totals = (
        ranked.groupBy(*by)
        .agg(F.array(*subset_stats).alias("figures"))
        .select(*by, F.inline("figures"))
    )
    return totals.selectExpr(
        *by, "subset", "n", "n_up", "try_divide(wins, double(n_up) * (n - n_up)) AS auc"
    )


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ROC curve: the origin, then one point per distinct score in descending order.

    Groups missing either class are omitted.
    """
    score_counts = value_counts_by_sample(
        df, score_col, F.col(label_col) == 1, by
    ).withColumn("point", F.lit(1))
    ranked = with_running_totals(
        score_counts, by, "value", ["a", "b", "point"], descending=True
    )
    # The highest score emits an extra point that excludes its own rows, which is the origin.
    return (
        ranked.filter("a_total > 0 AND b_total > 0")
        .selectExpr(
            "*", "explode(if(point_before = 0, array(0, 1), array(1))) AS counted"
        )
        .selectExpr(
            *by,
            "point_before + counted AS point_no",
            "if(counted = 1, value, NULL) AS threshold",
            "(b_before + counted * b) / b_total AS fpr",
            "(a_before + counted * a) / a_total AS tpr",
        )
    )


def approx_auc(
    df: DataFrame,
    label_col: str,
    score_cols: Sequence[str],
    by: Sequence[str],
    max_error: float,
) -> DataFrame:
    """Estimate ``auc`` to within ``max_error`` per group and ``variable``, with exact ``n`` and ``n_up``.

    A single pass builds a quantile sketch per score and class. Each class is then represented by evenly
    spaced quantiles, whose CDF is within max_error / 2 of the true CDF everywhere, so the AUC computed
    from them meets the error bound regardless of class imbalance.
    """
    num_quantiles = round(2 / max_error)
    probabilities = [(index + 0.5) / num_quantiles for index in range(num_quantiles)]
    group_cols = [*by, "variable"]
    sketches = approx_quantiles(
        df, score_cols, probabilities, max_error / 4, [*by, label_col]
    )
    group_counts = sketches.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col(label_col)).alias("n_up")
    )
    class_quantiles = sketches.withColumn("estimate", F.explode("estimates"))
    auc_estimates = roc_auc(
        class_quantiles, label_col, "estimate", group_cols, small_groups=True
    )
    return group_counts.join(auc_estimates.select(*group_cols, "auc"), group_cols)


def curve_areas(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``area`` under each group's ``roc_curve`` using the trapezoidal rule.

    Adjacent points are paired with a self-join to avoid sorting a whole curve in one task.
    """
    previous_points = curves.selectExpr(
        *by, "point_no + 1 AS point_no", "fpr AS fpr_before", "tpr AS tpr_before"
    )
    area = F.expr("sum((fpr - fpr_before) * (tpr + tpr_before) / 2)")
    return (
        curves.join(previous_points, [*by, "point_no"])
        .groupBy(*by)
        .agg(area.alias("area"))
    )
