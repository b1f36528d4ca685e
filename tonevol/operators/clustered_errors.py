"""Cluster-robust standard errors for correlations.

Panel observations are correlated both within a ticker and across tickers in the same period. A row's
*influence* is its contribution to the correlation's estimation error. Influences may be arbitrarily
correlated within a cluster, so they are summed by cluster before squaring (Cameron, Gelbach and
Miller, 2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tonevol.functions.numeric import finite_or_null
from tonevol.functions.significance import student_two_sided
from tonevol.operators.correlation import pairwise_moments
from tonevol.runtime import materialize

# grouping_id() values for grouping by both cluster keys, the first only and the second only.
_BOTH, _FIRST, _SECOND = 0, 1, 2


def _influence(pair_moments: Row) -> Column:
    """Return each row's influence on the pair's correlation, or null if the row is excluded from it."""
    if pair_moments.r is None:
        return F.lit(None).cast("double")
    x = (
        finite_or_null(F.col(pair_moments.x).cast("double")) - pair_moments.mean_x
    ) / pair_moments.std_x
    y = (
        finite_or_null(F.col(pair_moments.y).cast("double")) - pair_moments.mean_y
    ) / pair_moments.std_y
    return (x * y - pair_moments.r / 2 * (x * x + y * y)) / pair_moments.n


def _count_clusters(level: int) -> Column:
    return F.count_if(F.col("level") == level)


def _clustered_variance(level: int) -> Column:
    """Return the one-way clustered variance at a grouping level, or null with fewer than two clusters."""
    sum_squares = F.sum(
        F.when(F.col("level") == level, F.col("total") * F.col("total"))
    )
    return sum_squares * F.try_divide(
        _count_clusters(level), _count_clusters(level) - 1
    )


def clustered_correlations(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    first_key: Column,
    second_key: Column,
) -> DataFrame:
    """Compute each pair's ``n`` and ``r``, with errors clustered by ``first_key`` and ``second_key``.

    Also returns the cluster counts ``n_first`` and ``n_second``, the ``naive_error`` assuming
    independent rows, the clustered ``error``, and a two-sided ``p`` with min(n_first, n_second) - 1
    degrees of freedom. The two-way variance is a difference and can be negative, so it is floored at
    the larger one-way variance. Null keys form their own cluster. ``error`` and ``p`` are null if the
    correlation is undefined or either key has only one cluster.

    ``df`` is scanned twice. Rows are aggregated before any shuffle, so clusters can be of any size.
    """
    moments_df = materialize(pairwise_moments(df, pairs))
    influence_sums = [
        F.sum(_influence(row))
        for row in sorted(moments_df.collect(), key=lambda row: row.pair)
    ]
    cell_totals_df = df.groupBy(
        first_key.alias("first"), second_key.alias("second")
    ).agg(F.array(*influence_sums).cast("array<double>").alias("totals"))
    grouping_sets = [["pair", "first", "second"], ["pair", "first"], ["pair", "second"]]
    cluster_totals_df = (
        cell_totals_df.select(
            "first", "second", F.posexplode("totals").alias("pair", "total")
        )
        .dropna(subset=["total"])
        .groupingSets(grouping_sets, *grouping_sets[_BOTH])
        .agg(F.grouping_id().alias("level"), F.sum("total").alias("total"))
    )
    one_way_vars = _clustered_variance(_FIRST), _clustered_variance(_SECOND)
    two_way_var = one_way_vars[0] + one_way_vars[1] - _clustered_variance(_BOTH)
    errors_df = cluster_totals_df.groupBy("pair").agg(
        _count_clusters(_FIRST).alias("n_first"),
        _count_clusters(_SECOND).alias("n_second"),
        F.when(
            two_way_var.isNotNull(), F.sqrt(F.greatest(two_way_var, *one_way_vars))
        ).alias("error"),
    )
    n, r = F.col("n"), F.col("r")
    naive_error = F.when(n > 2, F.sqrt((1 - r) * (1 + r) / (n - 2))).alias(
        "naive_error"
    )
    p = student_two_sided(
        F.try_divide(r, F.col("error")), F.least("n_first", "n_second") - 1
    ).alias("p")
    result_df = moments_df.join(errors_df, "pair", "left").fillna(
        0, ["n_first", "n_second"]
    )
    return result_df.select(
        "x", "y", n, r, "n_first", "n_second", naive_error, "error", p
    )
