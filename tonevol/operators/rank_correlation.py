"""Spearman correlation over a full table, computed from exact ranks.

Ranks are *centred*: each is the value's midrank minus the mean rank. A constant column therefore has
a rank of exactly zero, and the correlation reduces to sums of products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.operators.frames import melt, nullify_non_finite
from tonevol.operators.ranking import with_running_totals
from tonevol.runtime import materialize

# Maximum number of (value, rank) pairs to broadcast per column, about 10 MB.
MAX_BROADCAST_VALUES = 200_000


def _centred_rank(count_col: str) -> Column:
    """Return the centred rank of a distinct value from the running totals of its count."""
    return (
        F.col(f"{count_col}_before")
        + (F.col(count_col) - F.col(f"{count_col}_total")) / 2
    )


def _join_ranks_with_skew(
    df: DataFrame, column: str, ranks: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Add ``_rank`` with a skew-aware join, for a column with more than ``limit`` distinct values.

    Hot values, which each cover at least 1 / ``limit`` of the rows, are broadcast; there are at most
    ``limit`` of them. The rest are too rare to skew a shuffle join. Rows that need no further lookup
    are salted with a hash of ``keys`` to spread them across partitions.
    """
    is_hot = F.col("n") >= F.col("n_total") / limit
    hot_ranks = ranks.filter(is_hot).select(F.col("value").alias(column), "_rank")
    rare_ranks = ranks.filter(~is_hot).selectExpr("value AS _route", "_rank AS _rare")
    needs_rank = F.isnull("_rank") & F.isnotnull(column)
    return (
        df.join(F.broadcast(hot_ranks), column, "left")
        .withColumn(
            "_route",
            F.when(needs_rank, F.col(column)).otherwise(
                F.xxhash64(*keys).cast("double")
            ),
        )
        .join(rare_ranks, "_route", "left")
        .select(
            *df.columns,
            F.when(needs_rank, F.col("_rare")).otherwise(F.col("_rank")).alias("_rank"),
        )
    )


def replace_by_ranks(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Replace each column's values with their centred ranks. Nulls are preserved and not ranked.

    ``keys`` must uniquely identify rows. Only distinct values are sorted, and low-cardinality columns,
    such as market-wide ones, use a broadcast join to avoid shuffling rows. ``df`` is read twice.
    """
    values = melt(df, columns).dropna(subset=["value"])
    counts = values.groupBy("variable", "value").agg(F.count("*").alias("n"))
    cumulative_counts = with_running_totals(counts, ["variable"], "value", ["n"])
    ranks = materialize(cumulative_counts.withColumn("_rank", _centred_rank("n")))
    cardinalities = dict(ranks.groupBy("variable").count().collect())
    ranked = df
    for name in columns:
        column_ranks = ranks.filter(F.col("variable") == name)
        if cardinalities.get(name, 0) <= max_broadcast_values:
            ranked = ranked.join(
                F.broadcast(column_ranks.select(F.col("value").alias(name), "_rank")),
                name,
                "left",
            )
        else:
            ranked = _join_ranks_with_skew(
                ranked, name, column_ranks, keys, max_broadcast_values
            )
        ranked = ranked.withColumn(name, F.col("_rank")).select(*df.columns)
    return ranked


def rank_correlations(
    df: DataFrame,
    x_cols: Sequence[str],
    y_cols: Sequence[str],
    keys: Sequence[str],
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return the row count ``n`` and Spearman's ``rho`` for each (``x``, ``y``) column pair.

    ``x_cols`` and ``y_cols`` must be disjoint. Only rows where all ``y_cols`` are finite are used. Each
    pair is ranked over those that also have a finite ``x``, and ties get their average rank. ``rho``
    is null if either column is constant on those rows. With no valid rows, the result is empty.

    ``y_cols`` may have a distinct value per row, so their ranks are never joined back. Instead, the
    ranks of ``x_cols`` are aggregated per distinct ``y`` value, and all pairs share one sliced sort.
    """
    if not x_cols:
        return df.sparkSession.createDataFrame(
            [], "x string, y string, n bigint, rho double"
        )
    x_aliases = [f"_x{index}" for index in range(len(x_cols))]
    alias_pairs = zip([*x_cols, *y_cols], [*x_aliases, *y_cols])
    numeric_df = df.select(
        *keys, *[F.col(name).cast("double").alias(alias) for name, alias in alias_pairs]
    )
    valid_df = nullify_non_finite(numeric_df, [*x_aliases, *y_cols]).dropna(
        subset=list(y_cols)
    )
    ranked = replace_by_ranks(valid_df, x_aliases, keys, max_broadcast_values)
    rank_stats = (
        melt(ranked, y_cols, x_aliases, name="y")
        .groupBy("y", "value")
        .agg(
            *[F.count(x).alias(f"n{x}") for x in x_aliases],
            *[F.sum(x).alias(f"sum{x}") for x in x_aliases],
            *[F.sum(F.col(x) * F.col(x)).alias(f"squares{x}") for x in x_aliases],
        )
    )

    def build_correlation_struct(name: str, x: str) -> Column:
        n, y_rank = F.col(f"n{x}"), _centred_rank(f"n{x}")
        denominator = F.sqrt(F.sum(f"squares{x}") * F.sum(n * y_rank * y_rank))
        rho = F.try_divide(F.sum(F.col(f"sum{x}") * y_rank), denominator)
        clamped_rho = F.signum(rho) * F.least(F.abs(rho), F.lit(1.0))
        return F.struct(
            F.lit(name).alias("x"), F.sum(n).alias("n"), clamped_rho.alias("rho")
        )

    cumulative_stats = with_running_totals(
        rank_stats, ["y"], "value", [f"n{x}" for x in x_aliases]
    )
    pairs = cumulative_stats.groupBy("y").agg(
        F.array(*map(build_correlation_struct, x_cols, x_aliases)).alias("pairs")
    )
    return pairs.select("y", F.inline("pairs")).select("x", "y", "n", "rho")
