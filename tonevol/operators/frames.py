"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.functions.numeric import finite_or_null


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, deduplicated and in the given order."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(columns) if name in available]


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, skipping any that are missing from ``df``."""
    return df.select(*get_existing_columns(df, columns))


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any ``columns`` missing from ``df`` as null columns of type double."""
    missing = [name for name in columns if name not in df.columns]
    return (
        df.withColumns({name: F.lit(None).cast("double") for name in missing})
        if missing
        else df
    )


def columns_of_type(df: DataFrame, *data_types: str) -> list[str]:
    """Return the names of the columns whose type is in ``data_types``."""
    return [name for name, data_type in df.dtypes if data_type in data_types]


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null, by default in all floating-point columns."""
    names = columns_of_type(df, "double", "float") if columns is None else columns
    return df.withColumns({name: finite_or_null(F.col(name)) for name in names})


def filter_tickers(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Filter to the tickers in ``include`` (all by default) that are not in ``exclude``."""
    ticker = F.col("ticker")
    included_df = df if include is None else df.filter(ticker.isin(list(include)))
    return included_df.filter(~ticker.isin(list(exclude))) if exclude else included_df


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the first row per key, preserving its nulls, and compute ``extra_aggs`` over each group.

    Rows that tie on ``order_by`` must be exact duplicates. Using an aggregation lets Spark reduce
    skewed keys map-side, before the shuffle.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    first_values = [
        F.min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values, *extra_aggs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot numeric ``columns`` into name/value rows, with ``keep`` as the identifier columns."""
    if not columns:
        null_columns = {
            name: F.lit(None).cast("string"),
            value: F.lit(None).cast("double"),
        }
        return df.select(*keep).withColumns(null_columns).limit(0)
    long_df = df.unpivot(list(keep), list(columns), name, value)
    return long_df.withColumn(value, F.col(value).cast("double"))


def add_missing_labels(
    df: DataFrame, column: str, labels: Sequence[str | int]
) -> DataFrame:
    """Reindex a summary with at most one row per label to ``labels``, adding null rows as needed."""
    label_array = F.lit(list(labels)).cast(f"array<{dict(df.dtypes)[column]}>")
    labels_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(label_array).alias(column)
    )
    return labels_df.join(F.broadcast(df), column, "left")


def join_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join group statistics onto each row. If ``by`` is empty, ``stats`` is one global aggregate row."""
    if by:
        return df.join(stats, list(by))
    stats_row = stats.first()
    return df.withColumns(
        {name: F.lit(stats_row[name]).cast(dtype) for name, dtype in stats.dtypes}
    )


def explode_range(first: int, last: int) -> Column:
    """Return a generator that emits one row per integer from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not re-evaluate it in every filter."""
    return F.explode(F.array(expr))
