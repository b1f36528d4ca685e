"""Top-N rows per group and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.settings import SEED


def first_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle. For a larger ``n`` on
    groups of unknown size, use ``cap_rows_per_group``.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def cap_rows_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``first_n_per_group`` for any ``n``, adding the group's total row count as ``available``.

    Each group is salted into as many buckets as there are shuffle partitions and capped per bucket
    first, so the final ranking task sees at most ``n`` rows from each. ``order_by`` must uniquely
    identify rows.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_hand", F.pmod(F.xxhash64(*order_by), F.lit(num_buckets)))
    counted = salted.withColumn(
        "available", F.count("*").over(Window.partitionBy(*by, "_hand"))
    )
    candidates = first_n_per_group(counted, n, [*by, "_hand"], order_by)
    first_row_bucket_size = F.when(F.col("position") == 1, F.col("available"))
    with_group_size = candidates.withColumn(
        "available", F.sum(first_row_bucket_size).over(Window.partitionBy(*by))
    )
    return first_n_per_group(with_group_size, n, by, order_by).drop("_hand")


def sample_n(
    df: DataFrame, n: int, keys: Sequence[str], by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Sample ``n`` rows without replacement, overall or per group, keeping all rows if there are fewer.

    Rows are selected by a seeded hash of their unique ``keys``, so the sample does not depend on
    input order or partitioning.
    """
    order_by = [F.xxhash64(F.lit(seed), *keys), *keys]
    return (
        first_n_per_group(df, n, by, order_by).drop("position")
        if by
        else df.orderBy(*order_by).limit(n)
    )
