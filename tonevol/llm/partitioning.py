"""Skew-resistant joins, running sums and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.operators.series import expanding_window
from tonevol.runtime import scratch_folder
from tonevol.sources.storage import Location

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 64
SLICES_PER_PARTITION = 4
# Number of 64-bit Bloom filter blocks (one row each). The filter stays selective up to about 20 million keys.
FILTER_BLOCKS = 2**21
# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
ROW_NUMBER_BITS = 33


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _materialize(df: DataFrame) -> tuple[DataFrame, Location]:
    location = Location(df.sparkSession, scratch_folder(df.sparkSession, "table"))
    df.write.parquet(location.path)
    location.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(location.path), location


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to the shared scratch folder and reading it back.

    The data survives executor loss and is deleted when the application exits. Spark can also plan
    downstream joins using its actual size.
    """
    return _materialize(df)[0]


class Workspace:
    """Materializes an iterative job's intermediate tables and cleans up after each iteration."""

    def __init__(self) -> None:
        self._own_folders: list[Location] = []

    def saved(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate table for the current iteration."""
        materialized_df, location = _materialize(df)
        self._own_folders.append(location)
        return materialized_df

    def concluded(self, df: DataFrame) -> DataFrame:
        """Materialize an iteration's result and delete all earlier tables in this workspace."""
        materialized_df = self.saved(df)
        while len(self._own_folders) > 1:
            self._own_folders.pop(0).remove()
        return materialized_df


def _is_read_from_parquet(df: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with at most filters and projections on top."""
    plan_node = df._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in ("Project", "Filter"):
        plan_node = plan_node.child()
    return (
        plan_node.nodeName() == "LogicalRelation"
        and plan_node.relation().toString() == "parquet"
    )


def with_row_address(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each row as a ``document`` struct, along with ``extra_cols``, ``file`` and ``address``.

    The address uniquely identifies a row, even among duplicates, and is stable across scans. This lets
    callers work on a narrow table and join the results back to the wide rows at the end. Input that is
    not read directly from Parquet is materialized first. Sorting by ``file`` and then ``address`` gives
    the storage order.
    """
    parquet_df = df if _is_read_from_parquet(df) else saved(df)
    metadata = parquet_df.metadataColumn("_metadata")
    # Sort file names by length first so that part 100000 comes after part 99999.
    file = F.struct(
        F.length(metadata.file_path).alias("length"), metadata.file_path.alias("name")
    )
    address = F.struct(
        F.xxhash64(metadata.file_path).alias("file"), metadata.row_index.alias("row")
    )
    document = F.struct("*").alias("document")
    return parquet_df.select(
        document, *extra_cols, file.alias("file"), address.alias("address")
    )


def salted_join(
    df: DataFrame, facts: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``facts``, which has few rows per key, salting hot keys to mitigate skew.

    Rows with a hot key are distributed across tasks by the hash of ``salt_col``, and the matching rows
    of ``facts`` are replicated for each salt. ``df`` is read twice, so it should be cheap to compute.
    """
    num_partitions = F.lit(shuffle_partitions(df))
    hot_keys = (
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), num_partitions)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    row_salt = F.pmod(
        F.xxhash64(salt_col), F.when(F.isnull(key), num_partitions).otherwise(num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(facts, all_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti join wide rows against ``keys``, using a Bloom filter to shuffle only candidate matches.

    The filter has a fixed size; overfilling it only raises the false positive rate. Both sides are read twice.
    """
    block_id = F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(`{key}`) >> {shift} & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = F.broadcast(
        keys.groupBy(block_id.alias("_block")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (block_id == F.col("_block")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    unmatched_df, candidates = (
        df.join(bloom_filter, might_match, how) for how in ("anti", "semi")
    )
    return unmatched_df.unionByName(candidates.join(keys, key, "anti"))


def hash_slice(df: DataFrame, hash_col: Column) -> Column:
    """Bucket a 64-bit hash into equal-width ranges, with a few ranges per shuffle partition."""
    return F.floor(hash_col / 2.0**64 * (SLICES_PER_PARTITION * shuffle_partitions(df)))


def running_sum(
    df: DataFrame,
    weight: Column,
    *,
    by: Sequence[str],
    slices: Sequence[Column],
    order: Sequence[Column],
    facts: DataFrame | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` per group, ordered by ``slices``, then ``order``.

    Each slice is sorted independently and only the slice totals are combined, so groups can be of any
    size. Null keys form their own group. The columns of ``facts``, which has one row per group, are
    joined in with the totals, avoiding another shuffle of ``df``. ``outline`` is an optional table with
    the same rows that is cheaper to compute the totals from.
    """
    slice_cols = [col.alias(f"_part{index}") for index, col in enumerate(slices)]
    slice_key = F.struct(*by, *slice_cols).alias("_slice")
    group_cols = {name: F.col("_slice")[name] for name in by}
    group_window = expanding_window(
        Window.partitionBy(*group_cols.values()).orderBy("_slice")
    )
    totals = (outline or df).groupBy(slice_key).agg(F.sum(weight).alias("total"))
    offsets = totals.select(
        "_slice", (F.sum("total").over(group_window) - F.col("total")).alias("before")
    )
    if facts is not None:
        join_condition = [
            col.eqNullSafe(F.col(name)) for name, col in group_cols.items()
        ]
        offsets = offsets.join(facts, join_condition, "left").drop(*by)
    slice_window = expanding_window(Window.partitionBy("_slice").orderBy(*order))
    return (
        df.select("*", slice_key)
        .join(offsets.hint("shuffle_hash"), "_slice")
        .withColumn(
            "before", F.col("before") + F.sum(weight).over(slice_window) - weight
        )
        .drop("_slice")
    )


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and add a consecutive, zero-based row index in partition order."""
    df_with_id = saved(df.withColumn(name, F.monotonically_increasing_id()))
    df_with_partition = df_with_id.withColumn(
        "_range", F.shiftright(name, ROW_NUMBER_BITS)
    )
    offset = F.sum("count").over(expanding_window(Window.orderBy("_range"))) - F.col(
        "count"
    )
    # Small enough to broadcast: one row per partition.
    offsets = F.broadcast(
        df_with_partition.groupBy("_range")
        .count()
        .select("_range", offset.alias("_offset"))
    )
    row_index = F.col("_offset") + F.col(name) % 2**ROW_NUMBER_BITS
    return df_with_partition.join(offsets, "_range").select(
        *df.columns, row_index.alias(name)
    )


def with_global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a zero-based ``rank`` using a range-partitioned sort. ``order`` must have no ties."""
    return with_row_index(df.orderBy(*order), "rank")
