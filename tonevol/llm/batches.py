"""Helpers for running small Python and NumPy kernels over Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def text_hash(text: Column) -> Column:
    """Hash the text to distinguish rows with null or duplicate ids."""
    return F.xxhash64(encode_utf8(text))


def vector_digest(vector: Column) -> Column:
    """Return a deterministic 128-bit hash of a vector."""
    return F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )


def each(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert Arrow values to Python objects."""
    return (value.as_py() for value in values)


def apply_text_udf(
    function: Callable[[bytes], object], return_type: str, text: Column
) -> Column:
    """Apply a function to each text's UTF-8 bytes as an Arrow UDF. ``return_type`` is a DDL type string."""
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    @F.arrow_udf(sql_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in each(texts)], arrow_type)

    return apply(encode_utf8(text))


def sum_batch_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-size matrices computed from each batch of ``df``. Only the sum is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(map(batch_to_matrix, batches), np.zeros(shape)).ravel()
        nonzero_idx = np.flatnonzero(cells)
        yield pa.record_batch({"cell": nonzero_idx, "value": cells[nonzero_idx]})

    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
