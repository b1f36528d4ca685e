"""Whiten embeddings with MLlib's distributed block matrices.

Centred vectors are packed into the row blocks of a matrix A. The product A^T A is their scatter matrix,
whose eigenvectors are computed on the driver. Multiplying A by the whitening matrix projects every row.

MLlib partitions a product by the position of its result blocks in a square grid, so the scatter matrix
of a tall-and-skinny matrix would be computed by a single task. To avoid this skew, row blocks are spread
over several block columns (``lanes``) in layouts that fill the grid evenly. Missing blocks are implicit
zeros and cost nothing. Blocks are stored as ``MatrixUDT``, so they are multiplied without leaving the JVM.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tonevol.llm.batches import sum_batch_matrices
from tonevol.llm.partitioning import with_row_index, saved

COMPONENTS = 16
ROWS_PER_BLOCK = 1_024
# Number of doubles from each operand that a matrix multiplication task holds in memory.
VALUES_PER_TASK = 2**22
# The covariance matrix is decomposed on the driver, where it takes 128 MB at this dimension.
MAX_WIDTH = 4_096

# MatrixUDT type code for a dense matrix.
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening model fitted on ``count`` distinct vectors with per-dimension ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, ``variances`` are their
    eigenvalues in descending order, and ``total_variance`` is the trace of the covariance matrix.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean vector used to centre the input."""
        return self.sums / self.count

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix, which maps centred row vectors to uncorrelated, unit-variance components."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _cast_embedding() -> Column:
    return F.col("embedding").cast("array<double>")


def _is_finite(vector: Column) -> Column:
    """Check that all elements are finite. May return null for an empty vector or one containing nulls."""
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return is_bounded & ~F.array_contains(vector, math.nan)


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rebatch(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of size ``rows``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= rows:
            yield buffer[:rows]
            buffer = buffer[rows:]
    if buffer:
        yield buffer


def _to_padded_block(values: np.ndarray, height: int) -> pa.Array:
    """Zero-pad ``values`` to ``height`` rows and return it as a single-element ``MatrixUDT`` Arrow array."""
    padded = np.pad(values, ((0, height - len(values)), (0, 0)))
    metadata = {
        "type": _DENSE_MATRIX_TYPE,
        "numRows": height,
        "numCols": values.shape[1],
        "isTransposed": False,
    }
    return pa.array(
        [{**metadata, "values": padded.ravel(order="F")}], to_arrow_type(MatrixUDT())
    )


def _pack_blocks(
    mean: np.ndarray, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(rows, batches):
        labels = pa.ListArray.from_arrays([0, len(batch)], batch["label"])
        yield pa.record_batch(
            {
                "labels": labels,
                "values": _to_padded_block(
                    _to_numpy_matrix(batch["vector"]) - mean, rows
                ),
            }
        )


def _to_dense_matrix(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel(order="F"))


def _multiply_block_matrices(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
    """Multiply two block matrices and unpersist the block index RDDs that MLlib caches to plan the product."""
    product = left.multiply(right)
    operand_rdds = [
        matrix._java_matrix_wrapper._java_model.blocks() for matrix in (left, right)
    ]
    operand_rdd_ids = {blocks.id() for blocks in operand_rdds}
    cached_rdds = operand_rdds[0].context().getPersistentRDDs().valuesIterator()
    while cached_rdds.hasNext():
        rdd = cached_rdds.next()
        if (
            rdd.dependencies().nonEmpty()
            and rdd.dependencies().head().rdd().id() in operand_rdd_ids
        ):
            rdd.unpersist(False)
    return product


class RowBlocks:
    """A DataFrame's centred ``vector`` values as indexed row blocks, with the ``label`` of each row.

    The blocks are materialised so that a retried task sees the same rows in each block.
    """

    def __init__(
        self, rows: DataFrame, mean: np.ndarray, rows_per_block: int = ROWS_PER_BLOCK
    ) -> None:
        self._shape = rows_per_block, len(mean)
        labels_type = ArrayType(rows.schema["label"].dataType)
        schema = StructType().add("labels", labels_type).add("values", MatrixUDT())
        self._table = with_row_index(
            rows.mapInArrow(partial(_pack_blocks, mean, rows_per_block), schema),
            "block",
        )
        self._count = self._table.count()
        self._context = rows.sparkSession.sparkContext
        min_tasks = self._count * math.prod(self._shape) / VALUES_PER_TASK
        self.lanes = math.ceil(
            math.sqrt(
                max(min_tasks, min(self._count, self._context.defaultParallelism), 1)
            )
        )

    def _laid_out(self, df: DataFrame, stride: int) -> BlockMatrix:
        """Build a block matrix, assigning row blocks to block columns round-robin in groups of ``stride``."""
        (height, width), num_block_cols = self._shape, self.lanes
        blocks_df = df.select(
            F.struct("block", F.expr(f"block div {stride} % {num_block_cols}")),
            "values",
        )
        # Call the JVM directly: the constructor makes the same call, but first pickles every RDD element.
        shape = self._count * height, num_block_cols * width
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", blocks_df, height, width, *shape),
            height,
            width,
        )

    def partial_scatters(self) -> BlockMatrix:
        """Return a square grid of blocks that sum to A^T A, each covering the rows of one block column pair."""
        # The multiplication runs as many tasks as the larger partition count of its two operands.
        right = self._laid_out(
            self._table.repartition(self.lanes**2, "block"), self.lanes
        )
        return _multiply_block_matrices(
            self._laid_out(self._table, 1).transpose(), right
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix A^T A. Requires at least one row."""
        return (
            self.partial_scatters()
            .blocks.map(lambda block: block[1].toArray())
            .treeReduce(operator.add)
        )

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Multiply each row by a local matrix and return its ``label`` and ``product``."""
        (input_dim, output_dim), num_block_cols = matrix.shape, self.lanes
        products = []
        if self._count:
            block_indices = self._context.range(
                num_block_cols, numSlices=num_block_cols**2
            )
            diagonal_blocks = block_indices.map(
                lambda i: ((i, i), _to_dense_matrix(matrix))
            )
            diagonal = BlockMatrix(
                diagonal_blocks,
                input_dim,
                output_dim,
                num_block_cols * input_dim,
                num_block_cols * output_dim,
            )
            blocks = _multiply_block_matrices(
                self._laid_out(self._table, 1), diagonal
            ).blocks
            products = blocks.map(
                lambda block: (block[0][0], block[1].toArray().ravel().tolist())
            )
        results_df = self._table.sparkSession.createDataFrame(
            products, "block long, results array<double>", verifySchema=False
        )
        joined_df = self._table.join(results_df, "block")
        exploded_df = joined_df.select(
            "results", F.posexplode("labels").alias("row", "label")
        )
        return exploded_df.select(
            "label",
            F.slice("results", F.col("row") * output_dim + 1, output_dim).alias(
                "product"
            ),
        )


def _principal_axes(
    covariance: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvectors and their eigenvalues, excluding numerically zero eigenvalues.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = 16 * len(covariance) * np.finfo(float).eps * eigenvalues[-1]
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:components]
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvectors))
    ]
    return (eigenvectors * np.sign(largest_entries))[:, top_indices], eigenvalues[
        top_indices
    ]


def fit_whitening(
    embeddings: DataFrame,
    components: int = COMPONENTS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> WhiteningModel:
    """Fit the leading principal components of the ``embedding`` column using the population covariance.

    Vectors are deduplicated first, so neither duplicate rows nor frequent vectors bias the axes.
    Vectors that are null or empty, or contain a null or non-finite value, are excluded. So are
    those whose dimension differs from the most common one by row count, with ties going to the
    smaller dimension. Zero-variance directions are dropped, so fewer than two distinct vectors give
    no components. For repeated eigenvalues, any orthonormal basis of the eigenspace may be chosen.
    Other columns are ignored.
    """
    valid_df = embeddings.select(_cast_embedding().alias("vector")).where(
        _is_finite(F.col("vector"))
    )
    distinct_df = saved(valid_df.groupBy("vector").agg(F.count("*").alias("label")))
    by_width = distinct_df.groupBy(F.size("vector").alias("width"))
    width_counts_df = by_width.agg(F.count("*"), F.sum("label").alias("rows"))
    width, count, _ = width_counts_df.orderBy(F.desc("rows"), "width").first() or (
        0,
        0,
        0,
    )
    if width > MAX_WIDTH:
        raise ValueError(
            f"vectors may have at most {MAX_WIDTH:,} dimensions, not {width:,}"
        )
    training_df = distinct_df.where(F.size("vector") == width)
    sums = sum_batch_matrices(
        training_df,
        lambda batch: _to_numpy_matrix(batch["vector"]).sum(axis=0),
        (1, width),
    )[0]
    if count < 2:
        return WhiteningModel(count, sums, np.empty((width, 0)), np.empty(0), 0.0)
    covariance = RowBlocks(training_df, sums / count, rows_per_block).scatter() / count
    return WhiteningModel(
        count, sums, *_principal_axes(covariance, components), float(covariance.trace())
    )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    keep: Sequence[Column | str] = ("vec_id",),
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``keep`` columns and its ``whitened`` vector, with one value per component.

    Rows are dropped if their ``embedding`` is null, does not match the model's dimension, or contains
    a null or non-finite value. All other rows are retained, including duplicates and rows without an
    id. The result is empty if the input is empty or the model has no components.
    """
    is_valid = _is_finite(_cast_embedding()) & (F.size("embedding") == len(model.sums))
    valid_df = embeddings.where(is_valid).select(
        F.struct(*keep).alias("label"), _cast_embedding().alias("vector")
    )
    if not model.variances.size:
        return valid_df.select("label.*", F.col("vector").alias("whitened")).limit(0)
    projected_df = RowBlocks(valid_df, model.mean, rows_per_block).times(model.matrix)
    return projected_df.select("label.*", F.col("product").alias("whitened"))


def identity_error(rows: DataFrame, components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = np.pad(
            _to_numpy_matrix(batch["whitened"]), ((0, 0), (1, 0)), constant_values=1
        )
        return values.T @ values

    sums = sum_batch_matrices(
        rows.select("whitened"), compute_moments, (components + 1, components + 1)
    )
    means = sums / max(sums[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(components)).max(initial=0))
