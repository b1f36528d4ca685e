"""Tests for block-matrix whitening against an in-memory NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns
from tests.support import to_pandas
from tonevol.llm import queries, whitening
from tonevol.llm.whitening import RowBlocks, fit_whitening, identity_error, whiten


def table(vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def create_embeddings_df(spark, vectors, ids=None):
    return add_conflicting_columns(
        spark.createDataFrame(table(vectors, ids)).repartition(3)
    )


def generate_correlated_vectors(count, dim):
    rng = np.random.default_rng(dim)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def reference_whitening(vectors, components):
    distinct = np.unique(vectors, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(distinct)
    projected = (vectors - distinct.mean(axis=0)) @ axes[:components].T
    return (
        projected / np.sqrt(variances[:components]),
        variances[:components] / variances.sum(),
    )


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_whitening_matches_numpy_with_large_offset_and_many_duplicates(spark):
    vectors = generate_correlated_vectors(700, 12) + 1e7
    vectors = np.vstack([vectors, vectors[[0] * 400]])
    df = create_embeddings_df(spark, vectors.tolist())
    model = fit_whitening(df, components=5, rows_per_block=16)
    result = whiten(df, model, rows_per_block=50)
    expected, explained = reference_whitening(vectors, 5)
    assert model.count == 700
    assert model.explained == pytest.approx(explained)
    assert_equal_up_to_signs(
        np.stack(to_pandas(result.orderBy("vec_id")).whitened), expected
    )
    assert (
        identity_error(result.where("vec_id < 700"), 5)
        < 1e-9
        < 0.01
        < identity_error(result, 5)
    )


def test_partial_scatters_distribute_rows_evenly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VALUES_PER_TASK", 40)
    df = spark.range(640, numPartitions=2).select(
        F.col("id").alias("label"), F.lit([1.0]).alias("vector")
    )
    scatters = RowBlocks(df, np.zeros(1), rows_per_block=10).partial_scatters()
    assert (
        scatters.blocks.map(lambda block: block[1][0, 0]).glom().collect()
        == [[40]] * 16
    )


def test_matrix_products_do_not_leak_cached_rdds(spark):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    before = set(get_cached_rdds())
    df = create_embeddings_df(spark, generate_correlated_vectors(50, 3).tolist())
    assert whiten(df, fit_whitening(df)).count() == 50
    assert set(get_cached_rdds()) <= before


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    coplanar = [[0, 0, 5], [4, 0, 5], [-0.0, 2, 5], [0.0, 2, 5], [4, 2, 5], [4, 2, 5]]
    invalid = [
        None,
        [],
        [1, None, 1],
        [math.nan, 1, 1],
        [1, 1, -math.inf],
        [1, 2],
        [1.0] * 100_000,
    ]
    df = create_embeddings_df(
        spark, coplanar + invalid, [None, 1, 2, 3, 4, 4, *range(10, 17)]
    )
    model = fit_whitening(df)
    assert (model.count, list(model.explained)) == (4, pytest.approx([0.8, 0.2]))
    assert whiten(df, model).orderBy("vec_id").collect() == [
        (None, [-1, -1]),
        (1, [1, -1]),
        (2, [-1, 1]),
        (3, [-1, 1]),
        (4, [1, 1]),
        (4, [1, 1]),
    ]
    assert whiten(create_embeddings_df(spark, invalid), model).collect() == []


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2], [1, 2]]])
def test_fewer_than_two_distinct_vectors_return_no_rows(spark, vectors):
    df = create_embeddings_df(spark, vectors)
    result = whiten(df, fit_whitening(df))
    assert (result.columns, result.collect()) == (["vec_id", "whitened"], [])


def test_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(create_embeddings_df(spark, [[1.0] * (whitening.MAX_WIDTH + 1)]))


def test_job_whitens_quantized_embeddings(spark, data_dir, tmp_path):
    vectors = pq.read_table(f"{data_dir}/embeddings.parquet")["embedding"].to_pylist()
    pq.write_table(
        table([*vectors, None, [math.nan] * 64, [1e300] * 64]),
        tmp_path / "embeddings.parquet",
    )
    result = queries.embedding_whitening(spark, tmp_path)
    assert ", ".join(map(" ".join, result.dtypes)) == (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
        "identity_error double"
    )
    pdf = to_pandas(result).sort_values(["vec_id", "component"])
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    expected, explained = reference_whitening(quantized, 16)
    assert list(pdf.component) == list(range(1, 17)) * len(quantized)
    assert set(pdf.n) == {len(distinct)}
    offsets = len(distinct) * quantized - distinct.sum(axis=0)
    assert list(pdf.deviation[::16]) == list((offsets**2).sum(axis=1))
    assert list(pdf.explained[:16]) == pytest.approx(explained)
    assert_equal_up_to_signs(pdf.whitened.to_numpy().reshape(-1, 16), expected)
    assert pdf.identity_error.nunique() == 1
    assert pdf.identity_error.max() < 1e-9
