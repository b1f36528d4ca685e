"""Test Spearman rank correlations against pandas results computed on full columns."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_rows, create_df, settings, get_shuffle_partition_sizes
from tonevol.operators.rank_correlation import (
    MAX_BROADCAST_VALUES,
    rank_correlations,
    replace_by_ranks,
)


def test_ties_get_average_rank_and_nulls_are_unranked(spark):
    df = create_df(
        spark, enumerate([7.0, -0.0, None, 0.0, 9.0, 7.0, 7.0]), "id int, x double"
    )
    assert_rows(
        replace_by_ranks(df, ["x"], ["id"]),
        enumerate([0.5, -2.0, None, -2.0, 2.5, 0.5, 0.5]),
    )


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("max_broadcast_values", [MAX_BROADCAST_VALUES, 5])
def test_ranks_use_pairwise_complete_rows(spark, max_broadcast_values):
    rng, size = np.random.default_rng(4), 400
    trend = rng.normal(size=size)
    xs = {
        "gappy": np.where(
            trend > 1, np.inf, np.where(rng.random(size) < 0.2, np.nan, trend)
        ),
        "stuck": np.where(rng.random(size) < 0.4, 0.25, trend.round(2)),
        "banded": np.sign(trend).astype(np.int32),
        "flat": np.full(size, 0.1),
        "absent": np.full(size, np.nan),
    }
    noisy = np.where(
        rng.random(size) < 0.1, np.nan, (rng.normal(size=size) - trend).round(1)
    )
    ys = {"steep": np.exp(9 * trend), "noisy": noisy}
    df = spark.createDataFrame(pa.table({"id": np.arange(size), **xs, **ys}))
    valid_rows = pd.DataFrame(xs | ys).replace(np.inf, np.nan).dropna(subset=list(ys))
    rho = valid_rows.corr("spearman").astype(object).where(pd.notna, None)
    expected = [(x, y, valid_rows[x].count(), rho[x][y]) for x in xs for y in ys]
    assert rho["gappy"]["steep"] == pytest.approx(1)
    assert_rows(
        rank_correlations(df, list(xs), list(ys), ["id"], max_broadcast_values),
        expected,
    )


def test_frequent_values_and_nulls_do_not_skew_partitions(spark):
    skewed_expr = "CASE id % 3 WHEN 0 THEN 0.5D WHEN 1 THEN sin(id) END AS x"
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", skewed_expr, "sha2(string(id), 256) AS load"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        ranked_df = replace_by_ranks(df, ["x"], ["id"], max_broadcast_values=100)
        assert len(ranked_df.collect()) == 60_000
    partition_sizes = max(get_shuffle_partition_sizes(ranked_df), key=sum)
    assert max(partition_sizes) < 1.2 * np.mean(partition_sizes)


def test_empty_column_list_returns_no_pairs(spark):
    result_df = rank_correlations(
        create_df(spark, [(1, 2.0)], "id int, y double"), [], ["y"], ["id"]
    )
    assert (result_df.columns, result_df.collect()) == (["x", "y", "n", "rho"], [])
