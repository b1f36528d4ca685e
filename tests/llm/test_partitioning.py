"""Tests for the partitioning utilities that handle data skew."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpus import find_connected_components
from tests.support import assert_same_rows, collect_column, create_df, settings
from tonevol.llm import partitioning
from tonevol.llm.components import with_component
from tonevol.llm.partitioning import (
    Workspace,
    with_global_rank,
    running_sum,
    salted_join,
    bloom_anti_join,
)
from tonevol.sources.storage import Location


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS fact")
    assert_same_rows(
        salted_join(skewed, lookup_df, "key", "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(6_000).selectExpr("id AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined = salted_join(skewed, lookup_df, "key", "id", "left")
        partition_sizes = collect_column(
            joined.groupBy(F.spark_partition_id()).count(), "count", "count"
        )
    assert partition_sizes[-1] < 2_000


@pytest.mark.parametrize("blocks", [partitioning.FILTER_BLOCKS, 100, 1])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, skewed, monkeypatch, blocks
):
    monkeypatch.setattr(partitioning, "FILTER_BLOCKS", blocks)
    keys = skewed.filter("id % 4 = 0").select("key")
    assert sorted(row.id for row in bloom_anti_join(skewed, keys, "key").collect()) == [
        n for n in range(6_000) if n % 3 == 2 or n % 3 == 1 and n % 4
    ]


def test_running_sum_accumulates_across_slices(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "id % 7 AS weight"
    )
    lookup_df = create_df(
        spark, [(None, "none"), (1, "one")], "kind bigint, name string"
    )
    result = running_sum(
        df,
        F.col("weight"),
        by=["kind"],
        slices=[F.expr("id div 40")],
        order=[F.col("id")],
        facts=lookup_df,
    )
    exclusive_sum = F.sum("weight").over(
        Window.partitionBy("kind").orderBy("id")
    ) - F.col("weight")
    name = F.when(F.isnull("kind"), "none").when(F.col("kind") == 1, "one")
    assert_same_rows(result, df.withColumns({"before": exclusive_sum, "name": name}))


def test_global_rank_is_contiguous_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert collect_column(
            with_global_rank(spark.range(900), [F.desc("id")]), "rank", "id"
        ) == list(range(899, -1, -1))


def test_workspace_deletes_only_its_own_intermediate_tables(spark):
    workspace = Workspace()
    external_df = Workspace().saved(spark.range(3))
    intermediate_df = workspace.saved(external_df)
    file, *_ = intermediate_df.inputFiles()
    assert (
        workspace.concluded(intermediate_df.union(external_df)).count()
        == 2 * external_df.count()
        == 6
    )
    assert not Location(spark, file).exists()


def test_connected_components_handle_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(100, 400)],
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    nodes = [*chain, *range(100, 400), 500, 501, 600, 999]
    result = with_component(
        create_df(spark, zip(nodes), "node bigint"),
        create_df(spark, [*edges, (None, 600)], "node bigint, other bigint"),
    )
    assert dict(result.collect()) == find_connected_components(nodes, edges)
