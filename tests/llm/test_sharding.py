"""Tests for shard balance, colocation of linked documents and contiguous slot numbering."""

import random
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import (
    assert_same_rows,
    create_df,
    get_shuffle_partition_sizes,
    to_pandas,
)
from tonevol.llm import sharding
from tonevol.llm.partitioning import with_row_address

LINKS_SCHEMA = "doc_id bigint, neighbour bigint"


def run_sharding(docs_df, num_shards):
    size_col = sharding.stored_size(F.col("text"))
    sharded_df = sharding.shard_documents(
        docs_df, sharding.link_exact_duplicates(docs_df), num_shards, size_col
    )
    return sharded_df.select(
        "document.doc_id", "document.text", "shard", "slot"
    ).withColumn("bytes", size_col)


@pytest.mark.parametrize(
    ("crowds", "triples", "singles"),
    [([6_000], 1_000, 11_000), ([], 2_000, 0), ([500, 70, 70, 40], 60, 140)],
)
def test_colocates_duplicates_unless_they_exceed_shard_capacity(
    spark, crowds, triples, singles
):
    rng = random.Random(6)
    duplicate_groups = [
        [generate_prose(rng)] * group_size for group_size in crowds + [3] * triples
    ]
    texts = [
        *chain(*duplicate_groups),
        *(generate_prose(rng, rng.randint(1, 15)) for _ in range(singles)),
    ]
    sharded_pdf = to_pandas(
        run_sharding(
            create_documents_df(spark, enumerate(rng.sample(texts, len(texts)))), 8
        )
    )
    shard_sizes = sharded_pdf.groupby("shard").bytes.sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (
        0.98
        < shard_sizes.min() / shard_sizes.mean()
        < shard_sizes.max() / shard_sizes.mean()
        < 1.02
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    by_text = sharded_pdf.groupby("text")
    assert list(by_text.shard.nunique()) == list(
        np.ceil(by_text.bytes.sum() / shard_sizes.mean())
    )


def test_finds_minimum_balanced_cut_on_small_graph(spark, caplog):
    clique_edges = [
        edge for start in (0, 4, 8) for edge in combinations(range(start, start + 4), 2)
    ]
    edges = [*clique_edges, (3, 4), (7, 8), (11, 0)]
    candidates = np.indices([3] * 12, np.int8).reshape(12, -1)
    is_balanced = np.all(
        [abs((candidates == shard).sum(axis=0) - 4) <= 2 for shard in range(3)], axis=0
    )
    min_cut = sum(candidates[src] != candidates[dst] for src, dst in edges)[
        is_balanced
    ].min()

    sizes_df = create_df(
        spark, [(node, 1) for node in range(12)], "doc_id bigint, size bigint"
    )
    with caplog.at_level("INFO", sharding.__name__):
        assignments_df = sharding.assign_balanced_shards(
            sizes_df, create_df(spark, edges, LINKS_SCHEMA), 3, slack=0.5
        )
    shard_by_id = dict(assignments_df.select("doc_id", "shard").collect())
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) == min_cut
    assert f"{min_cut} of {len(edges)} links are cut" in caplog.text


def test_slots_preserve_input_order_regardless_of_file_size(spark, tmp_path):
    for part_number, doc_ids in {
        99_998: range(5),
        99_999: range(5, 300),
        100_000: range(300, 400),
    }.items():
        pq.write_table(
            pa.table({"doc_id": doc_ids}), tmp_path / f"part-{part_number}.parquet"
        )
    docs_df = spark.read.parquet(str(tmp_path)).where("doc_id != 7")
    sharded_df = sharding.shard_documents(
        docs_df, create_df(spark, [], LINKS_SCHEMA), 3, F.lit(1), keep_order=True
    )
    sharded_pdf = to_pandas(
        sharded_df.select("document.*", "shard", "slot")
    ).sort_values("doc_id")
    assert list(sharded_pdf.slot) == list(sharded_pdf.groupby("shard").cumcount())


def test_slot_assignment_splits_shard_across_tasks_for_shuffled_input(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "ROWS_PER_SLICE", 500)
    input_df = with_row_address(
        spark.range(40_000).repartition(1),
        F.col("id").alias("doc_id"),
        F.lit(0).alias("shard"),
    )
    slotted_df = sharding._with_slots(input_df, keep_order=True)
    assert sorted(row.slot for row in slotted_df.collect()) == list(range(40_000))
    partition_sizes = max(get_shuffle_partition_sizes(slotted_df), key=sum)
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_label_propagation_reduces_edge_cut_when_all_nodes_have_edges(spark, caplog):
    rng = random.Random(9)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(1_200)
        for _ in range(3)
    ]
    sizes_df = create_df(
        spark, [(node, 1) for node in range(1_200)], "doc_id bigint, size bigint"
    )
    edges_df = create_df(spark, [*edges, (1, 5_000), (None, 1)], LINKS_SCHEMA)

    def get_cut_and_max_size(iterations):
        assignments_pdf = to_pandas(
            sharding.assign_balanced_shards(
                sizes_df, edges_df, 4, max_iterations=iterations
            )
        )
        shard_by_id = dict(zip(assignments_pdf.doc_id, assignments_pdf.shard))
        return (
            sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges),
            assignments_pdf.shard.value_counts().max(),
        )

    (cut_before, _), (cut_after, max_shard_size) = get_cut_and_max_size(
        0
    ), get_cut_and_max_size(8)
    assert cut_after < 0.4 * cut_before
    assert max_shard_size <= 300 * (1 + sharding.BALANCE_TOLERANCE)
    assert "stopped" not in caplog.text
    assert cut_after < get_cut_and_max_size(1)[0] < cut_before
    assert "stopped after 1 iterations" in caplog.text


def test_edge_case_assignments_are_independent_of_order_and_partitioning(
    spark, tmp_path
):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, None),
        (5, ""),
        (None, "b"),
        (6, "é" * 300_000),
    ]
    forward_df, reversed_df = (
        run_sharding(docs_df, 3)
        for docs_df in (
            create_documents_df(spark, rows),
            create_documents_df(spark, rows[::-1]).coalesce(1),
        )
    )
    assert_same_rows(
        forward_df.fillna(-1).fillna("null"), reversed_df.fillna(-1).fillna("null")
    )
    sharding.write_shards(forward_df, str(tmp_path / "shards"))
    written_pdf = pq.read_table(tmp_path / "shards").to_pandas()
    assert sorted(written_pdf.bytes) == [1, 1, 1, 2, 2, 2, 2, 600_001]
    assert all(
        list(slots) == list(range(len(slots)))
        for _, slots in written_pdf.groupby("shard", observed=True).slot
    )


def test_shards_stay_balanced_with_mostly_null_or_duplicate_ids(spark):
    rng = random.Random(7)
    rows = [(0, generate_prose(rng))] * 400 + [
        (n if n % 2 else None, generate_prose(rng)) for n in range(800)
    ]
    forward_pdf, reversed_pdf = (
        to_pandas(run_sharding(create_documents_df(spark, input_rows), 8))
        for input_rows in (rows, rows[::-1])
    )
    shard_sizes = forward_pdf.groupby("shard").bytes.sum()
    assert sorted(forward_pdf.text) == sorted(text for _, text in rows)
    assert shard_sizes.max() < 1.03 * forward_pdf.bytes.sum() / 8
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in forward_pdf.groupby("shard").slot
    )
    assert list(forward_pdf.sort_values(["shard", "slot"]).text) == list(
        reversed_pdf.sort_values(["shard", "slot"]).text
    )
