"""Tests for source mixing targets, epochs and training positions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, collect_column, create_df, to_pandas
from tonevol.llm.curriculum import (
    plan_mix,
    build_sharpening_schedule,
    training_order,
    word_count,
)

SCHEDULE_SCHEMA = (
    "source string, start double, end double, start_weight double, end_weight double"
)


def create_document_sizes_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, source string, length bigint")
    )


def summarize_plan(plan):
    return plan.select(
        "document.doc_id",
        "source",
        "size",
        "target",
        F.size("positions").alias("copies"),
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a\N{NO-BREAK SPACE}b\x1fc d", "x " * 200_000]
    counts_df = create_df(spark, enumerate(texts), "n int, text string").withColumn(
        "size", word_count(F.col("text"))
    )
    assert collect_column(counts_df, "size", "n") == [0, 0, 0, 2, 200_000]


def test_capped_source_shortfall_is_redistributed_by_weight(spark):
    # The sources sort by code point as Z, a, b, é and null, so their weights are 1, 2, 3, 1 and 2.
    counts = {"Z": 600, "a": 10, "b": 120, "é": 170, None: 100}
    rows = [
        (source, size)
        for source, count in counts.items()
        for size in (3, 17) * (count // 2)
    ]
    docs = create_document_sizes_df(
        spark, [(n, *row) for n, row in enumerate([*rows, ("a", None), ("a", 0)])]
    )
    plan = summarize_plan(
        plan_mix(docs, build_sharpening_schedule(docs, (1, 2, 3)), F.col("length"))
    )
    # a, b and null are capped at three epochs; Z and é split the rest of the 10,000-word budget.
    targets = {"Z": 1550, "a": 300, "b": 3600, "é": 1550, "": 3000}
    for source, group in to_pandas(plan).fillna({"source": ""}).groupby("source"):
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert abs((group["size"] * group.copies).sum() - targets[source]) <= 17 / 2
        assert np.ptp(group.copies[group["size"] > 0]) <= 1
        assert group.copies.max() <= 3
        assert not group.copies[group["size"] == 0].any()


def reference_water_filling(sizes, weights):
    capped = set()
    while True:
        uncapped = sizes.keys() - capped
        rate = (sum(sizes.values()) - sum(3 * sizes[name] for name in capped)) / sum(
            map(weights.get, uncapped)
        )
        if not (
            over_cap := {
                name for name in uncapped if rate * weights[name] > 3 * sizes[name]
            }
        ):
            return {
                name: 3 * sizes[name] if name in capped else rate * weights[name]
                for name in sizes
            }
        capped |= over_cap


def test_plan_matches_reference_water_filling_with_per_source_queues(spark):
    rng = random.Random(8)
    weights = {"a": (1, 1), "b": (4, 0), "c": (0, 6), "d": (3, 1), None: (1, 2)}
    rows = [
        (n, rng.choices(list(weights), [60, 2, 9, 15, 14])[0], rng.randint(0, 40))
        for n in range(500)
    ]
    docs = create_document_sizes_df(spark, rows)
    schedule = create_df(
        spark,
        [(name, 0, 1, *endpoints) for name, endpoints in weights.items()],
        SCHEDULE_SCHEMA,
    )
    sort_keys = dict(
        docs.select("doc_id", F.xxhash64(F.lit(1), "doc_id", "length")).collect()
    )
    sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in weights
    }
    targets = reference_water_filling(
        sizes, {name: sum(endpoints) for name, endpoints in weights.items()}
    )
    time = np.linspace(0, 1, 100_001)
    expected = {doc_id: [] for doc_id in sort_keys}
    for name, (w_start, w_end) in weights.items():
        demand = (
            targets[name]
            * (2 * w_start * time + (w_end - w_start) * time**2)
            / (w_start + w_end)
        )
        queue = sorted(
            (sort_keys[n], n, size)
            for n, source, size in rows
            if source == name and size
        )
        cumulative_size = 0
        for _, doc_id, size in queue * 3:
            if cumulative_size + size / 2 < targets[name]:
                expected[doc_id].append(
                    np.interp(cumulative_size + size / 2, demand, time)
                )
            cumulative_size += size
    plan = plan_mix(docs, schedule, F.col("length"), seed=1).collect()
    assert len(plan) == len(rows)
    for row in plan:
        assert row.target == pytest.approx(targets[row.source])
        assert row.positions == pytest.approx(expected[row.document.doc_id], abs=1e-6)


def test_source_mix_follows_schedule_throughout_training(spark):
    docs = create_document_sizes_df(
        spark,
        [
            (n, ("fading", "rising", "late", "unscheduled")[n % 4], 10)
            for n in range(4_000)
        ],
    )
    phases = [
        ("fading", 0, 1, 2, 0),
        ("rising", 0, 0.5, 0, 1),
        ("rising", 0.5, 1, 1, 2),
        ("late", 0.75, 1, 8, 8),
    ]
    schedule = create_df(
        spark,
        [*phases, phases[0], ("late", 0.1, 0.1, 5, 5), ("late", 0, 0.5, None, 1)],
        SCHEDULE_SCHEMA,
    )
    order = to_pandas(
        training_order(plan_mix(docs, schedule, F.col("length"))).select(
            "*", "document.source"
        )
    )
    assert order.position.is_monotonic_increasing
    for time in (0.1, 0.3, 0.5, 0.75, 0.9, 1):
        source_counts = order.source[order.position <= time].value_counts()
        demand = {
            "fading": 2 * time - time**2,
            "rising": time**2,
            "late": 8 * max(time - 0.75, 0),
        }
        assert [source_counts.get(name, 0) for name in demand] == pytest.approx(
            [1_000 * d for d in demand.values()], abs=1
        )
    assert "unscheduled" not in set(order.source)
    assert order.epoch[order.source == "late"].tolist() == [0] * 1_000 + [1] * 1_000


def test_plan_is_independent_of_partitioning_with_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice((n, n, 1, None)), rng.choice("aab"), rng.randint(1, 5))
        for n in range(300)
    ]
    schedule = create_df(spark, [("a", 0, 1, 1, 1), ("b", 0, 1, 3, 1)], SCHEDULE_SCHEMA)
    plan, repartitioned_plan = (
        summarize_plan(plan_mix(docs, schedule, F.col("length")))
        for docs in (
            create_document_sizes_df(spark, rows),
            create_document_sizes_df(spark, rows[::-1]).repartition(5),
        )
    )
    assert plan.count() == len(rows)
    assert_same_rows(plan.fillna(-1), repartitioned_plan.fillna(-1))
