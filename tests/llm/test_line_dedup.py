"""Test perfect hashing, and check line deduplication against a dictionary-based reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, get_physical_plan, generate_prose
from tonevol.llm import line_dedup
from tonevol.llm.line_dedup import (
    MAX_BROADCAST_BYTES,
    build_line_index,
    remove_common_lines,
)
from tonevol.llm.perfect_hash import PerfectHash

PARAMETRIZE_BROADCAST_LIMIT = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["in place", "at shards"]
)


def reference_line_dedup(rows, min_documents=5):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_key[key].append(doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, key in enumerate(map(normalize_line, lines))
            if len(key) >= 40
            and len(doc_ids_by_key[key]) >= min_documents
            and doc_id != max(set(doc_ids_by_key[key]) - {None}, default=None)
        ]
        retained_lines = [
            lines[i] for i in sorted(set(range(len(lines))) - set(dropped_indices))
        ]
        results.append((doc_id, len(lines), dropped_indices, "\n".join(retained_lines)))
    return sorted(results, key=repr)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_indices(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 0], keys[count // 2 :, 1] = 7, -1
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert list(PerfectHash.build(keys[::-1]).numbers(keys)) == list(
        perfect_hash.numbers(keys)
    )
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1, 2], [1, 2]]))


@PARAMETRIZE_BROADCAST_LIMIT
def test_line_normalization_threshold_and_retention_edge_cases(spark, limit):
    notice = "All Rights Reserved By The Made-Up Authors."
    rare = "This line is in four documents, and twice in one."
    lines = [notice, "é" * 40, "é" * 39, "\N{ROCKET}" * 39, f"{' ' * 200}short"]
    rows = [(n, "\n".join(lines)) for n in range(1, 4)] + [
        (4, f" \t{notice.upper()}\x0b\r\n{'É' * 40}\n{'é' * 40}\n{rare}\n{notice}\n"),
        (5, "\n".join([*lines[1:], rare, rare])),
        (6, f"\N{NO-BREAK SPACE}{notice}\n{rare}"),
        (7, notice),
        (9, f"{notice}\n{rare}\n{notice}"),
        (9, notice),
        (None, "\n".join(lines)),
        *[(None, "x" * 40)] * 5,
        (10, None),
        (11, ""),
        (12, "\n\n"),
    ]
    docs = create_documents_df(spark, rows)
    result = collect_sorted_rows(
        remove_common_lines(docs, build_line_index(docs), max_broadcast_bytes=limit)
    )
    assert result == reference_line_dedup(rows)
    assert (4, 6, [0, 2, 4], f"{'É' * 40}\n{rare}\n") in result
    assert (7, 1, [0], "") in result
    assert (10, 1, [], "") in result


@PARAMETRIZE_BROADCAST_LIMIT
def test_sharded_index_is_reusable_across_thresholds(spark, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 500)
    rng = random.Random(4)
    common_line, *pool = (generate_prose(rng, 1) for _ in range(900))
    rows = [
        (n, "\n".join([common_line, *rng.choices(pool, k=8), generate_prose(rng, 2)]))
        for n in range(400)
    ]
    rows.append((-1, "\n".join(rng.choices(pool, k=30_000))))
    docs = create_documents_df(spark, rows)
    index = build_line_index(docs, keys_per_shard=40)
    assert index.shards.count() == index.shard_count > 15
    assert index.size_in_bytes() < 20 * len(pool)
    for threshold in (2, 5, 300):
        assert collect_sorted_rows(
            remove_common_lines(docs, index, threshold, limit)
        ) == reference_line_dedup(rows, threshold)


@PARAMETRIZE_BROADCAST_LIMIT
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a" * 50)]])
def test_corpus_without_duplicate_lines_is_unchanged(spark, limit, rows):
    docs = create_documents_df(spark, rows)
    result = remove_common_lines(
        docs, build_line_index(docs), max_broadcast_bytes=limit
    )
    assert collect_sorted_rows(result) == reference_line_dedup(rows)


def test_small_index_lookup_avoids_shuffle_and_join(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = get_physical_plan(remove_common_lines(docs, build_line_index(docs)))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "Join" not in plan
