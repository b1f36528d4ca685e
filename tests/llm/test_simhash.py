"""Tests for SimHash fingerprints and the pigeonhole Hamming search against brute-force references."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    generate_words,
)
from tests.support import create_df, settings, get_shuffle_partition_sizes
from tonevol.llm import hamming, simhash


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a\x0bB", "É é\N{NO-BREAK SPACE}x y z", "a b c " * 40_000],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == to_signed_int64(
        reference_simhash(text)
    )


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(1).random((3, 4, 50))
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )


def test_correlated_bits_are_grouped_and_skipped_in_search():
    bits = np.random.default_rng(2).integers(2, size=(5_000, 64))
    bits[:, 0:63:3] = bits[:, [0]]
    parts = hamming.group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(parts[0]) == list(range(0, 63, 3))
    assert sorted(sum(parts, [])) == list(range(64))
    fingerprints = bits @ (1 << np.arange(64))
    model = hamming.CostModel(parts, len(bits), 2)
    model.learn(model.histograms(pa.record_batch({"fingerprint": fingerprints})))
    assert (hamming.allocate_thresholds(model.costs(fingerprints))[0] == -1).all()


def test_part_count_decreases_with_corpus_size():
    assert [
        hamming.choose_part_count(num_rows, 2) for num_rows in (10**6, 10**10, 10**13)
    ] == [3, 2, 1]


@pytest.mark.parametrize(
    ("distance", "parts", "max_bucket_rows"),
    [(2, None, 5_000), (2, 3, 20), (3, 2, 20), (1, 1, 0)],
)
def test_hamming_pairs_match_brute_force(spark, distance, parts, max_bucket_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    fingerprints = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres * 8 + [0] * 500
    )
    nodes = list(enumerate(set(fingerprints)))
    expected = {
        (b, a)
        for (a, hash_a), (b, hash_b) in combinations(nodes, 2)
        if (hash_a ^ hash_b).bit_count() <= distance
    }
    nodes_df = create_df(
        spark,
        [(n, to_signed_int64(value)) for n, value in nodes],
        "node bigint, fingerprint bigint",
    )
    assert (
        set(
            hamming.find_hamming_pairs(
                nodes_df, distance, parts, max_bucket_rows
            ).collect()
        )
        == expected
    )


def test_near_duplicate_groups_are_transitive(spark):
    rng, texts = random.Random(3), [None, "", " "]
    for _ in range(12):
        words = generate_words(rng, 400)
        for _ in range(8):
            words[rng.randrange(400)] = "edited"
            texts += [" ".join(words)] * rng.choice((1, 1, 30))
    rng.shuffle(texts)
    fingerprint_by_text = {text: reference_simhash(text) for text in set(texts)}
    fingerprints = [fingerprint_by_text[text] for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = find_connected_components(range(len(texts)), edges)
    assert len(set(roots.values())) < len(set(fingerprints))
    groups_df = simhash.find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts))
    )
    assert sorted(groups_df.collect()) == [
        (n, to_signed_int64(fingerprints[n]), root) for n, root in roots.items()
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, "a b"),
            (2, "a b"),
            (3, "A  B"),
            (5, None),
            (4, ""),
            (None, "c"),
            (6, "d"),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in deduped_df.orderBy("doc_id").collect()] == [
        (None, "c"),
        (2, "a b"),
        (4, ""),
        (6, "d"),
    ]


def test_deduplicates_null_and_duplicate_ids_by_content_without_shuffling_text(spark):
    rng = random.Random(4)
    unique_rows = [
        (doc_id, " ".join(generate_words(rng, 40))) for doc_id in [1, 2, *[None] * 300]
    ]
    duplicate_rows = [(2, unique_rows[0][1]), (None, unique_rows[0][1])]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = simhash.drop_near_duplicates(
            create_df(spark, unique_rows + duplicate_rows, "doc_id bigint, text string")
        )
        assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
            unique_rows, key=str
        )
    assert (
        sum(map(sum, get_shuffle_partition_sizes(deduped_df)))
        < sum(len(text) for _, text in unique_rows) / 20
    )
