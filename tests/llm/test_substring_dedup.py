"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, generate_words
from tests.support import settings
from tonevol.llm import substring_dedup
from tonevol.llm.substring_dedup import deduplicate_substrings


def brute_force_substring_dedup(rows, width):
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            if first_seen.setdefault(
                tuple(words[start : start + width]), (doc_id, start)
            ) < (doc_id, start):
                removed_positions.update(range(start, start + width))
        kept_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text.decode()))
    return results


def generate_overlapping_texts(rng):
    """Generate (doc_id, text) rows from random words, a shared passage, repeated phrases and slices of earlier texts."""
    shared_passage = generate_words(rng, 26)
    texts = [generate_words(rng, 150)]
    for _ in range(150):
        text = []
        for _ in range(rng.randint(1, 5)):
            start = rng.randint(0, 60)
            excerpt = rng.choice(texts)[
                start : start + rng.choice((10, 19, 20, 21, 45, 90))
            ]
            repeated_phrase = generate_words(rng, rng.randint(1, 3)) * rng.randint(
                5, 25
            )
            text += rng.choice(
                (
                    excerpt,
                    excerpt,
                    shared_passage,
                    repeated_phrase,
                    generate_words(rng, 15),
                    rng.choices("ab", k=40),
                )
            )
        texts.append(text)
    joined_texts = [
        "".join(word + rng.choice(" \t\n\x0b\x0c\r") for word in text)
        for text in texts + texts[:20]
    ]
    return list(zip(rng.sample(range(-50, 500), len(joined_texts)), joined_texts))


@pytest.mark.parametrize(
    ("width", "batch_rows"), [(20, 10_000), (20, 3), (7, 20), (1, 20)]
)
def test_substring_dedup_matches_brute_force(spark, width, batch_rows):
    rows = generate_overlapping_texts(random.Random(width + batch_rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        result = (
            deduplicate_substrings(
                create_documents_df(spark, rows), width, shard_bytes=3_000
            )
            .drop("removed")
            .collect()
        )
    assert sorted(result) == brute_force_substring_dedup(rows, width)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    passage = " ".join(generate_words(rng, 30))
    long_text = " ".join(generate_words(rng, 100_000))
    rows = [
        (1, passage),
        (1, passage),
        (2, f"{long_text} {passage} end"),
        (3, passage.upper()),
        (4, None),
        (5, " "),
    ]
    rows += [
        (6, f"x {passage}"),
        (6, f"x {passage}"),
        (7, passage.replace(" ", "\N{NO-BREAK SPACE}")),
    ]
    null_id_row, *rows_with_ids = (
        deduplicate_substrings(create_documents_df(spark, [*rows, (None, passage)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (*row[:3], row.kept_text) for row in rows_with_ids
    ] == brute_force_substring_dedup(rows, 20)
    assert rows_with_ids[2].removed == [(100_000, 100_030)]
    assert null_id_row.kept_text == passage


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    class CollidingHasher(substring_dedup.WindowHasher):
        def _hashes(self, words):
            return np.zeros((3, len(words) - self.width + 1), np.int64)

    monkeypatch.setattr(substring_dedup, "WindowHasher", CollidingHasher)
    rng = random.Random(3)
    rows = [(n, " ".join(generate_words(rng, 40))) for n in range(10)]
    assert {
        row.n_removed
        for row in deduplicate_substrings(create_documents_df(spark, rows)).collect()
    } == {0}
