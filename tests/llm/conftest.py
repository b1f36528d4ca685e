"""Fixtures for the corpus data directories."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    TABLES,
    generate_low_quality_text,
    generate_prose,
    write_input_table,
)


def _write_embeddings(corpus_dir, vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, corpus_dir / "embeddings.parquet")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a synthetic corpus: docs 0-119 are clean, 120-159 low quality, 160-169 duplicates, 170-172 leaks."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(11)
    items = [generate_prose(rng, 3) for _ in range(3)]
    texts = [generate_prose(rng, rng.randint(3, 30)) for _ in range(119)] + [
        generate_prose(rng, 3_000)
    ]
    texts += [generate_low_quality_text(rng) for _ in range(40)]
    texts += [texts[0]] * 8 + [texts[1].replace(" ", "\t", 3), texts[119] + " Ba."]
    texts += [f"{generate_prose(rng)} {item} {generate_prose(rng)}" for item in items]
    texts += [None, "", " \n\x0b", "one"]
    sources = ("web", "web", "books", "Äther", None)
    write_input_table(
        corpus_dir,
        "documents",
        [(n, text, None, sources[n % 5]) for n, text in enumerate(texts)],
    )
    write_input_table(
        corpus_dir,
        "benchmark",
        [*enumerate(items), (0, items[0]), (7, None), (None, "")],
    )
    write_input_table(
        corpus_dir,
        "labels",
        [(n, int(n < 120), 0) for n in range(160)] + [(173, None, None), (999, 1, 1)],
    )

    urls = (
        None,
        "",
        "example.org/es/",
        "HTTP://A.Example.ORG/es/x?q#f",
        "x://com/de/",
        "ftp://org",
        "a://É.org/\n",
    )
    bodies = (
        None,
        "",
        "é" * 50,
        "é" * 49 + "e",
        texts[119],
        "\r\n\r\nWARC/1.1\r\n" * 9,
    )
    write_input_table(
        corpus_dir, "pages", [(n, urls[n % 7], bodies[n % 6]) for n in range(42)]
    )
    _write_embeddings(
        corpus_dir, [[1, 0], [1, 0.1], None, [], [0, 0], [None, 1], [0, 1]]
    )
    return corpus_dir


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("no-corpus")
    for table in TABLES:
        write_input_table(corpus_dir, table, [])
    _write_embeddings(corpus_dir, [])
    return corpus_dir
