"""Test corpus helpers and naive reference implementations. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_metadata _salt _slice address analysis before block component_id copy count cuts digest document draw "
    "dropped example file fingerprint form holder host key label lines node output path payload position "
    "rank record_id row rule score shard size slot start target text_hash vector verdict whitened"
).split()

_SYLLABLES = "ba de fi go hu ka lé mo nü po ra si tu vo wa zö".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words from a synthetic vocabulary of a few thousand."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int = 8) -> str:
    """Generate sentences of synthetic words."""
    return " ".join(
        " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate all-caps text, navigation boilerplate or repeated words."""
    words = generate_words(rng, rng.randint(30, 120))
    return rng.choice(
        ("!! ".join(words).upper(), " | ".join(words), " ".join(sorted(words[:5] * 15)))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with conflicting columns added."""
    return add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def write_input_table(corpus_dir: Path, table: str, rows: Iterable) -> None:
    """Write one input table as Parquet."""
    pq.write_table(
        create_arrow_table(rows, TABLES[table]), corpus_dir / f"{table}.parquet"
    )


def run_reference_sql(sql: str, corpus_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the documents and pages tables in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
