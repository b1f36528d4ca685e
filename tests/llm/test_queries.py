"""End-to-end tests for the corpus jobs, covering reference SQL parity, edge cases and empty input."""

import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, to_pandas
from tonevol.llm import definitions, queries

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
# Maps each job to its input table and the expected prefix of its output schema.
JOBS = {
    queries.embedding_near_dedup: (
        "embeddings",
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    ),
    queries.curriculum_mix: (
        "documents",
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    ),
    queries.benchmark_decontamination: (
        "documents",
        "doc_id bigint, contaminated boolean",
    ),
    queries.substring_dedup: (
        "documents",
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    ),
    queries.url_filter: (
        "pages",
        "page_id bigint, host string, path string, rule string, verdict string",
    ),
    queries.balanced_sharding: (
        "documents",
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    ),
    queries.quality_classifier: ("documents", SCORES_SCHEMA),
    queries.simhash_near_dedup: (
        "documents",
        "doc_id bigint, fingerprint string, component_id bigint",
    ),
    queries.warc_round_trip: (
        "pages",
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    ),
    queries.toxicity_grammar: ("documents", SCORES_SCHEMA),
    queries.line_dedup: (
        "documents",
        "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    ),
    queries.fill_in_middle_round_trip: (
        "documents",
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string",
    ),
}
REFERENCE_SQL = {
    queries.substring_dedup: definitions.SUBSTRING_DEDUP,
    queries.url_filter: definitions.URL_FILTER,
    queries.warc_round_trip: definitions.WARC_ROUND_TRIP,
    queries.line_dedup: definitions.LINE_DEDUP,
    queries.fill_in_middle_round_trip: definitions.FILL_IN_MIDDLE_ROUND_TRIP,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, odd_corpus, job):
    for input_dir in (data_dir, odd_corpus):
        assert_same_rows(
            job(spark, input_dir), run_reference_sql(REFERENCE_SQL[job], input_dir)
        )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row(spark, odd_corpus, job):
    table_name, schema_prefix = JOBS[job]
    result_df = job(spark, odd_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    input_ids = pq.read_table(odd_corpus / f"{table_name}.parquet")[0].to_pylist()
    assert sorted(row[0] for row in result_df.collect()) == input_ids


@pytest.mark.parametrize("job", [*JOBS, queries.embedding_whitening])
def test_empty_input_produces_empty_output(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_mix_word_budget_matches_corpus_size(spark, data_dir):
    mix_pdf = to_pandas(queries.curriculum_mix(spark, data_dir))
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert list(source_stats.target[:6] / source_stats.target.iloc[0]) == pytest.approx(
        [1, 2, 3, 1, 2, 3]
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    docs_pdf = pq.read_table(f"{data_dir}/documents.parquet").to_pandas()
    sharded_pdf = to_pandas(queries.balanced_sharding(spark, data_dir)).merge(docs_pdf)
    assert list(zip(sharded_pdf["size"], sharded_pdf.text_crc32)) == [
        (len(t) + 1, zlib.crc32(t)) for t in map(str.encode, sharded_pdf.text)
    ]
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 8
    assert shard_sizes.max() < 1.02 * shard_sizes.min()
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
