"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import add_conflicting_columns
from tests.support import to_pandas
from tonevol.llm import curriculum
from tonevol.llm.partitioning import saved
from tonevol.llm.queries import SOURCE_WEIGHTS, read_table

CLEAN, JUNK, COPIES, LEAKS = (
    set(range(*span)) for span in ((120,), (120, 160), (160, 170), (170, 173))
)


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.main([str(odd_corpus), str(output_dir)])
    assert len(pq.read_table(output_dir / "shards")) == len(
        pq.read_table(output_dir / "sharding.parquet")
    )
    return [
        pq.read_table(output_dir / f"{name}.parquet").to_pandas()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_filter_stage_drops_only_its_target_documents(outputs):
    quality_ids, deduped_ids, decontaminated_ids = (
        set(pdf.doc_id) & (CLEAN | JUNK | COPIES | LEAKS) for pdf in outputs[:3]
    )
    assert (quality_ids, deduped_ids, decontaminated_ids) == (
        CLEAN | COPIES | LEAKS,
        CLEAN | LEAKS,
        CLEAN,
    )
    assert all(
        list(pdf) == ["doc_id", "text", "lang", "source"] for pdf in outputs[:-1]
    )


def assert_in_training_order(sharded_pdf, mixed_pdf):
    assert sorted(sharded_pdf.doc_id) == sorted(mixed_pdf.doc_id)
    for _, shard in sharded_pdf.sort_values("slot").groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert list(shard.doc_id) == list(
            mixed_pdf.doc_id[mixed_pdf.doc_id.isin(shard.doc_id)]
        )


def test_shards_preserve_training_order(outputs):
    *_, decontaminated_pdf, mixed_pdf, sharded_pdf = outputs
    assert set(mixed_pdf.doc_id) <= set(decontaminated_pdf.doc_id)
    assert 1 < mixed_pdf.doc_id.value_counts().max() <= 3
    assert_in_training_order(sharded_pdf, mixed_pdf)


def test_stages_chain_without_intermediate_writes(spark, odd_corpus, outputs):
    docs_df = read_table(spark, odd_corpus, "documents").repartition(3)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, odd_corpus)
    assert_in_training_order(to_pandas(docs_df), outputs[-2])


@pytest.fixture(scope="module")
def odd_docs(spark, odd_corpus):
    """Return the corpus with every ninth document duplicated, plus null-ID copies of document 5 and a null text."""
    docs_df = read_table(spark, odd_corpus, "documents")
    null_id_df = docs_df.where("doc_id IN (5, 173)").withColumn("doc_id", F.lit(None))
    return saved(
        add_conflicting_columns(
            docs_df.union(docs_df.where("doc_id % 9 = 0")).union(null_id_df)
        )
    )


def get_row_counts(df):
    return Counter(df.drop("shard", "slot").collect())


def exclude_doc_ids(row_counts, doc_ids):
    return Counter(
        {row: count for row, count in row_counts.items() if row.doc_id not in doc_ids}
    )


def test_quality_filter_drops_only_low_quality_rows_on_edge_cases(
    spark, odd_corpus, odd_docs
):
    input_counts = get_row_counts(odd_docs)
    output_counts = get_row_counts(
        corpus_pipeline.keep_good_quality(spark, odd_docs, odd_corpus)
    )
    nontrivial_counts = Counter(
        {row: count for row, count in input_counts.items() if len(row.text or "") > 3}
    )
    assert output_counts & nontrivial_counts == exclude_doc_ids(nontrivial_counts, JUNK)
    assert all(input_counts[row] == count for row, count in output_counts.items())
    assert len({row in output_counts for row in input_counts if not row.text}) == 1


def test_near_dedup_keeps_one_row_per_group_on_edge_cases(spark, odd_corpus, odd_docs):
    output_counts = get_row_counts(
        corpus_pipeline.drop_near_duplicates(spark, odd_docs, odd_corpus)
    )
    assert output_counts == Counter(
        set(exclude_doc_ids(get_row_counts(odd_docs), {*COPIES, 174, 175, None}))
    )


def test_decontamination_drops_only_contaminated_rows_on_edge_cases(
    spark, odd_corpus, odd_docs
):
    output_counts = get_row_counts(
        corpus_pipeline.drop_benchmark_leaks(spark, odd_docs, odd_corpus)
    )
    assert output_counts == exclude_doc_ids(get_row_counts(odd_docs), LEAKS)


def test_mix_matches_full_document_plan_on_edge_cases(spark, odd_corpus, odd_docs):
    schedule = curriculum.build_sharpening_schedule(odd_docs, SOURCE_WEIGHTS)
    plan = curriculum.plan_mix(odd_docs, schedule, curriculum.word_count(F.col("text")))
    expected = curriculum.training_order(plan).select("document.*").collect()
    assert (
        corpus_pipeline.mix_sources(spark, odd_docs, odd_corpus).collect() == expected
    )
    assert Counter(expected) != get_row_counts(odd_docs)


def test_sharding_assigns_unique_slots_on_edge_cases(spark, odd_corpus, odd_docs):
    sharded_df = saved(corpus_pipeline.assign_shards(spark, odd_docs, odd_corpus))
    assert get_row_counts(sharded_df) == get_row_counts(odd_docs)
    assignments_pdf = to_pandas(sharded_df.select("shard", "slot")).sort_values("slot")
    assert list(assignments_pdf.slot) == list(
        assignments_pdf.groupby("shard").cumcount()
    )


def test_sharding_colocates_similar_documents_left_after_near_dedup(spark, odd_corpus):
    # Generate pairs of synthetic 100-word texts that differ only in the last three words.
    word_expr = "concat('w', id div 2, '-', n, if(n > 97, string(id % 2), ''))"
    text_expr = (
        f"array_join(transform(sequence(1, 100), n -> {word_expr}), ' ') AS text"
    )
    docs_df = spark.range(600).selectExpr("id AS doc_id", text_expr)
    deduped_df = saved(corpus_pipeline.drop_near_duplicates(spark, docs_df, odd_corpus))
    sharded_pdf = to_pandas(
        corpus_pipeline.assign_shards(spark, deduped_df, odd_corpus)
    )
    pairs_pdf = (
        sharded_pdf.groupby(sharded_pdf.doc_id // 2)
        .shard.agg(["size", "nunique"])
        .query("size == 2")
    )
    assert len(pairs_pdf) > 200
    assert (pairs_pdf["nunique"] == 1).mean() > 0.8
    shard_sizes = sharded_pdf.text.str.len().groupby(sharded_pdf.shard).sum()
    assert list(shard_sizes) == pytest.approx([shard_sizes.mean()] * 8, rel=0.05)


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
