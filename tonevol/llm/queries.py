"""Jobs that run the corpus operators on a directory of tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm import (
    curriculum,
    decontamination,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
    whitening,
)
from tonevol.llm.additive_model import AdditiveModel
from tonevol.llm.batches import encode_utf8, vector_digest
from tonevol.llm.embedding_dedup import near_duplicate_vectors
from tonevol.llm.fill_in_middle import fill_in_middle, restore_text
from tonevol.llm.line_dedup import build_line_index, remove_common_lines
from tonevol.llm.partitioning import saved
from tonevol.llm.substring_dedup import deduplicate_substrings
from tonevol.llm.training import DECISION_THRESHOLD, in_fold, sample_training_data
from tonevol.llm.url_filter import ALLOW, BLOCK, judge_urls
from tonevol.operators.frames import evaluate_once
from tonevol.runtime import scratch_folder
from tonevol.sources.catalog import Catalog

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8
# (held-out fold, number of folds) for each classifier.
QUALITY_HOLDOUT, TOXICITY_HOLDOUT = (1, 3), (0, 5)
# Scale (steps per unit) and zero point used to quantize embeddings to an integer grid before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using the schema stored in its files."""
    return Catalog(spark, data_dir).read_as_stored(name)


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the documents in ``data_dir``, excluding the held-out fold."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample = sample_training_data(
        documents, labels.filter(~in_fold(*QUALITY_HOLDOUT)), "quality"
    )
    return quality.fit_quality_model(sample)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the documents in ``data_dir``, excluding the held-out fold."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample = sample_training_data(
        documents, labels.filter(~in_fold(*TOXICITY_HOLDOUT)), "toxic"
    )
    return toxicity.fit_toxicity_model(sample)


def _prediction_columns(is_held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        is_held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's representative."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position range in the mix, ordered by first position."""
    documents = read_table(spark, data_dir, "documents")
    sizes = saved(
        documents.select(
            "doc_id", "source", curriculum.word_count(F.col("text")).alias("size")
        )
    )
    plan = curriculum.plan_mix(
        sizes,
        curriculum.build_sharpening_schedule(sizes, SOURCE_WEIGHTS),
        F.col("size"),
    )
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best-matching item."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(documents, leaks)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return each document's word counts and a digest of the remaining text."""
    deduplicated = deduplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter verdict and matching rule for each page's URL."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, colocating exact duplicates and balancing shards by bytes."""
    documents = read_table(spark, data_dir, "documents")
    size = sharding.stored_size(F.col("text"))
    checksum = F.crc32(encode_utf8(F.col("text")))
    doc_metadata = saved(
        documents.select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    )
    links = sharding.link_exact_duplicates(documents)
    return sharding.shard_documents(doc_metadata, links, SHARDS, F.col("size")).select(
        "document.*",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    score = quality.quality_score(train_quality_model(spark, data_dir), F.col("text"))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", score.alias("score")
    )
    return scored.select(*_prediction_columns(in_fold(*QUALITY_HOLDOUT)))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and list the records.

    Archives are written to ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
    """
    archive_dir = output_dir or scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.build_record_index(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of matched clauses."""
    model = train_toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model)
    return scored.select(
        *_prediction_columns(in_fold(*TOXICITY_HOLDOUT)),
        F.size("clauses").alias("n_clauses"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines common across the corpus and return per-document line counts and remaining-text digests."""
    documents = read_table(spark, data_dir, "documents")
    return remove_common_lines(documents, build_line_index(documents)).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _floor_to_grid(value: Column) -> Column:
    """Round a value down to the grid. Return null if it is non-finite or too large to quantize exactly."""
    scaled = value.cast("double") * GRID_STEPS
    return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled) + GRID_ORIGIN)


def _scaled_squared_deviation(
    vector: Column, model: whitening.WhiteningModel
) -> Column:
    """Return a quantized vector's exact squared distance from the mean times n^2, or null on 64-bit overflow."""
    count = F.lit(model.count)
    sums = F.lit(model.sums.tolist()).try_cast("array<long>")
    deviations = F.zip_with(
        vector, sums, lambda x, total: F.try_subtract(F.try_multiply(count, x), total)
    )
    squares = F.transform(
        deviations, lambda deviation: F.try_multiply(deviation, deviation)
    )
    return F.aggregate(
        squares, F.lit(0).cast("long"), lambda acc, square: F.try_add(acc, square)
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's leading whitened components and their explained variance ratios.

    Vectors are quantized first, so duplicates that differ only by rounding become equal. ``n`` is the number
    of distinct vectors, and ``identity_error`` measures how far their whitened covariance is from the identity.
    """
    vector = F.col("embedding")
    quantized = evaluate_once(F.transform(vector, _floor_to_grid)).alias("embedding")
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    model = whitening.fit_whitening(embeddings)
    extra_cols = (
        "vec_id",
        _scaled_squared_deviation(vector, model).alias("deviation"),
        vector_digest(vector).alias("digest"),
    )
    whitened = saved(whitening.whiten(embeddings, model, extra_cols))
    error = whitening.identity_error(
        whitened.dropDuplicates(["digest"]), len(model.variances)
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "axis").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with digests of the output and the restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
