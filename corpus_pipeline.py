"""Turn a table of raw documents into shards of training data.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All
stages except the last preserve the input columns, regardless of their names. Null text is treated
as empty, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm import curriculum, decontamination, quality, sharding, simhash
from tonevol.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table, train_quality_model
from tonevol.llm.training import DECISION_THRESHOLD
from tonevol.runtime import create_session, scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``, if any.

    Each row is scored independently on its full text, so duplicate rows are kept or dropped
    together. The threshold is inclusive.
    """
    model = train_quality_model(spark, sf_dir)
    return docs.filter(
        quality.quality_score(model, F.col("text")) >= DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Fingerprints are computed on the full text. Rows with the same id and text are deduplicated. A
    row with a null id is kept unless a row with a non-null id has the same fingerprint.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir`` anywhere in their text.

    Each row is matched on its own text regardless of id, so duplicate rows are kept or dropped
    together. The maximum edit distance is inclusive.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to three times to match the source mix.

    Documents are never truncated, and those with no words are excluded. Null is treated as its own
    source, duplicate rows are scheduled individually, and ties in position are broken by id.
    """
    schedule = curriculum.build_sharpening_schedule(docs, SOURCE_WEIGHTS)
    return curriculum.mix_documents(
        docs, schedule, curriculum.word_count(F.col("text"))
    ).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Slots follow the input order, whether or not the input is materialized, so each shard preserves
    the curriculum order without ties. Duplicate rows and texts go to the same shard, as do most of
    the lightly edited variants left after deduplication. Long texts are never split.
    """
    links = sharding.link_near_duplicates(docs)
    size = sharding.stored_size(F.col("text"))
    sharded = sharding.shard_documents(
        docs.drop("shard", "slot"), links, SHARDS, size, keep_order=True
    )
    return sharded.select("document.*", "shard", "slot")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as a new Parquet table.

    Tables are written to ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{base_dir}/{name}.parquet")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one output directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="new folder for each stage's table and the shards"
    )
    args = parser.parse_args(argv)
    sharded = run(create_session("corpus pipeline"), args.data_dir, args.output_dir)
    sharding.write_shards(sharded, f"{args.output_dir}/shards")


if __name__ == "__main__":
    main()
