"""Training data sampling and holdout splits shared by the document classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.llm.partitioning import saved, shuffle_partitions
from tonevol.settings import SEED

MAX_TRAINING_ROWS = 40_000
DECISION_THRESHOLD = 0.5


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the ``text`` and 0/1 ``label`` of at most ``max_rows`` documents, sampled by id hash.

    Labels other than 0 and 1, and those without a document, are ignored. Rows are deduplicated on
    text and label, so that a heavily duplicated document cannot dominate a model.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    matched_labels = valid_labels.distinct().join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(SEED), "doc_id"), "doc_id", "label"
    ).limit(max_rows)
    texts = documents.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.select(
        F.xxhash64("text", "label").alias("example"), "text", "label"
    )
    return saved(
        examples.dropDuplicates(["example"]).repartition(
            shuffle_partitions(examples), "example"
        )
    )
