"""Helpers for running checkpointed streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tonevol.sources.stored_tables import KeyedTable

STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_DEFAULTS = {
    STATE_STORE_CONF_KEY: ROCKSDB_PROVIDER,
    # Checkpoint only the keys changed in each micro-batch and take snapshots in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a file stream.

    If no ``interval`` (e.g. '5 minutes') is set, the query processes all available files and
    stops. Rerunning it with the same output directory resumes from the checkpoint.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream on ``key_col``, regardless of how late duplicates arrive.

    Streaming deduplication has no partial aggregation before the shuffle, so all duplicates of a
    hot key would go to one task. To reduce skew, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key_col].unique(), batch[key_col]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB with changelog checkpointing for queries started in this context.

    Their state never expires, so it should stay off-heap. Existing session settings take precedence.
    """
    unset_keys = [key for key in STATE_DEFAULTS if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(writer: DataStreamWriter, output_dir: str, trigger_config: Pace) -> None:
    """Run a streaming query until it terminates, checkpointing under ``output_dir``."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch's new or updated rows. Batches may be replayed."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    run(writer, output_dir, trigger_config)


def upsert_streaming_aggregate(
    agg_df: DataFrame, key_cols: Sequence[str], output_dir: str, trigger_config: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into a table under ``output_dir`` and return the stored rows.

    The stream emits the full aggregate values for each updated group, so replays are idempotent.
    """
    table = KeyedTable(agg_df.sparkSession, output_dir, dict(agg_df.dtypes), key_cols)
    with _use_rocksdb_state_store(agg_df.sparkSession):
        for_each_batch(agg_df, table.upsert, output_dir, trigger_config)
    return table.read()
