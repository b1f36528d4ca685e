"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

A line's *key* is the line stripped of surrounding ASCII whitespace, with A to Z lowercased. Keys
are counted by their 128-bit hashes, and those found in more than one document are stored in an
index of size-bounded shards. Within a shard, a minimal perfect hash maps each key to a slot in three
arrays: its fingerprint, used to reject unindexed keys, its document frequency, and the id of the
document that retains the line (``keeper``).

Lines are looked up in these arrays by hash, so deduplication shuffles and joins hashes and line
numbers rather than individual lines.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tonevol.llm.batches import each, text_hash, encode_utf8
from tonevol.llm.partitioning import saved
from tonevol.llm.perfect_hash import NOT_FOUND, PerfectHash

MIN_KEY_CHARACTERS = 40
MIN_DOCUMENTS = 5
# Each key takes about 18 bytes, which limits a shard to about 9 MB.
KEYS_PER_SHARD, MIN_SHARDS = 500_000, 8
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
PROBES_PER_TASK = 1_000_000

_MAX_CHARACTER_BYTES = 4
# Placeholder for a null id. Sorts before all other ids.
_NULL_ID_SENTINEL = -(2**63)
_ARRAY_COLUMNS = ("bits", "fingerprints", "counts", "keepers")
_SHARD_SCHEMA = "shard long, level_words array<long>, " + ", ".join(
    f"{name} binary" for name in _ARRAY_COLUMNS
)


@dataclass(frozen=True)
class LineIndex:
    """Duplicate keys of at least ``min_characters`` code points, partitioned into ``shard_count`` shards.

    ``shards`` is a materialised DataFrame with one row per non-empty shard.
    """

    shards: DataFrame
    shard_count: int
    min_characters: int

    def size_in_bytes(self) -> int:
        """Return the total size of the arrays across all shards."""
        return (
            self.shards.agg(F.sum(sum(map(F.length, _ARRAY_COLUMNS)))).first()[0] or 0
        )


def _hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _build_shard(keys: pa.Table) -> pa.Table:
    """Serialise a shard's keys in perfect hash order, storing counts in the smallest dtype that fits."""
    perfect_hash = PerfectHash.build(_hashes(keys))
    keys = keys.take(np.argsort(perfect_hash.numbers(_hashes(keys))))
    fingerprints, counts, keeper_ids = (
        keys[name].to_numpy() for name in ("low", "documents", "keeper")
    )
    arrays = (
        perfect_hash.bits,
        fingerprints,
        counts.astype(np.min_scalar_type(counts.max())),
        keeper_ids,
    )
    packed = {name: [array.tobytes()] for name, array in zip(_ARRAY_COLUMNS, arrays)}
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "level_words": [perfect_hash.level_words],
            **packed,
        }
    )


class _Shard:
    """An index shard deserialised for lookups."""

    def __init__(self, row: dict) -> None:
        self._function = PerfectHash(
            np.frombuffer(row["bits"], "<u8"), row["level_words"]
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self._keepers = np.frombuffer(row["keepers"], "<i8")
        self._counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(self._keepers)}"
        )

    def surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least ``min_documents`` documents and are retained by another one."""
        slots = self._function.numbers(hashes)
        is_indexed = (slots != NOT_FOUND) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


def _hash_long_lines(
    texts: pa.Array, doc_ids: pa.Array, min_characters: int
) -> pa.Table:
    """Return ``row``, ``holder`` (document id), ``line_no`` and both hash halves for each long enough key."""
    row_indices, line_numbers, digests = [], [], []
    skip_decode_length = _MAX_CHARACTER_BYTES * min_characters
    for row_index, text in enumerate(each(texts)):
        for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= skip_decode_length
                or len(key.decode(errors="replace")) >= min_characters
            ):
                row_indices.append(row_index)
                line_numbers.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    row_indices = pa.array(row_indices, pa.int32())
    line_numbers = pa.array(line_numbers, pa.int32())
    return pa.table(
        {
            "row": row_indices,
            "holder": doc_ids.take(row_indices),
            "line_no": line_numbers,
            "high": high,
            "low": low,
        }
    )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
        "holder"
    )


def _count_keys(
    min_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = _hash_long_lines(batch["text"], batch["holder"], min_characters)
        grouped_by_key = lines.group_by(["high", "low"], use_threads=False)
        key_counts = grouped_by_key.aggregate(
            [("row", "count_distinct"), ("holder", "max")]
        )
        yield from key_counts.rename_columns(
            ["high", "low", "documents", "keeper"]
        ).to_batches()


def build_line_index(
    documents: DataFrame,
    min_characters: int = MIN_KEY_CHARACTERS,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Index the keys found in multiple documents. The largest ``doc_id`` with a key retains the line.

    Every row counts as a document, including duplicate rows, and a null id sorts before all others.
    Counts are pre-aggregated before the shuffle, so a line shared by all documents adds only one row
    per batch.
    """
    texts = documents.select(
        _doc_id_or_sentinel(), encode_utf8(F.col("text")).alias("text")
    )
    counts_schema = "high long, low long, documents long, keeper long"
    duplicate_keys = saved(
        texts.mapInArrow(partial(_count_keys, min_characters), counts_schema)
        .groupBy("high", "low")
        .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
        .filter("documents > 1")
    )
    shard_count = max(MIN_SHARDS, math.ceil(duplicate_keys.count() / keys_per_shard))
    grouped_by_shard = duplicate_keys.withColumn(
        "shard", F.pmod("high", F.lit(shard_count))
    ).groupBy("shard")
    return LineIndex(
        saved(grouped_by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)),
        shard_count,
        min_characters,
    )


def _probe_with_broadcast(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the ``dropped`` line numbers by broadcasting all index shards."""
    shards_by_id = {
        row["shard"]: _Shard(row) for row in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(shards_by_id)
    shard_count = index.shard_count
    min_characters = index.min_characters

    @F.arrow_udf("array<int>")
    def find_duplicate_lines(text_batch: pa.Array, doc_ids: pa.Array) -> pa.Array:
        lines = _hash_long_lines(text_batch, doc_ids, min_characters)
        hashes = _hashes(lines)
        line_doc_ids = lines["holder"].to_numpy()
        shard_ids = hashes[:, 0] % shard_count
        is_duplicate = np.zeros(len(lines), bool)
        for shard_id, shard in broadcast_shards.value.items():
            in_shard = shard_ids == shard_id
            is_duplicate[in_shard] = shard.surplus(
                hashes[in_shard], line_doc_ids[in_shard], min_documents
            )
        row_indices, line_numbers = (
            lines[name].to_numpy()[is_duplicate] for name in ("row", "line_no")
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(text_batch) + 1)), line_numbers
        )

    return texts.withColumn(
        "dropped",
        find_duplicate_lines(encode_utf8(F.col("text")), _doc_id_or_sentinel()),
    )


def _probe_with_shuffle(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the ``dropped`` line numbers by shuffling each line hash to its shard.

    Probes are salted and shards are replicated by probe count, so very common lines do not cause skew.
    """
    min_characters = index.min_characters

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_long_lines(batch["text"], batch["holder"], min_characters)
            yield from lines.set_column(
                0, "text_hash", batch["text_hash"].take(lines["row"])
            ).to_batches()

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_duplicate = np.zeros(len(probes), bool)
        for row in shard.to_pylist():
            is_duplicate = _Shard(row).surplus(
                _hashes(probes), probes["holder"].to_numpy(), min_documents
            )
        return probes.select(["holder", "text_hash", "line_no"]).filter(is_duplicate)

    keyed_texts = texts.select(
        "*", _doc_id_or_sentinel(), text_hash(F.col("text")).alias("text_hash")
    )
    line_hashes = keyed_texts.withColumn("text", encode_utf8(F.col("text"))).mapInArrow(
        generate_probes, "text_hash long, holder long, line_no int, high long, low long"
    )
    routing_columns = {
        "shard": F.pmod("high", F.lit(index.shard_count)),
        "ticket": F.monotonically_increasing_id(),
    }
    probes = saved(line_hashes.withColumns(routing_columns))
    # Small enough to broadcast: one row per shard.
    salt_counts = F.broadcast(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / PROBES_PER_TASK).alias("lanes")
        )
    )

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        return (
            df.join(salt_counts, "shard")
            .select(*df.columns, salt.alias("lane"))
            .groupBy("shard", "lane")
        )

    probe_salt = F.pmod(F.xxhash64("ticket"), F.col("lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    cogrouped = group_by_salted_shard(probes, probe_salt).cogroup(
        group_by_salted_shard(index.shards, all_salts)
    )
    duplicate_lines = cogrouped.applyInArrow(
        probe_shard, "holder long, text_hash long, line_no int"
    )
    join_keys = ["holder", "text_hash"]
    dropped = F.sort_array(F.collect_set("line_no")).alias("dropped")
    joined = keyed_texts.join(
        duplicate_lines.groupBy(join_keys).agg(dropped), join_keys, "left"
    )
    return joined.select(
        *texts.columns, F.coalesce("dropped", F.array()).alias("dropped")
    )


def remove_common_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = MIN_DOCUMENTS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop lines indexed in at least ``min_documents`` documents, except from the retaining document.

    Returns each row's ``doc_id``, ``n_lines``, the zero-based ``dropped`` line numbers, and
    ``kept_text`` (the remaining lines, unchanged and joined by line feeds). An index of at most
    ``max_broadcast_bytes`` is broadcast, which avoids shuffling the documents. For a larger index,
    line hashes are shuffled to the shards instead, with the same result.

    A null or empty text counts as one empty line, and long texts are not truncated. Within a document,
    lines with the same key are all dropped or all kept. Every row with the retaining document's id
    keeps the line, and rows with a null id keep it only if no row with an id contains it. Other
    columns are ignored, and empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("a common line must be in at least two documents")
    texts = documents.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    probe = (
        _probe_with_broadcast
        if index.size_in_bytes() <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    annotated = probe(texts, index, min_documents).withColumn(
        "lines", F.split("text", "\n")
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    filtered_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get("lines", line_no)), "\n"
    )
    kept_text = F.when(F.size("dropped") == 0, F.col("text")).otherwise(filtered_text)
    return annotated.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        "dropped",
        kept_text.alias("kept_text"),
    )
