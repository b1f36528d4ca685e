"""Detect benchmark contamination in documents using approximate substring matching.

If an item is split into k + 1 pieces, a match with at most k edits contains at least one exact piece.
Documents are scanned once and prefiltered with a Bloom filter of all pieces. Hits are joined to the
pieces, and only the words around an exact match are compared with the item, using Myers' bit-parallel
algorithm (1999). Neither side is collected to the driver, so the benchmark may be of any size.

An edit inserts, deletes or replaces one word; case, punctuation and whitespace are ignored. In scripts
written without spaces, each character is treated as a word. Words are encoded as 32-bit hashes.
"""

import logging
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tonevol.llm.batches import each, apply_text_udf, text_hash, encode_utf8
from tonevol.llm.partitioning import salted_join, saved

logger = logging.getLogger(__name__)

ERROR_RATE = 0.2
# Shorter items match ordinary prose by chance.
MIN_ITEM_WORDS = 8
# The Bloom filter uses 0.5 to 32 MB. Saturating it only sends more false positives to the join.
MIN_FILTER_BLOCKS = 2**16
MAX_FILTER_BLOCKS = 2**22
BLOCKS_PER_PIECE = 4
# Maximum number of leading words in a piece's lookup key.
MAX_KEY_WORDS = 8

# Code point ranges for Thai, Lao, Tibetan and Myanmar; Khmer; kana; and Han.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x40000),
)
_GAP, _IN_WORD, _OWN_WORD = range(3)
_CODE_BYTES = 4
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
# Offsets of the 6-bit fields in a key that select which bits it sets in its 64-bit block.
_BIT_FIELDS = (28, 34, 40, 46, 52, 58)
_ITEM_SCHEMA = "pattern binary, budget long, pieces array<struct<key: long, offset: long, width: long>>"
_HITS_TYPE = pa.list_(pa.struct({"key": "int64", "at": "int64"}))
_CANDIDATE_TYPE = pa.struct(
    {"doc_id": "int64", "text_hash": "int64", "codes": "binary", "hits": _HITS_TYPE}
)


def _build_character_classes() -> np.ndarray:
    """Map each code point to its tokenizer class. Higher Unicode planes have no letters or digits."""
    classes = np.array(
        [chr(cp).isalnum() or chr(cp) == "_" for cp in range(0x40000)], np.uint8
    )
    for start, end in _UNSPACED_SCRIPT_RANGES:
        classes[start:end] *= _OWN_WORD
    return classes


_CHARACTER_CLASSES = _build_character_classes()


def hash_words(text: bytes) -> np.ndarray:
    """Hash each alphanumeric word in the text after NFKC normalization and case folding.

    Uses a polynomial hash of each word's code points. All hashes are summed in one pass over the text
    and then rescaled to be position-independent, so words are never materialized as strings.
    """
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    code_points = np.frombuffer(f" {normalized}".encode("utf-32-le"), "<u4")
    classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
    is_word_char = classes != _GAP
    starts = (
        np.flatnonzero(is_word_char[1:] & (classes[1:] & classes[:-1] != _IN_WORD)) + 1
    )
    powers = np.full(len(code_points), _HASH_MULTIPLIER, np.uint64).cumprod()
    sums = np.add.reduceat(code_points * is_word_char * powers, starts)
    return (
        sums * powers[-starts] * pow(_HASH_MULTIPLIER_INVERSE, len(code_points), 2**64)
        >> 32
    ).astype(np.uint32)


def closest_occurrence(
    pattern: Sequence[Hashable], words: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` in ``words``."""
    position_masks = defaultdict(int)
    for index, word in enumerate(pattern):
        position_masks[word] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    # Vertical deltas: bit i marks a distance change of +1 or -1 from pattern prefix i to prefix i + 1.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = position_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _hash_ngrams(codes: np.ndarray, max_width: int) -> list[np.ndarray]:
    """Return the hashes of all word n-grams for each width from 0 to ``max_width``."""
    keys = [np.ones(len(codes) + 1, np.int64)]
    for shift in range(max_width):
        keys.append((keys[-1][:-1] + codes[shift:]) * _HASH_MULTIPLIER)
    return keys


def _hash_full_text(codes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - 2**63


def _split_item(
    error_rate: float, min_words: int, text: bytes
) -> tuple[bytes, int, list[tuple]]:
    """Return an item's word hashes, edit budget and pieces. Short items get one full-text piece of width 0."""
    codes = hash_words(text)
    if len(codes) < min_words:
        return codes.tobytes(), 0, [(_hash_full_text(codes), 0, 0)]
    max_edits = int(len(codes) * error_rate)
    keys = _hash_ngrams(codes, MAX_KEY_WORDS)
    boundaries = [
        len(codes) * piece // (max_edits + 1) for piece in range(max_edits + 2)
    ]
    widths = {
        start: min(end - start, MAX_KEY_WORDS) for start, end in pairwise(boundaries)
    }
    return (
        codes.tobytes(),
        max_edits,
        [(keys[width][start], start, width) for start, width in widths.items()],
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    """Deduplicate items, compute their ``pattern``, ``budget`` and ``pieces``, and drop any without words."""
    texts = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    split = apply_text_udf(
        partial(_split_item, error_rate, max(min_words, 1)), _ITEM_SCHEMA, F.col("text")
    )
    items = texts.select("item_id", split.alias("split")).select("item_id", "split.*")
    with_counts = items.withColumn(
        "item_words", F.floor(F.length("pattern") / _CODE_BYTES)
    )
    return saved(with_counts.withColumn("item", F.monotonically_increasing_id())).where(
        "item_words > 0"
    )


def find_short_items(
    benchmark: DataFrame, min_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``item_words`` for items that ``find_leaks`` matches only as whole documents."""
    items = _prepare_benchmark_items(benchmark, ERROR_RATE, min_words)
    return items.where(F.col("item_words") < min_words).select("item_id", "item_words")


@dataclass(frozen=True)
class PieceFilter:
    """A blocked Bloom filter over the keys of pieces with the given ``widths``."""

    blocks: np.ndarray
    widths: list[int]
    min_words: int

    @classmethod
    def build(cls, pieces: DataFrame, min_words: int) -> "PieceFilter":
        """Build the filter from a DataFrame of pieces. Only the filter blocks are collected, not the pieces."""
        is_full_text = F.col("width") == 0
        aggregates = (
            F.count("*"),
            F.count_if(is_full_text),
            F.collect_set(F.when(~is_full_text, F.col("width"))),
        )
        n_pieces, n_short, widths = pieces.agg(*aggregates).first()
        if n_short:
            logger.warning(
                "%d items have under %d words and match only whole texts",
                n_short,
                min_words,
            )
        n_blocks = min(
            max(1 << (BLOCKS_PER_PIECE * n_pieces).bit_length(), MIN_FILTER_BLOCKS),
            MAX_FILTER_BLOCKS,
        )
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(key >> {field} & 63))" for field in _BIT_FIELDS
            )
        )
        nonzero_blocks = (
            pieces.groupBy(F.pmod("key", F.lit(n_blocks))).agg(F.bit_or(bits)).toArrow()
        )
        blocks = np.zeros(n_blocks, np.int64)
        blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
        return cls(blocks, widths, min_words)

    def _may_hold(self, keys: np.ndarray) -> np.ndarray:
        blocks = self.blocks[keys & len(self.blocks) - 1]
        indices = np.flatnonzero(blocks)
        bits = blocks[indices, None] >> (keys[indices, None] >> _BIT_FIELDS & 63) & 1
        return indices[bits.all(axis=1)]

    def hits(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Return the key and start offset of every n-gram that may match a piece."""
        keys_by_width = _hash_ngrams(codes, max(self.widths, default=0))
        probes = [keys_by_width[width] for width in self.widths]
        if len(codes) < self.min_words:
            probes.append(np.array([_hash_full_text(codes)]))
        # Fast path: most texts have no hits, so check all keys in a single lookup first.
        if not probes or not self._may_hold(np.concatenate(probes)).size:
            return []
        return [
            (keys[offset], offset) for keys in probes for offset in self._may_hold(keys)
        ]


def _filter_candidates(
    pieces: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashed = (
            (key, hash_words(text)) for *key, text in zip(*map(each, batch.columns))
        )
        probed = ((key, codes, pieces.value.hits(codes)) for key, codes in hashed)
        candidates = [
            (*key, codes.tobytes(), hits) for key, codes, hits in probed if hits
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(candidates, _CANDIDATE_TYPE))


def _find_candidate_regions(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the word ranges (``low`` to ``high``) around exact piece matches that may contain an item.

    Hits are merged into one region when their implied start offsets fall in the same item-length bucket.
    """
    hits = salted_join(
        texts.select("digest", F.inline("hits")), pieces, "key", "digest"
    )
    start = F.col("at") - F.col("offset")
    length = F.col("item_words")
    max_edits = F.col("budget")
    return hits.groupBy("digest", "item", F.floor(start / length).alias("stretch")).agg(
        F.greatest(F.min(start - max_edits), F.lit(0)).alias("low"),
        F.max(start + length + max_edits).alias("high"),
    )


def _verify_matches(
    regions: DataFrame, texts: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the best match for each item in each text, if it is within the item's edit budget."""

    @F.arrow_udf("array<long>")
    def find_best_matches(patterns: pa.Array, passages: pa.Array) -> pa.Array:
        sequences = (
            [memoryview(codes).cast("I") for codes in each(column)]
            for column in (patterns, passages)
        )
        return pa.array(list(map(closest_occurrence, *sequences)), pa.list_(pa.int64()))

    low = F.col("low")
    high = F.col("high")
    best_match = F.col("found")
    passage = F.substring("codes", low * _CODE_BYTES + 1, (high - low) * _CODE_BYTES)
    occurrence = F.struct(
        best_match[0].alias("distance"), (low + best_match[1]).alias("end_word")
    )
    return (
        salted_join(regions, items.drop("pieces"), "item", "digest")
        .join(texts.drop("hits"), "digest")
        .withColumn("found", find_best_matches("pattern", passage))
        .groupBy("digest", "item", "item_id", "item_words", "budget")
        .agg(F.min(occurrence).alias("best"))
        .where("best.distance <= budget")
        .select("digest", "item_id", "item_words", "best.*")
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return one row per document and benchmark item that match with at most ``error_rate`` edits per word.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, the minimum edit ``distance``
    and ``end_word``, the match's exclusive end offset in words. Documents are scanned once without a
    shuffle; only those with a Bloom filter hit are processed further, and duplicates are verified once.

    An item with fewer than ``min_words`` words, such as "Yes", matches only a document consisting of
    exactly those words. The number of such items is logged, and ``find_short_items`` lists them.

    Texts are searched in full, and ties go to the earliest match. Null texts, texts without words and
    empty inputs produce no matches, on either side. Items are deduplicated, while duplicate documents
    are each reported. Null ids are preserved, and other columns are ignored.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = _prepare_benchmark_items(benchmark, error_rate, min_words)
    pieces = items.select("item", "item_words", "budget", F.inline("pieces"))
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        PieceFilter.build(pieces, min_words)
    )
    text = encode_utf8(F.col("text")).alias("text")
    rows = documents.select(
        F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"), text
    )
    filtered = rows.mapInArrow(
        partial(_filter_candidates, broadcast_filter), from_arrow_type(_CANDIDATE_TYPE)
    )
    candidates = saved(filtered.withColumn("digest", F.unhex(F.sha2("codes", 256))))
    texts = candidates.select("digest", "codes", "hits").dropDuplicates(["digest"])
    matches = _verify_matches(
        saved(_find_candidate_regions(texts, pieces)), texts, items
    )
    return salted_join(
        candidates.drop("codes", "hits"), matches, "digest", "doc_id"
    ).drop("digest")


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, matched item count and closest item for each row of ``documents``.

    Rows with the same id, including null, get the same result.
    """
    leak_stats = leaks.groupBy(F.col("doc_id").alias("leaked_in")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    joined = documents.select("doc_id").join(
        leak_stats, F.col("doc_id").eqNullSafe(F.col("leaked_in")), "left"
    )
    return joined.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop contaminated rows by id and text hash, keeping all columns and any clean rows that share an id."""
    leak_keys = saved(leaks.select("doc_id", "text_hash").distinct())
    same_id = documents["doc_id"].eqNullSafe(leak_keys["doc_id"])
    return documents.join(
        leak_keys,
        same_id & (text_hash(documents["text"]) == leak_keys["text_hash"]),
        "anti",
    )
