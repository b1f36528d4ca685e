"""Remove duplicate substrings with sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. The job has three steps.

1. Find duplicate windows. A window's *anchor* is its minimizer: the shorter word n-gram in it with
   the smallest hash. Consecutive windows that share an anchor form a *segment*. Identical windows
   lie in different segments with equal anchors, so segments are compared first, and individual
   windows only where segments have equal anchors but differ. Only hashes and positions are
   shuffled for these comparisons.
2. Select a few windows that cover each duplicate span, and read these *phrases* from the earlier
   occurrences.
3. Partition the documents into shards of bounded size. Each shard compiles the phrases that it
   needs into an automaton and streams all its documents through it. Only these exact matches
   remove words, so a hash collision never causes a false removal.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tonevol.llm.batches import each, encode_utf8
from tonevol.llm.partitioning import saved, shuffle_partitions
from tonevol.settings import SEED

WINDOW_WORDS = 20
# An automaton takes about 50 bytes of memory for each byte of duplicate text in its shard.
SHARD_BYTES = 2 * 1024 * 1024
# Longer anchors match less often by chance; shorter ones produce fewer segments.
ANCHOR_SHARE = 0.4

_SEGMENTS_SCHEMA = (
    "key long, fingerprint long, doc_id long, start long, windows long, "
    "source_id long, source_start long, contested boolean"
)
_PHRASES_SCHEMA = "shard long, phrase binary, source_id long, source_start long"
_RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class WindowHasher:
    """Hashes a text's segments or windows into rows of (key, fingerprint, start, windows)."""

    def __init__(self, width: int) -> None:
        self.width = width
        self._anchor_width = math.ceil(width * ANCHOR_SHARE)
        self._multipliers = (
            np.random.default_rng(SEED).integers(2**64, size=width, dtype=np.uint64) | 1
        )

    def _hashes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's hash, anchor hash and anchor offset. Requires at least one window."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.correlate(word_hashes, self._multipliers).view(np.int64)
        ngram_hashes = np.correlate(
            word_hashes, self._multipliers[: self._anchor_width]
        ).view(np.int64)
        anchor_starts = sliding_window_view(ngram_hashes, len(hashes)).argmin(
            axis=0
        ) + np.arange(len(hashes))
        return hashes, ngram_hashes[anchor_starts], anchor_starts

    def stretches(self, words: list[bytes]) -> np.ndarray:
        """Return all segments, keyed by anchor hash."""
        hashes, anchors, anchor_starts = self._hashes(words)
        bounds = np.flatnonzero(
            np.concatenate(([True], anchor_starts[1:] != anchor_starts[:-1], [True]))
        )
        starts = bounds[:-1]
        lengths = bounds[1:] - bounds[:-1]
        offsets = np.arange(len(hashes)) - starts.repeat(lengths)
        fingerprints = np.add.reduceat(hashes * (2 * offsets + 1), starts)
        return np.array([anchors[starts], fingerprints, starts, lengths]).T

    def windows(
        self, words: list[bytes], ranges: Iterable[tuple[int, int]]
    ) -> np.ndarray:
        """Return the windows in the given (start, count) ranges, keyed by window hash."""
        hashes, anchors, _ = self._hashes(words)
        mask = np.zeros(len(hashes), bool)
        for start, count in ranges:
            mask[start : start + count] = True
        starts = np.flatnonzero(mask)
        return np.array(
            [hashes[starts], anchors[starts], starts, np.ones_like(starts)]
        ).T


def _rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(each(table[name]) for name in columns))


def _group_by_document(table: pa.Table, *columns: str) -> dict[int, list]:
    """Group a table's rows by the first of the given columns."""
    rows_by_doc = defaultdict(list)
    for doc_id, *values in zip(*(table[name].to_numpy().tolist() for name in columns)):
        rows_by_doc[doc_id].append(values)
    return rows_by_doc


def _match_segments_locally(
    doc_segments: list[tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    """Match segments within one batch, as a partial aggregate. Documents must be sorted by id.

    A duplicate segment gets its previous occurrence as its source. Segments that share a key but
    differ in fingerprint are flagged ``contested``. Only one row per key retains the key, for
    matching across batches.
    """
    rows = np.concatenate(
        [np.empty((0, 4), np.int64), *(segments for _, segments in doc_segments)]
    )
    ids = np.array([doc_id for doc_id, _ in doc_segments], np.int64)
    ids = ids.repeat([len(segments) for _, segments in doc_segments])
    order = np.lexsort((rows[:, 1], rows[:, 0]))
    ids, (keys, fingerprints, starts, windows) = ids[order], rows[order].T.copy()
    is_new_key, is_new_segment = np.ones((2, len(ids)), bool)
    is_new_key[1:] = keys[1:] != keys[:-1]
    is_new_segment[1:] = is_new_key[1:] | (fingerprints[1:] != fingerprints[:-1])
    group_ids = is_new_key.cumsum()
    return pa.record_batch(
        {
            "key": pa.array(keys, mask=~is_new_key),
            "fingerprint": fingerprints,
            "doc_id": ids,
            "start": starts,
            "windows": windows,
            "source_id": pa.array(np.roll(ids, 1), mask=is_new_segment),
            "source_start": pa.array(np.roll(starts, 1), mask=is_new_segment),
            "contested": np.bincount(group_ids[is_new_segment])[group_ids] > 1,
        }
    )


def _match_segments_globally(segments: DataFrame) -> DataFrame:
    """Match segments across batches, keeping those that have a source or are flagged ``contested``."""
    keyed = segments.withColumn("key", F.coalesce("key", F.xxhash64("doc_id", "start")))
    key_window = Window.partitionBy("key").orderBy("fingerprint", "doc_id", "start")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = F.lag("fingerprint").over(key_window) == F.col("fingerprint")
    has_conflict = F.min("fingerprint").over(full_window) != F.max("fingerprint").over(
        full_window
    )
    compared = keyed.select(
        "doc_id",
        "start",
        "windows",
        F.coalesce(
            "source_id", F.when(is_duplicate, F.lag("doc_id").over(key_window))
        ).alias("source_id"),
        F.coalesce(
            "source_start", F.when(is_duplicate, F.lag("start").over(key_window))
        ).alias("source_start"),
        (has_conflict | F.max("contested").over(full_window)).alias("contested"),
    )
    return compared.filter(F.isnotnull("source_id") | F.col("contested")).drop(
        "contested"
    )


def _fingerprint_segments(
    hasher: WindowHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (
            (doc_id, text.split()) for doc_id, text in _rows(batch, "doc_id", "text")
        )
        yield _match_segments_locally(
            [
                (doc_id, hasher.stretches(words))
                for doc_id, words in tokenized
                if len(words) >= hasher.width
            ]
        )


def _fingerprint_windows(
    hasher: WindowHasher, documents: pa.Table, contested: pa.Table
) -> pa.Table:
    ranges = _group_by_document(contested, "doc_id", "start", "windows")
    doc_windows = [
        (doc_id, hasher.windows(words, ranges[doc_id]))
        for doc_id, text in _rows(documents.sort_by("doc_id"), "doc_id", "text")
        if doc_id in ranges and len(words := text.split()) >= hasher.width
    ]
    return pa.table(_match_segments_locally(doc_windows))


def _select_covering_windows(duplicates: DataFrame, width: int) -> DataFrame:
    """Return the sources of each duplicate span's first, last and every ``width``-th window."""
    start = F.col("start")
    end = F.col("start") + F.col("windows")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    # Exclude self-matches caused by duplicate input rows.
    matches = duplicates.filter("source_id != doc_id OR source_start != start")
    with_bounds = matches.withColumns(
        {
            "first": F.when(~F.lag(end).over(doc_window).eqNullSafe(start), start),
            "last": F.when(~F.lead(start).over(doc_window).eqNullSafe(end), end - 1),
        }
    )
    position = F.col("at")
    return (
        with_bounds.withColumn("at", F.explode(F.sequence(start, end - 1)))
        .filter(
            (position % width == 0)
            | (position == F.col("first"))
            | (position == F.col("last"))
        )
        .select(
            "doc_id",
            "source_id",
            (F.col("source_start") + position - start).alias("source_start"),
        )
    )


def _read_phrases(width: int, documents: pa.Table, requests: pa.Table) -> pa.Table:
    requests_by_doc = _group_by_document(
        requests, "source_id", "source_start", "reader"
    )
    phrases = []
    for doc_id, text in _rows(documents, "doc_id", "text"):
        words = text.split() if doc_id in requests_by_doc else []
        for start, target_shard in requests_by_doc.get(doc_id, ()):
            if start + width <= len(words):
                phrases.append(
                    (
                        target_shard,
                        b" ".join(words[start : start + width]),
                        doc_id,
                        start,
                    )
                )
    fields = {
        "shard": "int64",
        "phrase": "binary",
        "source_id": "int64",
        "source_start": "int64",
    }
    return pa.Table.from_struct_array(pa.array(phrases, pa.struct(fields)))


def _to_automaton_input(line: bytes) -> str:
    """Decode a line to one character per byte, padded so that spaces surround every word."""
    return f" {line.decode('latin-1')} "


def _build_automaton(phrases: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton that maps each phrase to its earliest source position."""
    automaton = ahocorasick.Automaton()
    for phrase, *source in _rows(phrases, "phrase", "source_id", "source_start"):
        key = _to_automaton_input(phrase)
        automaton.add_word(key, min(source, automaton.get(key, source)))
    automaton.make_automaton()
    return automaton


def _find_duplicate_spans(
    automaton: ahocorasick.Automaton, width: int, doc_id: int, line: str
) -> list[tuple[int, int]]:
    """Return the merged word ranges of all matches that occur after their phrase's source."""
    spans, cursor, end = [], 1, 0
    for last_index, source in automaton.iter(line):
        end += line.count(" ", cursor, last_index + 1)
        cursor, start = last_index + 1, end - width
        if source < [doc_id, start]:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
            )
    return spans


def _remove_duplicate_spans(
    width: int, documents: pa.Table, phrases: pa.Table
) -> pa.Table:
    automaton = _build_automaton(phrases)
    word_counts = []
    removed_spans = []
    deduplicated_texts = []
    for doc_id, text in _rows(documents, "doc_id", "text"):
        words, spans = text.split(), []
        line = b" ".join(words)
        if len(automaton) and doc_id is not None:
            spans = _find_duplicate_spans(
                automaton, width, doc_id, _to_automaton_input(line)
            )
        if spans:
            gaps = zip(
                [0, *(end for _, end in spans)],
                [*(start for start, _ in spans), len(words)],
            )
            line = b" ".join(
                b" ".join(words[start:end]) for start, end in gaps if start < end
            )
        word_counts.append(len(words))
        removed_spans.append(spans)
        deduplicated_texts.append(line)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": pa.array(word_counts, pa.int64()),
            "removed": pa.array(removed_spans, _SPANS_TYPE),
            "kept_text": pa.array(deduplicated_texts, pa.binary()),
        }
    )


def deduplicate_substrings(
    documents: DataFrame, width: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``width`` words that duplicates an earlier window.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Words are split on ASCII whitespace and compared without normalization. Returns, for each input
    row, ``doc_id``, ``n_words``, ``n_removed``, the half-open word ranges ``removed``, and
    ``kept_text``: the remaining words joined by spaces.

    A null text has no words, a text shorter than a window is kept, and long texts are not truncated.
    Rows that share an id are treated as copies of one document and are not deduplicated against
    each other. Rows with a null id are returned but excluded from matching. Other columns are
    ignored, and empty input produces empty output.
    """
    hasher = WindowHasher(width)
    texts = documents.select(
        F.col("doc_id").cast("long"), encode_utf8(F.col("text")).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shard_count = max(
        2 * shuffle_partitions(texts), math.ceil(total_bytes / shard_bytes)
    )

    def assign_shard(doc_id: Column | str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(shard_count))

    # All three passes over the shards reuse the same shuffle.
    shards = texts.withColumn(
        "shard", assign_shard(F.coalesce("doc_id", F.xxhash64("text")))
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Assign shards to partitions round-robin. Hash partitioning would skew the load across tasks.
        with_shard_id = df.withColumn("shard", F.col("shard").cast("int"))
        return with_shard_id.repartitionById(shuffle_partitions(df), "shard").groupBy(
            "shard"
        )

    def cogroup_with_documents(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = group_by_shard(shards).cogroup(group_by_shard(df))
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    sorted_texts = texts.filter(F.isnotnull("doc_id")).sortWithinPartitions("doc_id")
    segments = sorted_texts.mapInArrow(
        partial(_fingerprint_segments, hasher), _SEGMENTS_SCHEMA
    )
    segments = saved(_match_segments_globally(segments))
    contested = segments.filter(F.isnull("source_id")).withColumn(
        "shard", assign_shard("doc_id")
    )
    windows = cogroup_with_documents(
        contested, partial(_fingerprint_windows, hasher), _SEGMENTS_SCHEMA
    )
    duplicates = segments.unionByName(_match_segments_globally(windows)).filter(
        F.isnotnull("source_id")
    )

    requests = _select_covering_windows(duplicates, width).select(
        assign_shard("source_id").alias("shard"),
        "source_id",
        "source_start",
        assign_shard("doc_id").alias("reader"),
    )
    phrases = cogroup_with_documents(
        requests, partial(_read_phrases, width), _PHRASES_SCHEMA
    )
    result = cogroup_with_documents(
        phrases, partial(_remove_duplicate_spans, width), _RESULT_SCHEMA
    )
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return result.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        "removed",
        F.col("kept_text").cast("string"),
    )
