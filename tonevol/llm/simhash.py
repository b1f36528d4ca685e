"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.llm.batches import apply_text_udf, text_hash
from tonevol.llm.components import with_component
from tonevol.llm.hamming import BITS, find_hamming_pairs
from tonevol.llm.partitioning import salted_join, saved, bloom_anti_join

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
HASH_SEED = 42
# Batch size small enough for the per-bit counts to fit in a uint16.
SHINGLES_PER_STEP = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", F.col("text")
    )
    fingerprints = saved(
        documents.select(
            F.col("doc_id").cast("long"),
            fingerprint_col.alias("fingerprint"),
            *extra_cols,
        )
    )
    nodes = saved(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = with_component(nodes, find_hamming_pairs(nodes, max_distance))
    return salted_join(fingerprints, components, "fingerprint", "doc_id", "left")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    Each connected component is identified by its lowest ID. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost.

    Fingerprints cover the full text, and tied bits are set to 0. Null and empty texts have fingerprint 0
    and are linked like any other. Rows with the same ID are treated as one document. A row with a null ID
    gets the component of a document with the same fingerprint, or null if there is none. Other columns
    are ignored. Empty input produces an empty result.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, preserving all columns.

    Rows with the same ID and text are deduplicated. A unique text is kept even if a dropped row has the same
    ID. Rows with a null ID are kept, one per text, unless a row with a non-null ID has the same fingerprint.
    """
    dedup_key = F.concat_ws(":", "doc_id", text_hash(F.col("text"))).alias("key")
    groups = _assign_components(documents, shingle_words, max_distance, dedup_key)
    is_representative = F.every(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).alias("is_first")
    key_stats = groups.groupBy("key").agg(is_representative, F.count("*").alias("rows"))
    duplicate_keys = saved(key_stats.filter("NOT is_first OR rows > 1"))
    keyed_docs = documents.select(dedup_key, F.struct("*").alias("document"))
    deduplicated = bloom_anti_join(keyed_docs, duplicate_keys, "key")
    representative_keys = duplicate_keys.filter("is_first")
    if not representative_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(saved(representative_keys), "key", "semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("document.*")
