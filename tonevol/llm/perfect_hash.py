"""A minimal perfect hash function for 128-bit keys, as a cascade of bit arrays (Limasset et al., 2017).

Keys are hashed into a bit array, and a bit is set if exactly one key maps to it. Colliding keys are
rehashed into the next, smaller array. A key's index is the number of set bits before its own. The function
uses about 3.3 bits per key and does not store the keys, so an unknown key may map to an arbitrary index.
"""

import math
from collections.abc import Sequence

import numpy as np

SLOTS_PER_KEY = 2
# Each level resolves over half of its keys, so only duplicate keys can reach this limit.
MAX_LEVELS = 200
WORD_BITS = 64
NOT_FOUND = -1


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published constants."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _slots(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (
        _splitmix64_finalize(_splitmix64_finalize(high + level) ^ low)
        % (num_words * WORD_BITS)
    ).astype(np.int64)


class PerfectHash:
    """Maps n keys to the indices 0 to n - 1. Keys are the rows of an (n, 2) array of 64-bit integers.

    ``bits`` holds the concatenated levels, and ``level_words`` holds each level's length in 64-bit words.
    """

    def __init__(self, bits: np.ndarray, level_words: Sequence[int]) -> None:
        self.bits = bits
        self.level_words = list(level_words)
        popcounts = np.bitwise_count(bits).astype(np.int64)
        self._set_before = popcounts.cumsum() - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys. The result does not depend on key order."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_words = math.ceil(SLOTS_PER_KEY * len(keys) / WORD_BITS)
            slots = _slots(keys, len(levels), num_words)
            has_one_key = np.bincount(slots, minlength=num_words * WORD_BITS) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            keys = keys[~has_one_key[slots]]
        return cls(np.concatenate([np.empty(0, "<u8"), *levels]), map(len, levels))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index. An unknown key maps to ``NOT_FOUND`` or to another key's index."""
        indices = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            word, bit = np.divmod(_slots(keys[pending], level, num_words), WORD_BITS)
            word += word_offset
            # Shift the key's bit to the most significant position, keeping only it and the lower bits.
            shifted = self.bits[word] << (WORD_BITS - 1 - bit).astype(np.uint64)
            is_set = shifted >> WORD_BITS - 1 == 1
            indices[pending[is_set]] = (
                self._set_before[word[is_set]] + np.bitwise_count(shifted[is_set]) - 1
            )
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return indices
