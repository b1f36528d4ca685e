"""Token lookups against a vocabulary that is sent to tasks as a literal in the query plan."""

import json
from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Curated lists have thousands of words. This limit guards against collecting the wrong table to the driver.
MAX_WORDS = 1_000_000
SLOTS_PER_WORD = 2


def collect_entries(words: DataFrame) -> list[Row]:
    """Collect a word or phrase list to the driver. Raises ``ValueError`` if it exceeds ``MAX_WORDS`` rows."""
    rows = words.coalesce(1).take(MAX_WORDS + 1)
    if len(rows) > MAX_WORDS:
        raise ValueError(f"the word lists may have at most {MAX_WORDS:,} entries")
    return rows


class Vocabulary:
    """Lookup table of lowercase tokens, built from a DataFrame with ``token`` and one column per attribute.

    A token may appear in multiple rows, as long as each of its attributes is non-null in at most one.
    """

    def __init__(self, words: DataFrame) -> None:
        self._words = words
        self._attributes = words.drop("token").schema

    def entries(self, tokens: Column | str) -> Column:
        """Look up the attributes of each token in an array. Out-of-vocabulary tokens map to null."""
        buckets, num_buckets = self._slots

        def lookup_token(token: Column) -> Column:
            key = F.lower(token)
            return F.get(buckets, F.pmod(F.hash(key), F.lit(num_buckets)))[key]

        return F.transform(tokens, lookup_token)

    @cached_property
    def _slots(self) -> tuple[Column, int]:
        """The vocabulary as a hash table (a constant array of small maps), and its bucket count.

        Spark map lookups are linear scans, so a single map would scan the vocabulary for every token.
        """
        rows = collect_entries(
            self._words.select(F.hash("token"), "token", *self._attributes.names)
        )
        num_buckets = SLOTS_PER_WORD * len(rows) + 1
        buckets = defaultdict(lambda: defaultdict(dict))
        for token_hash, token, *values in rows:
            attributes = zip(self._attributes.names, values)
            buckets[token_hash % num_buckets][token].update(
                (name, v) for name, v in attributes if v is not None
            )
        buckets_json = json.dumps([buckets.get(index) for index in range(num_buckets)])
        schema = f"array<map<string, {self._attributes.simpleString()}>>"
        return F.from_json(F.lit(buckets_json), schema), num_buckets
