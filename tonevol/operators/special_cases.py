"""Extended sentiment rules for idioms, emoji, multi-word modifiers, 'no' and 'least'.

Most special cases become regular vocabulary entries. A known phrase is a single token, and an emoji
is replaced by its description before tokenization, so the base rules apply to both.
"""

import sys
import unicodedata
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.operators.frames import dedup_first, union_by_name
from tonevol.operators.tone import (
    MODIFIER_BOOST,
    NEGATION_FACTOR,
    ToneScorer,
    token_pattern,
)
from tonevol.operators.vocabulary import Vocabulary, collect_entries

# Valences of idioms, whose meaning differs from that of their individual words. These are the
# special cases in VADER (Hutto and Gilbert 2014).
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Phrases that adjust the intensity of the following words, additively or by a multiplier.
PHRASE_MODIFIERS = dict.fromkeys(("just enough", "kind of", "sort of"), -MODIFIER_BOOST)
PHRASE_MULTIPLIERS = {
    "at least": 1.0,
    "never so": 1.25,
    "never this": 1.25,
    "very least": 1.0,
    "without doubt": 1.0,
}
# Words with dedicated rules, mapped to their vocabulary kind.
SPECIAL_WORDS = {"least": "least", "n't": "negator", "no": "no"}

# Captures a symbol (minus trailing variation selectors, skin tones and joiners) or the text between symbols.
EMOJI_OR_TEXT = r"(\p{So}|\P{So}++)[\x{FE0F}\x{200D}\x{1F3FB}-\x{1F3FF}]*+"
# Matches whitespace other than a single space, which is the separator used in phrase entries.
IRREGULAR_WHITESPACE = r"(?! \P{IsWhite_Space})\p{IsWhite_Space}++"
# Matches a word ending in n't, with a straight or curly apostrophe.
CONTRACTED_NEGATION = r"(?i)\b[a-z]+(n)['\x{2019}](t)\b"


def _create_token_df(
    spark: SparkSession, entries: Mapping[str, object], value_col: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"token": list(entries), value_col: list(entries.values())})
    )


def _unicode_names() -> dict[str, str]:
    characters = map(chr, range(sys.maxunicode + 1))
    symbols = (symbol for symbol in characters if unicodedata.category(symbol) == "So")
    return {symbol: unicodedata.name(symbol, "").lower() for symbol in symbols}


def _merge_phrases(overrides: DataFrame | None) -> dict[str, tuple[str, float]]:
    """Map each phrase to its kind and amount, with ``overrides`` taking precedence over built-ins."""
    built_in = {
        "idiom": IDIOMS,
        "shift": PHRASE_MODIFIERS,
        "factor": PHRASE_MULTIPLIERS,
    }
    rows = [
        (phrase, kind, amount)
        for kind, amounts in built_in.items()
        for phrase, amount in amounts.items()
    ]
    if overrides is not None:
        rows += collect_entries(overrides.select("phrase", "kind", "amount"))
    return {phrase: (kind, amount) for phrase, kind, amount in rows}


def _merge_word_lists(*word_lists: DataFrame) -> DataFrame:
    """Union word lists and deduplicate by token, keeping the entry from the earliest list."""
    ranked = (
        words.withColumn("rank", F.lit(rank)) for rank, words in enumerate(word_lists)
    )
    return dedup_first(union_by_name(ranked), ["token"], ["rank"]).drop("rank")


class CompleteToneScorer(ToneScorer):
    """Extends ``ToneScorer`` with the following rules.

    - An idiom is a single token with its own valence, and an emoji is scored as its description.
    - A shift such as 'kind of' acts as a dampener or booster; a factor such as 'never so' is a multiplier.
    - When phrases overlap, the leftmost match takes precedence, then the longest.
    - Any word ending in n't is a negator, but 'without doubt' is not.
    - 'least' negates the next word, except in 'at least' and 'very least'.
    - 'no' negates the next two words, and a third after 'or' or 'nor'. Its own valence is
      ignored when it directly precedes a lexicon word.
    - An all-caps booster or dampener has a stronger effect in mixed-case text.

    ``phrases`` (``phrase``, ``kind``, ``amount``) extends the built-in idioms, shifts and factors.
    ``emoji`` (``emoji``, ``description``) overrides the Unicode names of the emoji it contains.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        modifiers: DataFrame,
        phrases: DataFrame | None = None,
        emoji: DataFrame | None = None,
    ) -> None:
        self._phrases = _merge_phrases(phrases)
        self._token = token_pattern(self._phrases)
        descriptions = _create_token_df(
            lexicon.sparkSession, _unicode_names(), "description"
        )
        if emoji is not None:
            descriptions = _merge_word_lists(
                emoji.select(F.col("emoji").alias("token"), "description"), descriptions
            )
        self._emoji = Vocabulary(descriptions)
        super().__init__(lexicon, modifiers)

    def _word_lists(
        self, lexicon: DataFrame, modifiers: DataFrame
    ) -> Iterable[DataFrame]:
        spark = lexicon.sparkSession
        kinds, amounts = zip(*self._phrases.values())
        phrases = spark.createDataFrame(
            pa.table({"token": [*self._phrases], "kind": kinds, "amount": amounts})
        )
        idioms = phrases.filter("kind = 'idiom'").selectExpr(
            "token", "amount AS valence"
        )
        kind = F.expr(
            "CASE WHEN kind != 'shift' THEN kind WHEN amount < 0 THEN 'dampener' ELSE 'booster' END"
        )
        overrides = _create_token_df(spark, SPECIAL_WORDS, "kind"), phrases.withColumn(
            "kind", kind
        )
        return super()._word_lists(
            _merge_word_lists(idioms, lexicon), _merge_word_lists(*overrides, modifiers)
        )

    def _described(self, text: Column) -> Column:
        """Replace each emoji in the text with its description."""
        segments = F.regexp_extract_all(text, F.lit(EMOJI_OR_TEXT), 1)
        replaced = F.zip_with(
            segments,
            self._emoji.entries(segments),
            lambda segment, entry: F.coalesce(entry.description, segment),
        )
        return F.array_join(replaced, " ")

    def _prepared(self, text: Column) -> Column:
        demojized = F.when(F.octet_length(text) == F.length(text), text).otherwise(
            self._described(text)
        )
        return F.regexp_replace(
            F.regexp_replace(demojized, CONTRACTED_NEGATION, "$1'$2"),
            IRREGULAR_WHITESPACE,
            " ",
        )

    def _own_value(self, valence: Column, position: Column) -> Column:
        is_no = self._entry(position)["kind"] == "no"
        is_negator_only = is_no & self._entry(position + 1)["valence"].isNotNull()
        return F.when(is_negator_only, 0.0).otherwise(
            super()._own_value(valence, position)
        )

    def _modifier_boost(self, position: Column) -> Column:
        base_boost = F.coalesce(
            F.abs(self._entry(position)["amount"]), F.lit(MODIFIER_BOOST)
        )
        return self._capitals_boost(position) + base_boost

    def _modified(self, valence: Column, position: Column, distance: Column) -> Column:
        kind = self._entry(position - distance)["kind"]
        follows_or_nor = F.lower(F.get("_tokens", position - 1)).isin("or", "nor")
        negated_by_no = (kind == "no") & ((distance < 3) | follows_or_nor)
        negated_by_least = (kind == "least") & (distance == 1)
        return (
            F.when(kind.isNull(), valence)
            .when(negated_by_no | negated_by_least, valence * NEGATION_FACTOR)
            .when(
                kind == "factor", valence * self._entry(position - distance)["amount"]
            )
            .otherwise(super()._modified(valence, position, distance))
        )
