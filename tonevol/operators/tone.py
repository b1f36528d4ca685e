"""Rule-based sentiment scoring of text, based on VADER (Hutto and Gilbert 2014).

Scoring is a chain of array expressions over each text's tokens. It requires no shuffle or
Python worker, and works unchanged on streaming DataFrames.
"""

import re
from collections.abc import Iterable
from functools import cached_property
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.functions.labels import POLARITY_THRESHOLD, label_score
from tonevol.functions.numeric import fast_round
from tonevol.operators.frames import evaluate_once, union_by_name
from tonevol.operators.vocabulary import Vocabulary

# VADER's empirical constants, in units of valence.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALISATION_ALPHA = 15
CONTRAST_WORD = "but"

SCORE_DECIMALS = 4
SUM_DECIMALS = 9

_NON_SPACE_CHAR = r"\P{IsWhite_Space}"
_TOKEN_EDGE_CHAR = r"[^\p{Punct}\p{IsWhite_Space}]"


def _build_trie_pattern(phrases: list[str]) -> str:
    """Build a trie regex from sorted, distinct phrases that prefers the longest match.

    Shared prefixes are matched once, so the cost is about the same for ten phrases as for 100,000.
    """
    if len(phrases) < 2:
        return re.escape("".join(phrases))
    prefix = commonprefix(phrases)
    suffixes = [phrase[len(prefix) :] for phrase in phrases]
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(suffixes, lambda suffix: suffix[:1])
    ]
    # An empty suffix sorts first but must be tried last.
    return f"{re.escape(prefix)}(?:{'|'.join(reversed(branches))})"


def token_pattern(phrases: Iterable[str] = ()) -> str:
    """Build a regex whose first group captures a token: the longest matching phrase or a non-whitespace run.

    Surrounding punctuation is stripped only if at least three characters remain, which preserves emoticons.
    """
    alternatives = [
        rf"{_TOKEN_EDGE_CHAR}{_NON_SPACE_CHAR}+{_TOKEN_EDGE_CHAR}",
        rf"{_NON_SPACE_CHAR}+",
    ]
    if phrase_pattern := _build_trie_pattern(
        sorted({phrase.lower() for phrase in phrases})
    ):
        alternatives.insert(
            0, rf"(?iu:{phrase_pattern})(?=\p{{Punct}}*+(?!{_NON_SPACE_CHAR}))"
        )
    lookahead = rf"{_NON_SPACE_CHAR}{{2,}}{_TOKEN_EDGE_CHAR}" + (
        f"|{alternatives[0]}" if phrase_pattern else ""
    )
    return rf"(?:\p{{Punct}}++(?={lookahead}))?({'|'.join(alternatives)})\p{{Punct}}*+"


def _count_occurrences(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _punctuation_boost(text: Column) -> Column:
    exclamation_count = F.least(_count_occurrences(text, "!"), F.lit(MAX_EXCLAMATIONS))
    question_count = _count_occurrences(text, "?")
    question_boost = F.when(question_count < 2, 0.0).when(
        question_count < 4, question_count * QUESTION_BOOST
    )
    return exclamation_count * EXCLAMATION_BOOST + question_boost.otherwise(
        MANY_QUESTIONS_BOOST
    )


def _is_all_caps(token: Column) -> Column:
    return (token == F.upper(token)) & (token != F.lower(token))


def _boost_magnitude(value: Column, amount: Column | float) -> Column:
    """Shift ``value`` away from zero by ``amount``."""
    return value + F.signum(value) * amount


class ToneScorer:
    """Scores text sentiment from -1 to 1 using a lexicon and rules for emphasis, negation and contrast.

    ``lexicon`` has columns ``token`` and ``valence``; ``modifiers`` has ``token`` and ``kind``
    (booster, dampener or negator). Subclasses extend the rules by overriding the protected methods.
    """

    _token = token_pattern()

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame) -> None:
        word_lists = self._word_lists(
            lexicon.select("token", "valence"), modifiers.select("token", "kind")
        )
        self._vocabulary = Vocabulary(union_by_name(word_lists))

    def score(
        self, df: DataFrame, text: Column, output_col: str = "score"
    ) -> DataFrame:
        """Add the sentiment score of ``text``. Text that is null or has no lexicon matches scores 0."""
        return self._worked(df, text).select(
            *df.columns, evaluate_once(F.col("_score")).alias(output_col)
        )

    def explain(
        self, df: DataFrame, text: Column, output_col: str = "matches"
    ) -> DataFrame:
        """Add an array of the lexicon matches in ``text``, each with its ``token`` and ``share`` of the score.

        Shares are proportional to valence after emphasis, negation and contrast, and sum to the score.
        If the score is 0, all shares are 0. Null text yields an empty array.
        """
        scale_factor = F.when(
            F.col("_score") != 0, F.col("_score") / F.col("_total")
        ).otherwise(0.0)

        def build_match(valence: Column, position: Column) -> Column:
            token = F.lower(F.get("_tokens", position))
            share = valence * scale_factor + 0.0
            in_lexicon = self._entry(position)["valence"].isNotNull()
            return F.when(
                in_lexicon, F.struct(token.alias("token"), share.alias("share"))
            )

        matches = F.coalesce(
            F.array_compact(F.transform("_values", build_match)), F.array()
        )
        return self._worked(df, text).select(
            *df.columns, evaluate_once(matches).alias(output_col)
        )

    def _worked(self, df: DataFrame, text: Column) -> DataFrame:
        """Tokenize ``text`` and add all intermediate scoring columns."""
        tokens = F.regexp_extract_all(
            self._prepared(F.col("_text")), F.lit(self._token), 1
        )
        tokenized = df.withColumn("_text", text).withColumn("_tokens", tokens)
        result = tokenized.withColumn("_entries", self._vocabulary.entries("_tokens"))
        for step in self._steps:
            result = result.withColumns(step)
        return result

    @cached_property
    def _steps(self) -> list[dict[str, Column]]:
        """Ordered column expressions that derive the score from ``_tokens`` and ``_entries``."""
        context_cols = {
            "_contrast_at": F.array_position("_entries.is_contrast", True) - 1,
            "_mixed_case": F.exists("_tokens", lambda token: ~_is_all_caps(token)),
        }
        raw_score = F.col("_strength")
        score = fast_round(
            raw_score / F.sqrt(raw_score * raw_score + NORMALISATION_ALPHA),
            SCORE_DECIMALS,
        )
        return [
            context_cols,
            {"_values": F.transform("_entries.valence", self._word_value)},
            {
                "_total": F.aggregate(
                    "_values", F.lit(0.0), lambda acc, value: acc + value
                )
            },
            {"_sum": fast_round(F.col("_total"), SUM_DECIMALS)},
            {
                "_strength": _boost_magnitude(
                    F.col("_sum"), _punctuation_boost(F.col("_text"))
                )
            },
            {"_score": F.coalesce(score, F.lit(0.0))},
        ]

    def _word_lists(
        self, lexicon: DataFrame, modifiers: DataFrame
    ) -> Iterable[DataFrame]:
        contrast = lexicon.sparkSession.range(1, numPartitions=1).select(
            F.lit(CONTRAST_WORD).alias("token"), F.lit(True).alias("is_contrast")
        )
        return lexicon, modifiers, contrast

    def _prepared(self, text: Column) -> Column:
        """Preprocess the text before tokenization. No-op by default."""
        return text

    @staticmethod
    def _entry(position: Column) -> Column:
        return F.get("_entries", position)

    @staticmethod
    def _capitals_boost(position: Column) -> Column:
        """Return the emphasis boost for an all-caps token in mixed-case text, otherwise 0."""
        has_caps_emphasis = F.col("_mixed_case") & _is_all_caps(
            F.get("_tokens", position)
        )
        return F.when(has_caps_emphasis, CAPITALS_BOOST).otherwise(0.0)

    def _own_value(self, valence: Column, position: Column) -> Column:
        """Return a lexicon word's valence with any all-caps boost, before applying preceding modifiers."""
        return _boost_magnitude(valence, self._capitals_boost(position))

    def _modifier_boost(self, position: Column) -> Column:
        """Return how much the booster or dampener at ``position`` shifts the next word's valence."""
        return F.lit(MODIFIER_BOOST)

    def _modified(self, valence: Column, position: Column, distance: Column) -> Column:
        """Adjust a word's valence for any modifier ``distance`` tokens before it."""
        kind = self._entry(position - distance)["kind"]
        weight = F.element_at(F.lit(list(DISTANCE_WEIGHTS)), distance)
        shift = self._modifier_boost(position - distance) * weight
        return (
            F.when(kind.isNull(), valence)
            .when(kind == "negator", valence * NEGATION_FACTOR)
            .when(kind == "booster", _boost_magnitude(valence, shift))
            .when(kind == "dampener", _boost_magnitude(valence, -shift))
            .otherwise(valence)
        )

    def _word_value(self, valence: Column, position: Column) -> Column:
        adjusted_valence = F.aggregate(
            F.sequence(F.lit(1), F.lit(len(DISTANCE_WEIGHTS))),
            self._own_value(valence, position),
            lambda acc, distance: self._modified(acc, position, distance),
        )
        contrast_position = F.col("_contrast_at")
        contrast_weight = (
            F.when((contrast_position < 0) | (position == contrast_position), 1.0)
            .when(position < contrast_position, BEFORE_CONTRAST)
            .otherwise(AFTER_CONTRAST)
        )
        return F.when(valence.isNull(), 0.0).otherwise(
            adjusted_valence * contrast_weight
        )


def add_polarity_flags(
    scored_df: DataFrame, threshold: float = POLARITY_THRESHOLD
) -> DataFrame:
    """Add the 0/1 flags ``is_pos`` (score > threshold) and ``is_neg`` (score < -threshold)."""
    score = F.col("score")
    flags = {"is_pos": score > threshold, "is_neg": score < -threshold}
    return scored_df.withColumns(
        {name: flag.cast("int") for name, flag in flags.items()}
    )


def article_text() -> Column:
    """Concatenate the title and description of a parsed article."""
    return F.concat_ws(" ", "title", "description")


def score_articles(articles: DataFrame, scorer: ToneScorer) -> DataFrame:
    """Add sentiment scores and polarity flags to parsed articles."""
    return add_polarity_flags(scorer.score(articles, article_text()))


def given_score() -> Column:
    """Return the score for a normalized post's manual label, or null if the label is missing or unknown."""
    return label_score(F.col("label_word"), F.col("label_code"))


def score_posts(posts: DataFrame, scorer: ToneScorer) -> DataFrame:
    """Score normalized posts by label, scoring the text only if the label is missing or unknown."""
    manual_score = F.col("_given")
    scored_df = scorer.score(
        posts.withColumn("_given", given_score()),
        F.when(manual_score.isNull(), F.col("text")),
    )
    score_cols = {
        "score": F.coalesce(manual_score, "score"),
        "scored_by": F.when(manual_score.isNull(), "text").otherwise("label"),
    }
    return add_polarity_flags(scored_df.withColumns(score_cols).drop("_given"))
