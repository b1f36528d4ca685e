"""Score the toxicity of documents by the abusive clauses that they contain.

A vocabulary maps words to roles, and the grammar classifies each clause with an insult, an epithet
or a threat as aimed, unaimed, literal, negated or reported. Logistic regression turns a document's
totals for each match kind into a probability. Training extends the built-in English vocabulary with
insults in any language, and fits the coefficients with regularization towards their defaults.
"""

import heapq
import math
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.llm import abuse_grammar as roles
from tonevol.llm.abuse_grammar import (
    HEADS,
    INSULT,
    KINDS,
    OTHER,
    Transducer,
    abuse_grammar,
)
from tonevol.llm.additive_model import sigmoid
from tonevol.llm.batches import apply_text_udf
from tonevol.llm.partitioning import saved

# Common English words and punctuation, grouped by their role in a clause.
SEED_WORDS = {
    roles.INSULT: (
        "asshole bastard bitch coward cretin dumb idiot idiotic idiots imbecile liar loser losers moron "
        "morons pathetic scum scumbag stupid"
    ),
    roles.EPITHET: "clown clowns creep disgusting fool freak garbage jerk pig trash ugly vermin worthless",
    roles.THREAT: "choke destroy hurt kill lynch murder punch shoot slaughter stab strangle torture",
    roles.INTENT: "going gonna i'll shall should wanna want we'll will",
    roles.SUBJECT: "he he's she she's they they're you you're",
    roles.PERSON: "her him them your yourself yourselves",
    roles.LINK: (
        "a absolute all always an are be being big bunch complete is just like little look looks of piece "
        "really so still such total utter very was were"
    ),
    roles.NEGATION: "ain't aren't didn't doesn't don't hardly isn't never nobody not wasn't won't wouldn't",
    roles.REPORT: "alleged called calls claimed claims quoted reported said says shouted told tweeted wrote",
    roles.QUOTE: '" “ ” « »',
    roles.PAUSE: ", : but",
}
SEED_VOCABULARY = {
    word: (role, 1.0) for role, words in SEED_WORDS.items() for word in words.split()
}

# Coefficients of the untrained model. The "stray" features combine unaimed and literal matches.
DEFAULT_COEFFICIENTS = {
    "intercept": -5.0,
    "aimed": 11.0,
    "stray": 4.0,
    "stray_density": 2.0,
    "literal": -2.0,
    "negated": 0.5,
    "reported": 0.5,
}
# Added to the word count when computing density, so that one word cannot dominate a short text.
SMOOTHING_WORDS = 200
# Labels of pseudo-examples: short texts with a single match of one kind. Each is added to the training
# sample with weight PRIOR_EXAMPLES, so the prior holds unless the labels contradict it.
PRIOR_LABELS = {roles.AIMED: 1, roles.LITERAL: 0, roles.NEGATED: 0, roles.REPORTED: 0}
PRIOR_EXAMPLES = 20
RIDGE_PENALTY = 0.3
FIT_ITERATIONS = 200

# The prior odds that a word is an insult, and the rate at which clean documents use a typical
# insult, relative to toxic ones.
UNKNOWN_WORD_ODDS, SEED_WORD_ODDS = 0.002, 50.0
CLEAN_USAGE_RATE = 0.01
MIN_STRENGTH = 0.05
# Near-duplicate examples are detected with a bottom-k MinHash sketch of their shingles.
SKETCH_HASHES, SHINGLE_WORDS = 15, 5

_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[,:\"“”«»]")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\r\n]+")
_CLAUSES_SCHEMA = f"array<struct<start: long, end: long, {', '.join(f'{kind}: double' for kind in KINDS)}>>"


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def _distinct_tokens(data: bytes) -> list[str]:
    return list(set(_tokenize(data.decode(errors="replace"))))


def _build_features(word_count: int, totals: Iterable[float]) -> list[float]:
    """Build a text's feature vector from its word count and total match weight of each kind."""
    aimed, unaimed, literal, negated, reported = totals
    untargeted = unaimed + literal
    density = 100 * untargeted / (word_count + SMOOTHING_WORDS)
    return [
        1.0,
        *map(math.log1p, (aimed, untargeted, density, literal, negated, reported)),
    ]


@dataclass
class ToxicityModel:
    """A vocabulary of (role, strength) by word, a grammar, and logistic coefficients (``curve``)."""

    vocabulary: dict[str, tuple[str, float]] = field(
        default_factory=SEED_VOCABULARY.copy
    )
    curve: dict[str, float] = field(default_factory=DEFAULT_COEFFICIENTS.copy)
    grammar: Transducer = field(default_factory=abuse_grammar)

    def __post_init__(self) -> None:
        self._heads = {
            word for word, (role, _) in self.vocabulary.items() if role in HEADS
        }

    def analyse(self, data: bytes) -> tuple[list[float], list[tuple]]:
        """Return a text's features, and each matched clause's character range and weights by kind."""
        word_count = 0
        totals = np.zeros(len(KINDS))
        matches = []
        for clause in _CLAUSE_PATTERN.finditer(data.decode(errors="replace")):
            tokens = _tokenize(clause[0])
            word_count += len(tokens)
            if not self._heads.isdisjoint(tokens):
                weights = self.grammar.weigh(
                    self.vocabulary.get(token, (OTHER, 1.0)) for token in tokens
                )
                if any(weights):
                    matches.append((*clause.span(), *weights))
                    totals += weights
        return _build_features(word_count, totals), matches

    def judge(self, data: bytes) -> tuple[float, list[tuple]]:
        """Return the probability that a text is toxic, and its matched clauses."""
        features, matches = self.analyse(data)
        return float(sigmoid(np.dot(features, list(self.curve.values())))), matches


def _minhash_sketch(data: bytes) -> list[int]:
    words = data.lower().split()
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))
    return heapq.nsmallest(SKETCH_HASHES, set(map(zlib.crc32, shingles))) or [
        zlib.crc32(data)
    ]


def _with_example_weights(sample: DataFrame) -> DataFrame:
    """Compute a ``weight`` per example so that a group of near-duplicates sums to about 1.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as an insult.
    """
    hashes = F.explode(
        apply_text_udf(_minhash_sketch, "array<long>", F.col("text"))
    ).alias("hash")
    example_count = F.count("*").over(Window.partitionBy("hash", "label"))
    hash_counts = sample.select("example", "label", hashes).withColumn(
        "users", example_count
    )
    return saved(
        hash_counts.groupBy("example", "label").agg(
            (1 / F.median("users")).alias("weight")
        )
    )


def _learn_insults(weighted_df: DataFrame) -> dict[str, float]:
    """Estimate each word's probability of being an insult from its weighted document frequency per class.

    Every word with enough evidence is returned; the result size is not capped.
    """
    toxic_freq, clean_freq = (
        F.sum(F.col("weight") * (F.col("label") == c).cast("int")) for c in (1, 0)
    )
    toxic_total, clean_total = (
        1 + (total or 0) for total in weighted_df.agg(toxic_freq, clean_freq).first()
    )
    # How much more likely a text with an insult is to be toxic than one with an ordinary word.
    lift = (toxic_total + clean_total) / (toxic_total + CLEAN_USAGE_RATE * clean_total)
    words = F.explode(
        apply_text_udf(_distinct_tokens, "array<string>", F.col("text"))
    ).alias("word")

    is_seed = F.col("word").isin(SEED_WORDS[INSULT].split())
    prior = F.log(F.when(is_seed, SEED_WORD_ODDS).otherwise(UNKNOWN_WORD_ODDS))
    log_odds = (
        prior
        + (toxic_freq + clean_freq) * math.log(lift)
        + clean_freq * math.log(CLEAN_USAGE_RATE)
    )
    # Round so that the result does not depend on floating-point summation order.
    strength = F.round((1 + F.tanh(log_odds / 2)) / 2, 6).alias("strength")
    word_scores = (
        weighted_df.select("label", "weight", words).groupBy("word").agg(strength)
    )
    return dict(
        word_scores.filter(is_seed | (F.col("strength") >= MIN_STRENGTH)).collect()
    )


def _fit_logistic_regression(
    features: list[list[float]], labels: list[int], weights: list[float]
) -> dict[str, float]:
    """Fit coefficients regularized towards the defaults, using bound optimization to avoid overshooting."""
    prior_features = [
        _build_features(0, [kind == prior_kind for kind in KINDS])
        for prior_kind in PRIOR_LABELS
    ]
    design = np.array([*features, *prior_features])
    targets = np.array([*labels, *PRIOR_LABELS.values()])
    weighted_design = design.T * [*weights, *[PRIOR_EXAMPLES] * len(PRIOR_LABELS)]
    default_coefs = np.array(list(DEFAULT_COEFFICIENTS.values()))
    coefs = default_coefs.copy()
    for _ in range(FIT_ITERATIONS):
        log_odds = design @ coefs
        gradient = weighted_design @ (targets - sigmoid(log_odds)) - RIDGE_PENALTY * (
            coefs - default_coefs
        )
        # The tightest quadratic bound of the loss (Jaakkola and Jordan, 2000).
        abs_log_odds = np.maximum(np.abs(log_odds), 1e-6)
        curvature = (
            weighted_design * (np.tanh(abs_log_odds / 2) / (2 * abs_log_odds)) @ design
        )
        coefs += np.linalg.solve(
            curvature + RIDGE_PENALTY * np.eye(len(coefs)), gradient
        )
    return dict(zip(DEFAULT_COEFFICIENTS, coefs.tolist()))


def fit_toxicity_model(sample: DataFrame) -> ToxicityModel:
    """Learn insults and regression coefficients from the output of ``sample_training_data``.

    The sample size bounds the data collected to the driver. With an empty sample, the model uses
    only the built-in words and the prior labels for each match kind.
    """
    weighted_df = sample.join(
        F.broadcast(_with_example_weights(sample)), ["example", "label"]
    )
    vocabulary = dict(SEED_VOCABULARY)
    for word, strength in _learn_insults(weighted_df).items():
        if vocabulary.get(word, (INSULT,))[0] == INSULT:
            vocabulary[word] = (INSULT, strength)
    model = ToxicityModel(vocabulary)
    features = apply_text_udf(
        lambda data: model.analyse(data)[0], "array<double>", F.col("text")
    ).alias("inputs")
    examples = (
        weighted_df.select("example", features, "label", "weight")
        .toArrow()
        .sort_by("example")
        .to_pydict()
    )
    return replace(
        model,
        curve=_fit_logistic_regression(
            examples["inputs"], examples["label"], examples["weight"]
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``clauses``.

    Each clause has ``start`` and ``end`` character offsets and a weight for each match kind. Null
    and empty texts have no clauses and score the same as any text without a match. Texts are scored
    independently and in full, without a shuffle, so duplicates, ties, null ids and other columns do
    not affect the scores. Empty input produces empty output.
    """
    prediction = apply_text_udf(
        model.judge, f"struct<score: double, clauses: {_CLAUSES_SCHEMA}>", F.col("text")
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
