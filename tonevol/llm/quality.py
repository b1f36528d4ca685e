"""Score document quality with an additive model over surface-level text features.

The features are language-independent. The model is trained on a bounded sample; scoring takes a single
pass over the documents and needs no shuffle.
"""

import math
import operator
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.additive_model import (
    AdditiveModel,
    AdditiveSettings,
    fit_additive_model,
)
from tonevol.llm.batches import each, apply_text_udf, encode_utf8

CHARACTER_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "punctuation",
    "exclamations",
    "symbols",
)
FEATURES = (
    *CHARACTER_CLASSES,
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)

_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"
_SENTENCE_ENDS = tuple('.?!"”。')


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    class_matches = {
        "capitals": category == "Lu",
        "letters": category[0] in "LM",
        "digits": category[0] == "N",
        "spaces": character.isspace(),
        "punctuation": character in _PUNCTUATION,
        "exclamations": character == "!",
    }
    return CHARACTER_CLASSES.index(
        next((name for name, is_match in class_matches.items() if is_match), "symbols")
    )


# Code points beyond the Basic Multilingual Plane (mostly emoji) are clipped to the last entry and count as symbols.
_CHARACTER_KIND_LOOKUP = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)


def measure(data: bytes) -> list[float]:
    """Extract ``FEATURES`` from the full text. Most are fractions of its characters, words or lines."""
    text = data.decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        _CHARACTER_KIND_LOOKUP.take(code_points, mode="clip"),
        minlength=len(CHARACTER_CLASSES),
    )
    words = text.split()
    word_frequencies = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    return [
        *(class_counts / max(len(text), 1)).tolist(),
        len(words),
        (len(text) - int(class_counts[CHARACTER_CLASSES.index("spaces")])) / word_count,
        len(word_frequencies) / word_count,
        max(word_frequencies.values(), default=0) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        len(words) / line_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / line_count,
    ]


def _to_feature_matrix(feature_vectors: list[list[float]]) -> np.ndarray:
    return np.array(feature_vectors, float).reshape(-1, len(FEATURES))


def fit_quality_model(
    sample: DataFrame, settings: AdditiveSettings = AdditiveSettings()
) -> AdditiveModel:
    """Fit a model to the output of ``sample_training_data``, collecting features instead of text to the driver."""
    features = apply_text_udf(measure, "array<double>", F.col("text")).alias("measures")
    examples = sample.select("example", "label", features).toArrow().sort_by("example")
    feature_matrix = _to_feature_matrix(examples["measures"].to_pylist())
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), settings)


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Return the probability that a text is high quality. Null text is treated as empty.

    The score is computed from the full text alone, so duplicate rows, null IDs and other columns
    do not affect it. A model trained on an empty sample scores every text 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                _to_feature_matrix([measure(data) for data in each(texts)])
            )
        )

    return score(encode_utf8(text))


def build_lookup_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return the model's lookup tables, with the ``log_odds`` contribution of each bin of ``features``."""
    rows = []
    for term in model.terms:
        bounds = [[-math.inf, *edges.tolist(), math.inf] for edges in term.edges]
        for bin_indices, log_odds in np.ndenumerate(term.table):
            lower, upper = (
                [axis[i + offset] for axis, i in zip(bounds, bin_indices)]
                for offset in (0, 1)
            )
            rows.append(
                (
                    [FEATURES[feature] for feature in term.features],
                    lower,
                    upper,
                    float(log_odds),
                )
            )
    schema = "features array<string>, above array<double>, up_to array<double>, log_odds double"
    return spark.createDataFrame(rows, schema)
