"""Column expressions that map values to the study's categories and display labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonevol.columns import (
    CALM_REGIME,
    HIGH_TONE,
    LOW_TONE,
    NEUTRAL_TONE,
    STRESS_REGIME,
)
from tonevol.functions.numeric import threshold_band

POLARITY_THRESHOLD = 0.2

# Inclusive upper bounds of the Fear & Greed bands (extreme fear to greed), and each band's value.
FEAR_GREED_THRESHOLDS = (25, 45, 55, 75)
FEAR_GREED_BANDS = (-1.0, -0.5, 0.0, 0.5, 1.0)

# Manually assigned tone labels as (word, numeric code, score).
TONE_LABELS = (("negative", 0, -1.0), ("neutral", 1, 0.0), ("positive", 2, 1.0))


def fear_greed_band(value: Column) -> Column:
    """Bucket the Fear & Greed index (0 to 100) into five bands from -1 to 1."""
    return threshold_band(value, FEAR_GREED_THRESHOLDS, FEAR_GREED_BANDS)


def label_score(word: Column, code: Column) -> Column:
    """Map a manual label to its score, or null if unknown. Words may be lower, title or upper case."""
    return F.coalesce(
        *[
            F.when(
                word.isin(label, label.title(), label.upper()) | (code == label_code),
                score,
            )
            for label, label_code, score in TONE_LABELS
        ]
    )


def tone_class(score: Column, threshold: float = POLARITY_THRESHOLD) -> Column:
    """Classify a score as 'positive' (> threshold), 'negative' (< -threshold) or otherwise 'neutral'."""
    polarity = F.when(score > threshold, "positive").when(
        score < -threshold, "negative"
    )
    return polarity.otherwise("neutral")


def quantile_group(tone: Column, lower: Column, upper: Column) -> Column:
    """Assign the low, neutral or high tone group. Boundary values fall into the lower group."""
    return (
        F.when(tone <= lower, LOW_TONE)
        .when(tone <= upper, NEUTRAL_TONE)
        .when(tone > upper, HIGH_TONE)
    )


def market_regime(vix: Column, median: Column) -> Column:
    """Return the stress regime if VIX is strictly above its median, otherwise the calm regime."""
    return F.when(vix > median, STRESS_REGIME).otherwise(CALM_REGIME)


def missing_flags(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that are null, or 'none'."""
    null_columns = F.concat_ws(",", *[F.when(F.isnull(name), name) for name in columns])
    return F.when(null_columns == "", "none").otherwise(null_columns)


def display_name(column_name: Column) -> Column:
    """Format a column name as a heading: ``fear_greed_value`` becomes ``Fear Greed Value``."""
    return F.initcap(F.translate(column_name, "_", " "))
