"""Feature table and train/test split for predicting whether a ticker's volatility rises the next day."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.columns import FEATURES, KEY_COLUMNS, MARKET_FEATURES
from tonevol.operators.frames import get_existing_columns
from tonevol.operators.ranking import with_running_totals
from tonevol.operators.series import ticker_date_window
from tonevol.runtime import materialize

LABEL = "vol_up"
TRAIN_SHARE = Fraction(4, 5)


def build_feature_table(
    panel_df: DataFrame, drop_unlabelled: bool = False
) -> DataFrame:
    """Label a clean panel and drop rows with a missing value in any available feature.

    This ensures both models use the same rows. A ticker's last row has no next day, so it is
    labelled 0 unless ``drop_unlabelled`` is set.
    """
    vol_up = (
        F.lead("parkinson_vol").over(ticker_date_window()) > F.col("parkinson_vol")
    ).cast("int")
    label = vol_up if drop_unlabelled else F.coalesce(vol_up, F.lit(0))
    feature_exprs = [
        f"double({name}) AS {name}" for name in get_existing_columns(panel_df, FEATURES)
    ]
    return (
        panel_df.withColumn(LABEL, label)
        .selectExpr(*KEY_COLUMNS, *feature_exprs, LABEL)
        .dropna()
    )


def get_model_features(df: DataFrame) -> dict[str, list[str]]:
    """Return the available feature columns for the market-only model A and the full model B."""
    return {
        "A": get_existing_columns(df, MARKET_FEATURES),
        "B": get_existing_columns(df, FEATURES),
    }


def summarise_daily_splits(
    df: DataFrame, train_fraction: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Return each date's row count ``n``, positive label count ``n_up`` and ``split`` (train or test).

    The last training date is that of the row at the ``train_fraction`` quantile, ordered by date.
    """
    daily_df = df.groupBy("date").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("n_up")
    )
    cumulative_df = with_running_totals(daily_df, [], "date", ["n"], small_groups=True)
    scaled_n_before = F.col("n_before") * train_fraction.denominator
    is_train = scaled_n_before <= (F.col("n_total") - 1) * train_fraction.numerator
    split = F.when(is_train, "train").otherwise("test")
    return cumulative_df.select("date", "n", "n_up", split.alias("split"))


def find_training_cutoff(
    df: DataFrame, train_fraction: Fraction = TRAIN_SHARE
) -> date | None:
    """Return the last training date, or None for an empty table."""
    train_dates_df = summarise_daily_splits(df, train_fraction).filter(
        F.col("split") == "train"
    )
    return train_dates_df.agg(F.max("date")).first()[0]


def split_at_cutoff(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Add ``split``: train up to and including the cutoff, test after it."""
    return df.withColumn(
        "split", F.when(F.col("date") <= cutoff, "train").otherwise("test")
    )


def split_by_date(df: DataFrame, train_fraction: Fraction = TRAIN_SHARE) -> DataFrame:
    """Checkpoint the feature table, find its training cutoff and add ``split``."""
    checkpointed_df = materialize(df)
    return split_at_cutoff(
        checkpointed_df, find_training_cutoff(checkpointed_df, train_fraction)
    )


def majority_accuracy(positive_rate: Column) -> Column:
    """Return the baseline accuracy of always predicting the majority class."""
    return F.greatest(positive_rate, 1 - positive_rate)


@dataclass(frozen=True)
class SplitSizes:
    """Train and test row counts, and whether both splits contain both classes."""

    train: int
    test: int
    have_both_classes: bool

    def columns(self) -> list[Column]:
        """Return the row counts as the literal columns ``n_train`` and ``n_test``."""
        return [F.expr(f"{self.train}L AS n_train"), F.expr(f"{self.test}L AS n_test")]


def split_sizes(df: DataFrame) -> SplitSizes:
    """Count the rows in each ``split`` of a feature table."""
    class_counts = df.groupBy("split", LABEL).count().collect()
    n_train, n_test = (
        sum(n for split, _, n in class_counts if split == name)
        for name in ("train", "test")
    )
    return SplitSizes(n_train, n_test, have_both_classes=len(class_counts) == 4)
