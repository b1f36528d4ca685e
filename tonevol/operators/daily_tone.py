"""Aggregate scored texts into daily tone metrics.

Texts are first reduced to additive *totals*, which can be merged across tickers, days or batches.
Scores have four decimals and are summed as scaled integers, so a daily mean is bit-for-bit identical
regardless of row order or partitioning. Downstream steps rank and group days by that mean.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.operators.series import densify_daily
from tonevol.operators.tone import SCORE_DECIMALS
from tonevol.settings import Period

TOTAL_COLUMNS = ("n", "ticks", "squared_ticks", "positives", "negatives")
TICKS_PER_UNIT = 10**SCORE_DECIMALS

# Map each daily metric to its panel column name.
NEWS_COLUMNS = {
    "sentiment_mean": "polygon_sentiment_mean",
    "positive_pct": "polygon_positive_pct",
    "negative_pct": "polygon_negative_pct",
    "n": "polygon_article_count",
}
POST_COLUMNS = {
    "sentiment_mean": "twitter_sentiment_mean",
    "sentiment_std": "twitter_sentiment_std",
    "positive_pct": "twitter_positive_pct",
    "negative_pct": "twitter_negative_pct",
    "n": "twitter_tweet_count",
}


def aggregate_tone(
    scored_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate scored and flagged texts into additive totals per group, plus any ``extra_aggs``."""
    ticks = F.rint(F.col("score") * TICKS_PER_UNIT)
    return scored_df.groupBy(*by).agg(
        F.count("score").alias("n"),
        F.sum(ticks.cast("bigint")).alias("ticks"),
        F.sum(ticks * ticks).alias("squared_ticks"),
        F.sum("is_pos").alias("positives"),
        F.sum("is_neg").alias("negatives"),
        *extra_aggs,
    )


def merge_totals(
    totals_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll totals up into coarser groups, plus any ``extra_aggs``."""
    return totals_df.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS], *extra_aggs
    )


def with_tone_metrics(totals_df: DataFrame) -> DataFrame:
    """Add the score mean and standard deviation, and the fractions of positive and negative texts."""
    n, ticks = F.col("n"), F.col("ticks")
    mean = F.try_divide(ticks, n)
    centred_sum_squares = F.greatest(F.col("squared_ticks") - ticks * mean, F.lit(0.0))
    return totals_df.withColumns(
        {
            "sentiment_mean": mean / TICKS_PER_UNIT,
            "sentiment_std": F.sqrt(F.try_divide(centred_sum_squares, n - 1))
            / TICKS_PER_UNIT,
            "positive_pct": F.try_divide("positives", n),
            "negative_pct": F.try_divide("negatives", n),
        }
    )


def _fill_date_gaps(
    totals_df: DataFrame,
    column_map: Mapping[str, str],
    period: Period,
    max_fill_days: int | None,
) -> DataFrame:
    daily_df = (
        with_tone_metrics(totals_df)
        .select("date", *column_map)
        .withColumnsRenamed(column_map)
    )
    ffill_columns = [name for metric, name in column_map.items() if metric != "n"]
    return densify_daily(
        daily_df,
        period,
        carry=ffill_columns,
        zero=[column_map["n"]],
        limit=max_fill_days,
    )


def news_series(
    totals_df: DataFrame, period: Period, max_fill_days: int | None = None
) -> DataFrame:
    """Build the panel's news columns for every calendar day from daily article totals."""
    return _fill_date_gaps(totals_df, NEWS_COLUMNS, period, max_fill_days)


def post_series(
    totals_df: DataFrame, period: Period, feed: str, max_fill_days: int | None = None
) -> DataFrame:
    """Build the panel's post columns for every calendar day from one feed's daily totals."""
    series_df = _fill_date_gaps(totals_df, POST_COLUMNS, period, max_fill_days)
    return series_df.withColumn("twitter_source", F.lit(feed))
