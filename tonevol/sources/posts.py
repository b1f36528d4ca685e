"""Normalize social post feeds with differing column names, labels and timestamp formats."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from types import UnionType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

from tonevol.functions.times import parse_instant, utc_date
from tonevol.operators.frames import evaluate_once, get_existing_columns, union_by_name
from tonevol.settings import Period

logger = logging.getLogger(__name__)

# Candidate feeds in priority order, and the minimum number of posts a feed needs in the period.
FEEDS = ("posts", "post_archive")
MIN_POSTS = 100
# An unlabeled feed that is not a candidate for the panel.
FORUM_FEED = "forum_posts"

# Source column aliases, in order of preference.
TIME_COLUMN_ALIASES = (
    "date",
    "created_at",
    "timestamp",
    "Date",
    "created",
    "post_date",
)
TEXT_COLUMN_ALIASES = ("text", "tweet", "content", "body", "message")
LABEL_COLUMN_ALIASES = ("label", "sentiment", "Sentiment", "sentiment_label")


def _find_column(feed: DataFrame, aliases: Sequence[str]) -> str | None:
    return next(iter(get_existing_columns(feed, aliases)), None)


def _parse_post_timestamp(feed: DataFrame, time_forms: Sequence[str] = ()) -> Column:
    """Parse each post's timestamp. All values are null if the feed lacks a time or text column."""
    time_col = _find_column(feed, TIME_COLUMN_ALIASES)
    if time_col is None or _find_column(feed, TEXT_COLUMN_ALIASES) is None:
        return F.lit(None).cast("timestamp")
    if isinstance(feed.schema[time_col].dataType, TimestampType):
        return F.col(time_col)
    return parse_instant(F.col(time_col).cast("string"), time_forms)


def _cast_or_null(
    feed: DataFrame, name: str | None, source_type: type | UnionType, target_type: str
) -> Column:
    """Cast the column to ``target_type`` if it exists and matches ``source_type``, else return null."""
    can_cast = name is not None and isinstance(feed.schema[name].dataType, source_type)
    return (F.col(name) if can_cast else F.lit(None)).try_cast(target_type)


def normalize_feed_with_timestamp(
    feed: DataFrame, name: str, keep: Sequence[str] = (), time_forms: Sequence[str] = ()
) -> DataFrame:
    """Map a feed to ``feed, post_id, date, text, label_word, label_code``, ``keep`` and ``posted_at``.

    Timestamps that match neither ISO 8601 nor a format named in ``time_forms`` produce a null date.
    """
    text_col = _find_column(feed, TEXT_COLUMN_ALIASES)
    label_col = _find_column(feed, LABEL_COLUMN_ALIASES)
    return feed.select(
        F.lit(name).alias("feed"),
        _cast_or_null(feed, feed.columns[0], IntegralType | StringType, "bigint").alias(
            "post_id"
        ),
        evaluate_once(_parse_post_timestamp(feed, time_forms)).alias("date"),
        (F.col(text_col) if text_col else F.lit(None)).cast("string").alias("text"),
        _cast_or_null(feed, label_col, StringType, "string").alias("label_word"),
        _cast_or_null(feed, label_col, IntegralType, "int").alias("label_code"),
        *keep,
    ).withColumns({"date": utc_date(F.col("date")), "posted_at": F.col("date")})


def normalize_feed(
    feed: DataFrame, name: str, keep: Sequence[str] = (), time_forms: Sequence[str] = ()
) -> DataFrame:
    """Apply ``normalize_feed_with_timestamp``, then drop ``posted_at`` and rows with a null date."""
    return (
        normalize_feed_with_timestamp(feed, name, keep, time_forms)
        .filter(F.isnotnull("date"))
        .drop("posted_at")
    )


def first_usable_feed(
    feeds: Iterable[tuple[str, DataFrame]],
    period: Period,
    min_posts: int = MIN_POSTS,
    time_forms: Sequence[str] = (),
) -> tuple[str, DataFrame] | None:
    """Return the first ``(name, feed)`` with ``min_posts`` posts in the period, without scanning further."""
    for name, feed in feeds:
        dates = (
            normalize_feed(feed, name, time_forms=time_forms)
            .filter(period.contains())
            .select("date")
        )
        if len(dates.take(min_posts)) == min_posts:
            return name, feed
        logger.warning(
            "feed %s has fewer than %d usable posts in the period", name, min_posts
        )
    return None


def compare_feeds(
    feeds: Mapping[str, DataFrame], period: Period, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Return one row per candidate feed with its row counts and ``usable`` and ``chosen`` flags."""
    feed_counts = union_by_name(
        feed.select(evaluate_once(_parse_post_timestamp(feed)).alias("instant"))
        .withColumn("date", utc_date(F.col("instant")))
        .agg(
            F.lit(name).alias("feed"),
            F.lit(priority).alias("priority"),
            F.count("*").alias("total_rows"),
            F.count("date").alias("dated_rows"),
            F.count_if(period.contains()).alias("period_rows"),
        )
        for priority, (name, feed) in enumerate(feeds.items(), start=1)
    )
    is_usable = F.col("period_rows") >= min_posts
    running_usable_count = F.count_if(is_usable).over(Window.orderBy("priority"))
    return feed_counts.withColumns(
        {"usable": is_usable, "chosen": is_usable & (running_usable_count == 1)}
    )
