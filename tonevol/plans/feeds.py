"""Jobs that parse, validate and aggregate individual raw feeds."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonevol.functions.times import TIME_FORMATS
from tonevol.operators import bar_checks, gaps
from tonevol.operators.frames import union_by_name, add_missing_labels
from tonevol.operators.sampling import cap_rows_per_group
from tonevol.plans.inputs import STUDY_OPTIONS, FeedOptions, raw_feeds
from tonevol.runtime import cached, concurrently, output_folder
from tonevol.settings import BENCHMARK, STUDY_PERIOD, Period
from tonevol.sources import news, posts, word_lists
from tonevol.sources.catalog import Catalog
from tonevol.sources.panel_files import write_table

logger = logging.getLogger(__name__)

TEXT_SOURCES = ("posts", "news")


def validate_price_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Validate the raw bars for all dates and report failures and missing sessions per ticker.

    Valid bars are written unchanged to ``price_bars`` in ``output_dir``, ready for a build. The rest
    are written with their status to ``quarantined_bars``. Neither table may already exist.
    """
    folder = output_folder(spark, output_dir, "bars")
    is_valid = F.col("status") == bar_checks.SOUND
    with cached(
        bar_checks.with_status(Catalog(spark, data_dir).read("price_bars"))
    ) as bars_with_status:
        tables = {
            "price_bars": bars_with_status.filter(is_valid).drop("status"),
            "quarantined_bars": bars_with_status.filter(~is_valid),
        }
        if existing_tables := [
            name for name in tables if Catalog(spark, folder).has(name)
        ]:
            raise FileExistsError(
                f"{folder} already holds {' and '.join(existing_tables)}"
            )
        writes = {
            name: partial(write_table, table, folder, name, "error")
            for name, table in tables.items()
        }
        written_bars = union_by_name(concurrently(spark, writes).values())
    return bar_checks.audit_bars(
        written_bars.fillna({"status": bar_checks.SOUND}), benchmark
    )


def price_features(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each ticker's daily bars with return, two volatility measures, volume change and range."""
    return raw_feeds(spark, data_dir, period).price_features()


def macro_series(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Join the VIX and the 10-year yield on date, without filling gaps."""
    return raw_feeds(spark, data_dir, period).macro_series()


def daily_search_trend(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    options: FeedOptions = STUDY_OPTIONS,
) -> DataFrame:
    """Resample weekly COVID search interest to a daily series with no gaps."""
    return raw_feeds(spark, data_dir, period, options).trend_series()


def daily_fear_greed(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return one validated Fear & Greed Index reading and its band for each day with data."""
    return raw_feeds(spark, data_dir, period).mood_series()


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw news pages into one row per article and requested ticker."""
    return raw_feeds(spark, data_dir).articles()


def news_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of each ticker's fetched pages and articles, to monitor the news service."""
    catalog = Catalog(spark, data_dir)
    return news.audit_pages(catalog.spread("news_pages", catalog.read("news_pages")))


def earliest_articles_per_ticker(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5_000,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return each ticker's earliest ``limit`` articles in the period, simulating a capped fetch."""
    articles = raw_feeds(spark, data_dir).articles().filter(period.on_calendar())
    capped = cap_rows_per_group(
        articles, limit, ["ticker"], ["published_at", "page_id", "item_no"]
    )
    return capped.select(
        "ticker", "position", "page_id", "item_no", "date", "available"
    )


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the dated posts from all candidate feeds to a common schema."""
    return raw_feeds(spark, data_dir).posts()


def ingest_forum_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_forms: Sequence[str] = tuple(TIME_FORMATS),
) -> DataFrame:
    """Parse the forum clients' mixed timestamp formats to UTC and write the posts to a table.

    Posts whose timestamp matches none of the accepted formats are dropped, and their count is logged.
    """
    feed = Catalog(spark, data_dir).read_as_stored(posts.FORUM_FEED)
    observation = Observation()
    parsed_posts = posts.normalize_feed_with_timestamp(
        feed, posts.FORUM_FEED, ["ticker"], time_forms
    ).observe(
        observation,
        F.count("*").alias("posts"),
        F.count_if(F.isnull("date")).alias("rejects"),
    )
    valid_posts = parsed_posts.filter(F.isnotnull("date")).select(
        "feed", "post_id", "ticker", "posted_at", "date", "text"
    )
    written_posts = write_table(
        valid_posts, output_folder(spark, output_dir, "forum"), "ingest_forum_posts"
    )
    logger.info(
        "of %(posts)d forum posts, dropped %(rejects)d with a bad time", observation.get
    )
    return written_posts


def import_lexicon_file(
    spark: SparkSession, data_dir: str, lexicon_file: str | None = None
) -> DataFrame:
    """Merge a tab-separated word list into the scoring lexicon, overriding existing entries.

    The list is read from ``lexicon_file`` if given, otherwise from the ``lexicon_lines`` table.
    """
    catalog = Catalog(spark, data_dir)
    lines = (
        word_lists.read_lines(spark, lexicon_file)
        if lexicon_file
        else catalog.read("lexicon_lines")
    )
    return word_lists.merge_lines(catalog.read("lexicon"), lines)


def select_post_source(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the posts in each candidate feed and flag the first with enough posts in the period."""
    return posts.compare_feeds(dict(raw_feeds(spark, data_dir).post_feeds()), period)


def _text_dates(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the ``source`` and ``date`` of every text used in the daily tone series."""
    feeds = raw_feeds(spark, data_dir, period)
    texts = {"news": feeds.articles().filter(period.on_calendar())}
    if selected_feed := posts.first_usable_feed(feeds.post_feeds(), period):
        texts["posts"] = feeds.normalized(*selected_feed).filter(period.contains())
    return union_by_name(
        df.select(F.lit(source).alias("source"), "date") for source, df in texts.items()
    )


def source_volume(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute text counts and date coverage for the news and the selected post feed."""
    text_dates = _text_dates(spark, data_dir, period)
    volumes = text_dates.groupBy("source").agg(
        F.count("*").alias("total"),
        (F.count("*") / period.calendar_days).alias("mean_per_day"),
        F.count_distinct("date").alias("covered_days"),
    )
    return add_missing_labels(volumes, "source", TEXT_SOURCES).fillna(0)


def source_silences(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find the date gaps in news or post coverage, where that source's tone is forward-filled."""
    return gaps.find_source_gaps(
        _text_dates(spark, data_dir, period), TEXT_SOURCES, period
    )
