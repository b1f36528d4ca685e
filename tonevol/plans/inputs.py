"""Loaders for the two kinds of job input: raw feeds and a saved panel."""

import logging
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import FEATURES, PANEL_SCHEMA
from tonevol.operators import cleaning, daily_tone, direction, prices, tone
from tonevol.operators.frames import select_existing_columns, union_by_name
from tonevol.operators.panel import NO_FEED
from tonevol.operators.series import null_series
from tonevol.runtime import concurrently, scratch_folder
from tonevol.settings import STUDY_PERIOD, Period
from tonevol.sources import market, news, word_lists
from tonevol.sources.catalog import Catalog
from tonevol.sources.panel_files import (
    select_declared_columns,
    read_panel,
    stored_schema,
    write_table,
)
from tonevol.sources.posts import FEEDS, first_usable_feed, normalize_feed
from tonevol.sources.storage import Location

logger = logging.getLogger(__name__)

PANEL_TABLE = "saved_panel"


@dataclass(frozen=True)
class FeedOptions:
    """Overrides for the study's default feed settings.

    ``unavailable`` lists optional tables to skip, ``rules`` is the text scorer class, and
    ``max_fill_days`` limits how far tone is forward-filled. ``lexicon`` is either a replacement
    DataFrame or the path of a tab-separated word list to merge over the catalog's lexicon.
    ``time_forms`` lists the post timestamp formats accepted in addition to ISO 8601.
    ``chain_trends`` rescales the yearly chunks of search interest to a common scale.
    """

    unavailable: Collection[str] = ()
    rules: type[tone.ToneScorer] = tone.ToneScorer
    max_fill_days: int | None = None
    lexicon: DataFrame | str | None = None
    time_forms: Sequence[str] = ()
    chain_trends: bool = False


STUDY_OPTIONS = FeedOptions()


class RawFeeds:
    """Parses, scores and aggregates a catalog's raw tables into daily series on demand.

    ``tickers`` filters the price bars; the market-wide series always cover all texts. An
    optional table that is missing or marked unavailable produces null columns and a warning.
    """

    def __init__(
        self,
        catalog: Catalog,
        period: Period = STUDY_PERIOD,
        tickers: Sequence[str] | None = None,
        options: FeedOptions = STUDY_OPTIONS,
    ) -> None:
        self.catalog = catalog
        self.period = period
        self.options = options
        self._tickers = tickers

    def available(self, table: str) -> bool:
        """Return whether an optional table is available, logging a warning if not."""
        is_available = table not in self.options.unavailable and self.catalog.has(table)
        if not is_available:
            logger.warning("source %s is unavailable; going on without it", table)
        return is_available

    def _stand_in(self, *prefixes: str) -> DataFrame:
        columns = {
            name: dtype
            for name, dtype in PANEL_SCHEMA.items()
            if name.startswith(prefixes)
        }
        return null_series(self.catalog.spark, self.period, columns)

    @cached_property
    def scorer(self) -> tone.ToneScorer:
        """The text scorer, configured with the catalog's word lists."""
        return self.options.rules(self._lexicon(), self.catalog.read("modifier_words"))

    def _lexicon(self) -> DataFrame:
        override = self.options.lexicon
        if isinstance(override, DataFrame):
            return override
        base_lexicon = self.catalog.read("lexicon")
        if override is None:
            return base_lexicon
        return word_lists.merge_lines(
            base_lexicon, word_lists.read_lines(self.catalog.spark, override)
        )

    def bars(self) -> DataFrame:
        """Return the price bars in the period, including duplicates."""
        return market.select_bars(
            self.catalog.read("price_bars"), self.period, self._tickers
        )

    def price_features(self) -> DataFrame:
        """Return one row of prices and features per ticker and trading day."""
        return prices.price_features(self.bars())

    def articles(self) -> DataFrame:
        """Parse the articles for all dates."""
        return news.parse_articles(
            self.catalog.spread("news_pages", self.catalog.read("news_pages"))
        )

    def scored_articles(self) -> DataFrame:
        """Return the articles for all dates with tone scores and polarity flags."""
        return tone.score_articles(self.articles(), self.scorer)

    def news_totals(self, group_cols: Sequence[str]) -> DataFrame:
        """Aggregate article tone by ``group_cols``, without filtering by date."""
        return daily_tone.aggregate_tone(self.scored_articles(), group_cols)

    def market_news_totals(self) -> DataFrame:
        """Aggregate article tone by date, scoring only articles within the period's calendar.

        A non-empty corpus also produces a sentinel row with a null date, which distinguishes days
        without news from an empty source.
        """

        def compute_daily_totals() -> DataFrame:
            articles = self.articles().filter(self.period.on_calendar())
            return daily_tone.aggregate_tone(
                tone.score_articles(articles, self.scorer), ["date"]
            )

        def build_sentinel_row() -> DataFrame:
            is_empty = news.parse_articles(self.catalog.read("news_pages")).isEmpty()
            return self.catalog.spark.range(
                0 if is_empty else 1, numPartitions=1
            ).select()

        results = concurrently(
            self.catalog.spark,
            {"on calendar": compute_daily_totals, "undated": build_sentinel_row},
        )
        return union_by_name(results.values())

    def post_feeds(
        self, names: Iterable[str] = FEEDS
    ) -> Iterator[tuple[str, DataFrame]]:
        """Lazily read each available post feed as a (name, DataFrame) pair."""
        return (
            (name, self.catalog.read_as_stored(name))
            for name in names
            if self.available(name)
        )

    def posts(
        self, names: Iterable[str] = FEEDS, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the normalized posts for all dates."""
        return union_by_name(
            self.normalized(*feed, keep) for feed in self.post_feeds(names)
        )

    def normalized(
        self, name: str, feed: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Normalize one feed to the common post schema."""
        return normalize_feed(
            self.catalog.spread(name, feed), name, keep, self.options.time_forms
        )

    def post_totals(self, name: str, feed: DataFrame) -> DataFrame:
        """Aggregate tone by date for one feed's posts in the period."""
        period_posts = self.normalized(name, feed).filter(self.period.contains())
        return daily_tone.aggregate_tone(
            tone.score_posts(period_posts, self.scorer), ["date"]
        )

    def mood_entries(self) -> DataFrame:
        """Return the well-formed Fear & Greed Index entries in the period."""
        return market.mood_entries(
            self.catalog.read("fear_greed_payloads"), self.period
        )

    def macro_series(self) -> DataFrame:
        """Return the VIX and the 10-year yield by date."""
        if not self.available("index_closes"):
            return self._stand_in(*market.MACRO_SYMBOLS)
        return market.join_macro(self.catalog.read("index_closes"), self.period)

    def trend_series(self) -> DataFrame:
        """Return search interest for every calendar day."""
        if not self.available("search_trends"):
            return self._stand_in("covid_")
        chunks = self.catalog.read("search_trends")
        if self.options.chain_trends:
            chunks = market.rescale_trend_chunks(chunks)
        return market.search_trend(chunks, self.period)

    def mood_series(self) -> DataFrame:
        """Return the Fear & Greed Index by date."""
        if not self.available("fear_greed_payloads"):
            return self._stand_in("fear_greed_")
        return market.fear_greed_readings(self.mood_entries())

    def news_series(self) -> DataFrame:
        """Return market-wide news tone for every calendar day."""
        if not self.available("news_pages"):
            return self._stand_in("polygon_")
        return daily_tone.news_series(
            self.market_news_totals(), self.period, self.options.max_fill_days
        )

    def post_series(self, candidates: Iterable[str] = FEEDS) -> DataFrame:
        """Return market-wide post tone for every calendar day, from the first usable feed."""
        selected_feed = first_usable_feed(
            self.post_feeds(candidates), self.period, time_forms=self.options.time_forms
        )
        if selected_feed is None:
            return self._stand_in("twitter_").withColumn(
                "twitter_source", F.lit(NO_FEED)
            )
        name, feed = selected_feed
        totals = self.post_totals(name, feed)
        return daily_tone.post_series(
            totals, self.period, name, self.options.max_fill_days
        )


def raw_feeds(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    options: FeedOptions = STUDY_OPTIONS,
) -> RawFeeds:
    """Create a ``RawFeeds`` reader for ``data_dir``."""
    return RawFeeds(Catalog(spark, data_dir), period, options=options)


def read_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel in ``data_dir`` without cleaning it."""
    return read_panel(spark, *Catalog(spark, data_dir).locate(PANEL_TABLE))


@contextmanager
def delivered_and_cleaned(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the raw and cleaned panels, for jobs that scan them multiple times.

    Text formats are parsed once into a temporary Parquet copy whose row ids preserve the input order.
    """
    panel = read_raw_panel(spark, data_dir)
    _, fmt = Catalog(spark, data_dir).locate(PANEL_TABLE)
    if fmt == "parquet":
        yield panel, cleaning.clean_panel(panel)
        return
    temp_dir = Location(spark, scratch_folder(spark, "parsed"))
    try:
        parsed = write_table(cleaning.with_row_id(panel), temp_dir.path, PANEL_TABLE)
        yield parsed.select(*panel.columns), cleaning.clean_panel(parsed)
    finally:
        temp_dir.remove()


def read_panel_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Read the panel as a stream with the same columns as ``read_raw_panel``."""
    catalog = Catalog(spark, data_dir)
    path, fmt = catalog.locate(PANEL_TABLE)
    stream = catalog.read_stream(
        PANEL_TABLE, files_per_batch, stored_schema(spark, path, fmt)
    )
    return select_declared_columns(stream, fmt)


def load_cleaned_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load and clean the panel, optionally selecting only the keys, volatilities and ``columns``."""
    panel = read_raw_panel(spark, data_dir)
    if columns is not None:
        panel = select_existing_columns(
            panel, ["row_id", *cleaning.REQUIRED_COLUMNS, *columns]
        )
    return cleaning.clean_panel(panel)


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the cleaned panel, before the train/test split."""
    return direction.build_feature_table(load_cleaned_panel(spark, data_dir, FEATURES))
