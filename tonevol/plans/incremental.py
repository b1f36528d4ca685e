"""Jobs that incrementally update stored tables by merging batches into them.

Every merge is idempotent and can be safely rerun after a completed or interrupted run.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import (
    OHLCV_COLUMNS,
    KEY_COLUMNS,
    PANEL_SCHEMA,
    PRICE_COLUMNS,
    OHLC_COLUMNS,
)
from tonevol.operators import daily_tone, prices
from tonevol.operators.frames import nullify_non_finite
from tonevol.operators.panel import assemble_panel, merge_market_series
from tonevol.operators.series import calendar_spine
from tonevol.plans.inputs import RawFeeds, raw_feeds
from tonevol.runtime import concurrently, materialize, output_folder
from tonevol.settings import Period
from tonevol.sources import market, schemas
from tonevol.sources.catalog import ArrivalWindowCatalog
from tonevol.sources.posts import FEEDS, MIN_POSTS
from tonevol.sources.storage import Location
from tonevol.sources.stored_tables import KeyedTable, MonthlyTable, distinct_months

# UTC dates on which one batch ends and the next begins.
BATCH_CUTOFFS = (date(2021, 1, 1), date(2025, 7, 1))
LIVE_FEED, *ARCHIVED_FEEDS = FEEDS
# Store bar_id with each row, since a late-arriving bar with a lower id may still replace it.
PRICE_TABLE_SCHEMA = {name: PANEL_SCHEMA[name] for name in PRICE_COLUMNS} | {
    "bar_id": "bigint"
}
TRADING_DAYS_SCHEMA = {"ticker": "string", "date": "date", "days": "bigint"}


class PriceTable(KeyedTable):
    """Price feature table with a small index of trading-day bitmasks per ticker and month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, PRICE_TABLE_SCHEMA, KEY_COLUMNS)
        self._days = KeyedTable(
            spark, f"{folder}/trading_days", TRADING_DAYS_SCHEMA, KEY_COLUMNS
        )

    def receive(self, bars: DataFrame) -> DataFrame:
        """Index the incoming bars' trading days and return the new or changed price rows to upsert.

        Only the affected month partitions are read. The index update is idempotent, so a merge that
        is interrupted before its upsert can be retried.
        """
        incoming_masks = prices.build_trading_day_masks(bars).withColumnRenamed(
            "days", "arriving"
        )
        stored_masks = (
            self._days.read()
            .join(incoming_masks, "ticker", "left_semi")
            .withColumnRenamed("days", "stored")
        )
        months = materialize(
            stored_masks.join(incoming_masks, list(KEY_COLUMNS), "full")
        )
        existing_rows = self._rows_near(months) if self.exists() else self.read()
        merged_masks = months.fillna(0).withColumn(
            "days", F.col("stored").bitwiseOR(F.col("arriving"))
        )
        self._days.upsert(merged_masks.filter("days != stored"))
        return prices.compute_incremental_features(existing_rows, bars)

    def _rows_near(self, months: DataFrame) -> DataFrame:
        # Files are sorted by ticker, so this filter skips most of a partition when few tickers have bars.
        in_range = F.col("ticker").between(
            *months.agg(F.min("ticker"), F.max("ticker")).first()
        )
        return self.read(distinct_months(prices.find_affected_months(months))).filter(
            in_range
        )


class PanelTable(PriceTable):
    """Price table stored with the full panel schema.

    Most non-price columns are the same for every ticker on a date, so an upsert caches, shuffles
    and stages only the price columns. The rest are added at write time.
    """

    def __init__(self, spark: SparkSession, folder: str, days_folder: str) -> None:
        super().__init__(spark, folder)
        self._whole_rows = KeyedTable(spark, folder, PANEL_SCHEMA, KEY_COLUMNS)
        self._market = days_folder

    def read_panel(self) -> DataFrame:
        """Read the table with the full panel schema."""
        self._finish_interrupted_write()
        return self._whole_rows.read()

    def use_days(self, days: DataFrame) -> None:
        """Save the daily market-wide columns to join in subsequent writes."""
        self._finish_interrupted_write()
        days.write.parquet(self._market, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        panel = assemble_panel(df, self._spark.read.parquet(self._market))
        super()._write(panel.sortWithinPartitions("month", *KEY_COLUMNS), mode)


class DailyMarketStore:
    """Daily aggregates of all ingested batches, used to derive the market-wide columns.

    Texts are scored once and only their daily totals are stored, partitioned by batch name. Index
    closes, search trends and archived posts arrive as full snapshots, so each overwrites the last.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def record(self, delivery: str, feeds: RawFeeds) -> None:
        """Write the batch's available sources, overwriting earlier output for the same batch name."""
        partition = f"delivery={quote(delivery, safe='')}"
        outputs = {}
        if feeds.available("index_closes"):
            outputs["macro"] = feeds.macro_series()
        if feeds.available("search_trends"):
            outputs["trend"] = feeds.trend_series()
        if feeds.available("fear_greed_payloads"):
            outputs[f"mood/{partition}"] = market.deduplicate_fear_greed_entries(
                feeds.mood_entries()
            )
        if feeds.available("news_pages"):
            outputs[f"news/{partition}"] = feeds.market_news_totals()
        for name, feed in feeds.post_feeds([LIVE_FEED]):
            outputs[f"live_posts/{partition}"] = feeds.post_totals(name, feed)
        concurrently(
            self._spark,
            {name: partial(self._write, name, outputs[name]) for name in outputs},
        )

        live_totals = self._read("live_posts")
        if (
            live_totals is not None
            and (live_totals.agg(F.sum("n")).first()[0] or 0) >= MIN_POSTS
        ):
            totals = daily_tone.merge_totals(live_totals, ["date"])
            max_fill_days = feeds.options.max_fill_days
            self._write(
                "posts",
                daily_tone.post_series(totals, feeds.period, LIVE_FEED, max_fill_days),
            )
        elif any(map(feeds.available, ARCHIVED_FEEDS)):
            self._write("posts", feeds.post_series(ARCHIVED_FEEDS))

    def days(self, period: Period, max_fill_days: int | None = None) -> DataFrame:
        """Return all market-wide columns for every calendar day."""
        series = [
            df for df in map(self._read, ("macro", "trend", "posts")) if df is not None
        ]
        if (news := self._read("news")) is not None:
            totals = daily_tone.merge_totals(news, ["date"])
            series.append(daily_tone.news_series(totals, period, max_fill_days))
        if (fear_greed := self._read("mood")) is not None:
            series.append(market.fear_greed_readings(fear_greed))
        return merge_market_series(
            [calendar_spine(self._spark, period), *series], period
        )

    def _write(self, name: str, df: DataFrame) -> None:
        df.write.parquet((self._folder / name).path, "overwrite")

    def _read(self, name: str) -> DataFrame | None:
        location = self._folder / name
        return self._spark.read.parquet(location.path) if location.exists() else None


class StoredPanel:
    """Incrementally maintained panel that always matches a full rebuild from all ingested batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = PanelTable(spark, f"{folder}/panel", f"{folder}/market_days")
        self._ledger = DailyMarketStore(spark, f"{folder}/ledger")
        self._applied_days = Location(spark, f"{folder}/applied_days")

    def read(self) -> DataFrame:
        """Read the current panel."""
        return self._table.read_panel()

    def merge(self, delivery: str, feeds: RawFeeds) -> None:
        """Merge a batch containing any subset of the tables. Texts are counted once per ``delivery`` name."""
        tasks = {
            "days": partial(self._current_days, delivery, feeds),
            "prices": partial(self._repriced_rows, feeds),
        }
        days, price_updates = concurrently(self._spark, tasks).values()
        stale_rows = self._outdated_rows(days).join(
            price_updates, list(KEY_COLUMNS), "left_anti"
        )
        self._table.use_days(days)
        self._table.upsert(price_updates.unionByName(stale_rows))
        days.write.parquet(self._applied_days.path, "overwrite")

    def _current_days(self, delivery: str, feeds: RawFeeds) -> DataFrame:
        self._ledger.record(delivery, feeds)
        days = self._ledger.days(feeds.period, feeds.options.max_fill_days)
        if self._applied_days.exists():
            # Preserve previously merged values for dates outside the current period.
            days = days.unionByName(
                self._last_applied(days).filter(~feeds.period.on_calendar())
            )
        return materialize(days)

    def _last_applied(self, days: DataFrame) -> DataFrame:
        return self._spark.read.schema(days.schema).parquet(self._applied_days.path)

    def _repriced_rows(self, feeds: RawFeeds) -> DataFrame:
        if not feeds.available("price_bars"):
            return self._table.read(months=[])
        return materialize(self._table.receive(feeds.bars()))

    def _outdated_rows(self, days: DataFrame) -> DataFrame:
        """Return stored rows for dates whose market-wide values changed since the last completed merge."""
        if self._applied_days.exists():
            days = days.subtract(self._last_applied(days))
        dates = days.select("date")
        return self._table.read(distinct_months(dates)).join(
            F.broadcast(dates), "date", "left_semi"
        )


class RestatedBars:
    """Table of the latest version of each bar and the number of versions received."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        raw_schema = schemas.TABLES["price_bars"]
        latest_schema = {
            **{
                name: raw_schema[name]
                for name in (*KEY_COLUMNS, "bar_id", *OHLCV_COLUMNS)
            },
            "versions": "bigint",
        }
        self._received = MonthlyTable(
            spark, f"{folder}/received", raw_schema, [*KEY_COLUMNS, "bar_id"]
        )
        self._newest = KeyedTable(spark, f"{folder}/newest", latest_schema, KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Read the latest bar for each ticker and date."""
        return self._newest.read()

    def merge(self, bars: DataFrame) -> None:
        """Upsert a batch of bars. Exact duplicates are counted once, so batches may overlap."""
        self._received.append(nullify_non_finite(bars, OHLC_COLUMNS))
        latest_version = F.max_by(
            F.struct("bar_id", *OHLCV_COLUMNS), F.struct("fetched_at", "bar_id")
        )
        in_range = F.col("ticker").between(
            *bars.agg(F.min("ticker"), F.max("ticker")).first()
        )
        latest_bars = (
            self._received.read(distinct_months(bars))
            .filter(in_range)
            .distinct()
            .groupBy(*KEY_COLUMNS)
            .agg(latest_version.alias("bar"), F.count("*").alias("versions"))
            .join(bars.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_semi")
        )
        self._newest.upsert(latest_bars.select(*KEY_COLUMNS, "bar.*", "versions"))


def _split_into_batches(
    spark: SparkSession, data_dir: str, cuts: Sequence[date]
) -> Iterator[ArrivalWindowCatalog]:
    return (
        ArrivalWindowCatalog(spark, data_dir, *bounds)
        for bounds in pairwise([None, *cuts, None])
    )


def panel_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert the feeds into a stored panel in batches, ordered by fetch time.

    Batch names are derived from ``cuts``, so a rerun into the same folder must use the same cutoffs.
    """
    panel = StoredPanel(spark, output_folder(spark, output_dir, "stored-panel"))
    for batch in _split_into_batches(spark, data_dir, cuts):
        panel.merge(f"from-{batch.start or 'the-start'}", RawFeeds(batch))
    return panel.read()


def merge_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Merge one named batch (a folder of newly fetched rows) into a stored panel."""
    panel = StoredPanel(spark, output_folder(spark, output_dir, "stored-panel"))
    panel.merge(delivery, raw_feeds(spark, data_dir))
    return panel.read()


def restated_bars_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert price bars into a stored table in batches, keeping the latest version of each bar."""
    bars = RestatedBars(spark, output_folder(spark, output_dir, "restated-bars"))
    for batch in _split_into_batches(spark, data_dir, cuts):
        bars.merge(batch.read("price_bars"))
    return bars.read()
