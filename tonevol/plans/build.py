"""Jobs that build the ticker-day panel from the raw feeds and write it with its quality report."""

import logging
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS, SOURCE_INDICATORS
from tonevol.operators import profiling
from tonevol.operators.frames import union_by_name
from tonevol.operators.panel import assemble_panel, merge_market_series
from tonevol.plans.inputs import STUDY_OPTIONS, FeedOptions, RawFeeds
from tonevol.runtime import concurrently, materialize, output_folder
from tonevol.settings import BENCHMARK, STUDY_PERIOD, Period
from tonevol.sources.catalog import Catalog
from tonevol.sources.panel_files import write_panel, write_report
from tonevol.sources.posts import FEEDS

logger = logging.getLogger(__name__)

OPTIONAL_SOURCES = ("search_trends", "fear_greed_payloads", *FEEDS, "news_pages")
REPORT_NAME = "quality_report"
SOURCE_NOTES = (
    "prices and their features: price_bars",
    "vix, treasury_yield: index_closes",
    "covid_trend: search_trends",
    "fear_greed_*: fear_greed_payloads",
    "twitter_*: the first usable post feed, named in twitter_source",
    "polygon_*, repeated as news_*: news_pages",
)
SPOT_CHECK_ROWS = 3
SPOT_CHECK_COLUMNS = (
    "date",
    "close",
    "volatility_21d",
    *SOURCE_INDICATORS,
    "missing_flags",
)


def assemble(feeds: RawFeeds) -> DataFrame:
    """Assemble and checkpoint the panel. Text feeds are aggregated to one row per day before joining to prices."""
    series = [
        feeds.macro_series(),
        feeds.trend_series(),
        feeds.mood_series(),
        feeds.post_series(),
        feeds.news_series(),
    ]
    return materialize(
        assemble_panel(
            feeds.price_features(), merge_market_series(series, feeds.period)
        )
    )


def report_quality(panel: DataFrame, period: Period, folder: str) -> DataFrame:
    """Write the panel's quality report as text and return per-column completeness metrics."""
    spark = panel.sparkSession
    tickers = panel.select("ticker").distinct()
    metrics = (
        profiling.profile_completeness(panel, panel.columns)
        .withColumn("n_tickers", tickers.agg(F.count("*")).scalar())
        .toArrow()
    )
    sample_rows = (
        panel.filter((F.col("ticker") == BENCHMARK) & F.isnotnull("volatility_21d"))
        .orderBy("date")
        .select(*SPOT_CHECK_COLUMNS)
        .take(SPOT_CHECK_ROWS)
    )
    summary = _report_summary(period, metrics.to_pylist(), sample_rows)
    # The ticker list grows with the data, so append it in Spark instead of collecting it to the driver.
    lines = union_by_name(
        [
            spark.createDataFrame(pa.table({"line": [f"{summary}\n\nTickers"]})),
            tickers.withColumn("line", F.concat(F.lit("  "), "ticker")),
        ]
    )
    path = write_report(lines.orderBy("ticker").select("line"), folder, REPORT_NAME)
    logger.info("wrote the quality report to %s\n%s", path, summary)
    return spark.createDataFrame(metrics)


def _report_summary(
    period: Period, columns: Sequence[dict], sample_rows: Sequence[Row]
) -> str:
    """Format all sections of the quality report except the ticker list."""
    shape_template = "{n_rows:,} rows x {width} columns, {n_tickers:,} tickers"
    sections = {
        "Period": [f"{period.start} up to {period.end}"],
        "Shape": [shape_template.format(width=len(columns), **columns[0])],
        "Sources": SOURCE_NOTES,
        "Missing values": [
            "{column_name:<26} {missing_pct:5.1f}%".format(**column)
            for column in columns
            if column["missing_n"]
        ],
        "Source coverage": [
            "{column_name:<26} {present_pct:5.1f}%".format(**column)
            for column in columns
            if column["column_name"] in SOURCE_INDICATORS
        ],
        f"First {BENCHMARK} rows with a volatility": [
            " ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in sample_rows
        ],
    }
    return "\n\n".join(
        "\n  ".join([heading, *lines]) for heading, lines in sections.items()
    )


def build_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    tickers: Sequence[str] | None = None,
    options: FeedOptions = STUDY_OPTIONS,
    fmt: str = "csv",
) -> DataFrame:
    """Build the daily ticker panel from the raw feeds, write it with its quality report, and return it.

    Writes ``saved_panel.<fmt>`` (sorted by ticker and date) and ``quality_report`` to
    ``output_dir``, overwriting both on rerun. The analysis jobs accept that directory as input.
    """
    folder = output_folder(spark, output_dir, "panel")
    panel = assemble(RawFeeds(Catalog(spark, data_dir), period, tickers, options))
    if tickers is not None:
        panel_tickers = {
            row["ticker"] for row in panel.select("ticker").distinct().collect()
        }
        for ticker in sorted(set(tickers) - panel_tickers):
            logger.warning("ticker %s has no bars in the period and is skipped", ticker)
    write_tasks = {
        "panel": partial(write_panel, panel.orderBy(*KEY_COLUMNS), folder, fmt),
        "report": partial(report_quality, panel, period, folder),
    }
    results = concurrently(spark, write_tasks)
    logger.info("wrote the panel to %s", results["panel"])
    return panel


def panel_with_absent_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panel from prices and index closes only, as a fallback when all optional sources fail."""
    return build_panel(
        spark, data_dir, output_dir, options=FeedOptions(OPTIONAL_SOURCES)
    )


def panel_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Build the panel, write its quality report, and return metrics for the columns with missing values."""
    panel = assemble(RawFeeds(Catalog(spark, data_dir), period))
    metrics = report_quality(panel, period, output_folder(spark, output_dir, "report"))
    return metrics.filter("missing_n > 0").select(
        "column_name", "position", "missing_n", "missing_pct", "n_rows", "n_tickers"
    )
