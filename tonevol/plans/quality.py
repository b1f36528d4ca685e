"""Jobs that profile, export and clean a raw panel."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import NEWS_TONE, SOURCE_INDICATORS
from tonevol.operators import cleaning, gaps, profiling
from tonevol.operators.frames import (
    nullify_non_finite,
    add_missing_columns,
    get_existing_columns,
    select_existing_columns,
    union_by_name,
)
from tonevol.operators.sampling import first_n_per_group
from tonevol.plans.inputs import load_cleaned_panel, read_raw_panel
from tonevol.runtime import output_folder
from tonevol.settings import BENCHMARK
from tonevol.sources.panel_files import read_panel, write_panel

logger = logging.getLogger(__name__)

SANITY_COLUMNS = (
    "date",
    "volatility_21d",
    "vix",
    "fear_greed_value",
    "news_sentiment_mean",
    "twitter_sentiment_mean",
    "polygon_sentiment_mean",
    "missing_flags",
)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw panel for analysis and log the dropped row counts by reason."""
    cleaned_df, row_counts = cleaning.clean_with_totals(read_raw_panel(spark, data_dir))
    logger.info("of %d rows, dropped %d without volatility and %d repeats", *row_counts)
    return cleaned_df


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per ticker that cleaning drops for missing volatility or as duplicates."""
    return cleaning.audit_cleaning(read_raw_panel(spark, data_dir))


def panel_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw panel as CSV and read it back as a downstream consumer would."""
    panel = read_raw_panel(spark, data_dir)
    path = write_panel(panel, output_folder(spark, output_dir, "export"))
    return read_panel(spark, path, schema=dict(panel.dtypes))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw panel's columns with missing values and their severity, most incomplete first."""
    return profiling.missing_profile(read_raw_panel(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of each sentiment and macro source, per ticker and overall."""
    panel = read_raw_panel(spark, data_dir)
    return profiling.profile_source_coverage(
        add_missing_columns(panel, SOURCE_INDICATORS), SOURCE_INDICATORS
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of sessions that a source does not cover, and their position in each ticker's history."""
    return gaps.coverage_gaps(
        add_missing_columns(read_raw_panel(spark, data_dir), SOURCE_INDICATORS),
        SOURCE_INDICATORS,
    )


def constant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's distinct count and mode to detect constant columns."""
    panel = read_raw_panel(spark, data_dir)
    return profiling.constant_profile(panel, profiling.get_measure_columns(panel))


def stale_stretches(
    spark: SparkSession, data_dir: str, min_sessions: int = gaps.STALE_SESSIONS
) -> DataFrame:
    """Find runs of at least ``min_sessions`` sessions per ticker in which a source's value is unchanged."""
    panel = add_missing_columns(read_raw_panel(spark, data_dir), SOURCE_INDICATORS)
    return gaps.find_stale_runs(panel, SOURCE_INDICATORS, min_sessions)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per year and numeric column in one pass to detect constant columns."""
    panel = read_raw_panel(spark, data_dir)
    panel_with_year = panel.withColumn("calendar_year", F.year("date"))
    return profiling.profile_approx_cardinality(
        panel_with_year, profiling.get_measure_columns(panel), ["calendar_year"]
    )


def panel_overview(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Summarise the panel's size, date range and tickers before and after cleaning."""
    stages = {
        "raw": read_raw_panel(spark, data_dir),
        "clean": load_cleaned_panel(spark, data_dir, [NEWS_TONE]),
    }
    return union_by_name(
        profiling.panel_overview(panel, benchmark).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, panel in stages.items()
    )


def first_volatility_rows(
    spark: SparkSession, data_dir: str, rows: int = 3
) -> DataFrame:
    """Return each ticker's earliest raw rows with a finite volatility, as a sanity check."""
    panel = select_existing_columns(
        read_raw_panel(spark, data_dir), ["row_id", "ticker", *SANITY_COLUMNS]
    )
    valid_df = nullify_non_finite(panel).dropna(subset=["volatility_21d"])
    earliest_df = first_n_per_group(
        valid_df, rows, ["ticker"], get_existing_columns(panel, ["date", "row_id"])
    )
    return select_existing_columns(earliest_df, ["ticker", "position", *SANITY_COLUMNS])
