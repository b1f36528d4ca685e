"""End-to-end jobs that produce all study tables and a verdict on each of the three hypotheses."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.operators import (
    cleaning,
    direction,
    hypotheses,
    market_model,
    profiling,
    roc,
    summaries,
)
from tonevol.operators.boosting import STUDY_BOOSTING, Boosting, should_use_binned_trees
from tonevol.operators.forecast import DirectionForecast
from tonevol.operators.frames import union_by_name, add_missing_labels
from tonevol.operators.panel import assemble_panel, merge_market_series
from tonevol.plans.build import build_panel
from tonevol.plans.inputs import RawFeeds, delivered_and_cleaned
from tonevol.plans.market_risk import ABNORMAL_COLUMNS
from tonevol.plans.tone_effects import amplification_tables, asymmetry_tables
from tonevol.runtime import cached, concurrently, output_folder
from tonevol.settings import BENCHMARK, STUDY_PERIOD, Period
from tonevol.sources.catalog import Catalog
from tonevol.sources.models import ModelStore
from tonevol.sources.panel_files import write_report, write_table, write_tables

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Maps each hypothesis ID to its statement and test method.
HYPOTHESES = {
    "H1": (
        "Volatility is higher on the day after low news tone than after high news tone.",
        "One-sided Welch test between the benchmark's lowest and highest tone quartile.",
    ),
    "H2": (
        "The link between news tone and volatility changes when the market is stressed.",
        "Tone-by-regime term of the benchmark's regression, with HC3 errors.",
    ),
    "H3": (
        "Sentiment helps to forecast whether volatility will rise.",
        "Paired bootstrap of the held-out AUC of boosted trees with and without sentiment.",
    ),
}
SUMMARY_METRICS = (
    "n",
    "statistic",
    "p_value",
    "cohens_d",
    "auc_a",
    "auc_b",
    "ci_low",
    "ci_high",
)
# Intermediate tables that are written with a release but excluded from its index.
INTERMEDIATE_TABLES = ("cleaning_audit", "direction_predictions")
RELEASE_INDEX = "publish_study_report"
_INDEX_SCHEMA = "table_name string, n_rows bigint, n_tickers bigint, curve_points bigint, auc_gain double"


def _descriptive_tables(
    delivered: DataFrame, panel: DataFrame, benchmark: str
) -> Tables:
    paired_returns = market_model.join_market(panel, benchmark)
    distributions = summaries.variable_distributions(
        panel, (*summaries.DESCRIPTIVE_VARIABLES, *summaries.KEY_VARIABLES)
    )
    return {
        "missing_profile": profiling.missing_profile(delivered),
        "constant_profile": profiling.constant_profile(
            delivered, profiling.get_measure_columns(delivered)
        ),
        "cleaning_audit": cleaning.audit_cleaning(delivered),
        "iqr_outliers": summaries.iqr_outliers(panel, known=distributions),
        "describe_columns": summaries.describe_columns(panel, known=distributions),
        "ticker_stats": summaries.ticker_stats(panel),
        "correlation_matrix": summaries.correlation_matrix(panel),
        "volatility_correlations": summaries.volatility_correlations(panel),
        "capm_fit": market_model.capm_fit(paired_returns),
        "abnormal_returns": market_model.abnormal_returns(paired_returns).select(
            *ABNORMAL_COLUMNS
        ),
    }


def _tone_tables(days: DataFrame) -> Tables:
    return {**asymmetry_tables(days), **amplification_tables(days)}


def _figure_tables(periods: DataFrame, panel: DataFrame, days: DataFrame) -> Tables:
    return {
        "box_stats": summaries.box_stats(panel),
        "feature_histograms": summaries.histograms(panel, summaries.HISTOGRAM_BINS),
        "ticker_volatility_ranking": summaries.volatility_ranking(panel),
        "rolling_sentiment_mean": summaries.smoothed_tone(panel),
        "tag_crisis_periods": summaries.volatility_with_periods(panel, periods),
        "scatter_sample": summaries.scatter_points(panel),
        "volatility_density": hypotheses.volatility_density(days),
        "group_regime_pivot": hypotheses.regime_pivot(days),
        "regime_trend_lines": hypotheses.regime_lines(days),
    }


def _forecast(panel: DataFrame, store: ModelStore) -> DirectionForecast:
    """Build the panel's forecast, training eagerly on large inputs before other jobs compete for cores.

    Otherwise each tree level would queue behind their long-running tasks, and the training rows would be
    cached unevenly, on whichever executors had a free core.
    """
    features_df = direction.split_by_date(direction.build_feature_table(panel))
    forecast = DirectionForecast(features_df, store.model, store.models)
    if should_use_binned_trees(forecast.sizes.train):
        logger.info(
            "trained %d models ahead of the study's tables", len(forecast.models)
        )
    return forecast


def _forecast_tables(forecast: DirectionForecast) -> Tables:
    return {
        "sentiment_predictive_value": forecast.comparison(),
        "direction_predictions": forecast.predictions.drop("vix"),
        "model_roc_curves": forecast.roc_curves(),
        "feature_importance": forecast.importance(),
        "model_auc_by_regime": forecast.aucs_by_regime(),
    }


def results_summary(tables: Tables, benchmark: str = BENCHMARK) -> DataFrame:
    """Summarise the three tests with one row per hypothesis. H1 and H2 use only the benchmark ticker."""
    is_benchmark = F.col("ticker") == benchmark
    test_results = [
        tables["sentiment_asymmetry_test"]
        .filter(is_benchmark)
        .selectExpr(
            "'H1' AS hypothesis",
            "n_neg + n_pos AS n",
            "t AS statistic",
            "p_welch AS p_value",
            "cohens_d",
            "supported",
        ),
        tables["crisis_amplification_test"]
        .filter(is_benchmark)
        .selectExpr(
            "'H2' AS hypothesis",
            "n_stress + n_calm AS n",
            "interaction_coef AS statistic",
            "interaction_p AS p_value",
            "supported",
        ),
        tables["sentiment_predictive_value"].selectExpr(
            "'H3' AS hypothesis",
            "n_test AS n",
            "auc_a",
            "auc_b",
            "ci_low",
            "ci_high",
            "supported",
        ),
    ]

    def get_hypothesis_text(field_index: int) -> Column:
        cases = [
            F.when(F.col("hypothesis") == h, fields[field_index])
            for h, fields in HYPOTHESES.items()
        ]
        return F.coalesce(*cases)

    results_df = add_missing_labels(
        union_by_name(test_results), "hypothesis", list(HYPOTHESES)
    )
    return results_df.fillna(0, ["n"]).select(
        "hypothesis",
        get_hypothesis_text(0).alias("statement"),
        get_hypothesis_text(1).alias("method"),
        *SUMMARY_METRICS,
        F.when(F.col("supported"), "Supported")
        .otherwise("Not supported")
        .alias("verdict"),
    )


def format_verdicts(summary: DataFrame) -> DataFrame:
    """Format the summary as text, listing each hypothesis with its verdict and key metrics."""
    metric_names = (*SUMMARY_METRICS[1:-2], "auc_gain", *SUMMARY_METRICS[-2:])
    formatted_metrics = [
        F.when(F.isnotnull(name), F.format_string(f"{name}=%.4f", name))
        for name in metric_names
    ]
    metrics_text = F.concat_ws(", ", F.format_string("n=%d", "n"), *formatted_metrics)
    text = F.format_string(
        "%s: %s\n  %s\n  %s (%s)",
        "hypothesis",
        "statement",
        "method",
        "verdict",
        metrics_text,
    )
    summary_with_gain = summary.withColumn("auc_gain", F.col("auc_b") - F.col("auc_a"))
    return summary_with_gain.orderBy("hypothesis").select(text.alias("line"))


def _run_study(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    benchmark: str,
    store: ModelStore,
    figures: Callable[[DataFrame, DataFrame], Tables] | None = None,
) -> Tables:
    """Write the study's tables and verdicts, plus any tables built by ``figures``, and return the tables."""

    def build_and_write(builder: Callable[[], Tables]) -> Tables:
        return write_tables(spark, builder(), folder)

    with delivered_and_cleaned(spark, data_dir) as (raw_df, cleaned_df):
        panel = write_table(cleaned_df, folder, "clean_panel")
        forecast = _forecast(panel, store)
        with cached(hypotheses.sentiment_days(panel)) as days:
            table_builders = [
                partial(_forecast_tables, forecast),
                partial(_descriptive_tables, raw_df, panel, benchmark),
                partial(_tone_tables, days),
                *([partial(figures, panel, days)] if figures else []),
            ]
            outputs = concurrently(
                spark,
                {
                    builder: partial(build_and_write, builder)
                    for builder in table_builders
                },
            )
    written_tables = {
        name: table for tables in outputs.values() for name, table in tables.items()
    }
    summary = write_table(
        results_summary(written_tables, benchmark), folder, "study_results_summary"
    )
    write_report(format_verdicts(summary), folder, "verdicts")
    return {**written_tables, "study_results_summary": summary}


def study_results_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the full analysis on a raw panel and return the three verdicts.

    Each study table is written to ``output_dir`` under its job name. Optional columns
    missing from the input are excluded from the tables and the models.
    """
    folder = output_folder(spark, output_dir, "study")
    written_tables = _run_study(
        spark, data_dir, folder, benchmark, ModelStore(spark, boosting, model_dir)
    )
    return written_tables["study_results_summary"]


def _index_entry(name: str, table: DataFrame) -> DataFrame:
    """Build the release index row for an output table."""
    agg_exprs = {"table_name": F.lit(name), "n_rows": F.count("*")}
    if "ticker" in table.columns:
        agg_exprs["n_tickers"] = F.count_distinct("ticker")
    if name in ("sentiment_predictive_value", "study_results_summary"):
        agg_exprs["auc_gain"] = F.max(F.col("auc_b") - F.col("auc_a"))
    if name == "model_roc_curves":
        agg_exprs["curve_points"] = agg_exprs.pop("n_rows")
        auc_by_model = dict(roc.curve_areas(table, ["model"]).collect())
        agg_exprs["auc_gain"] = F.lit(
            auc_by_model["B"] - auc_by_model["A"] if auc_by_model else None
        )
    return table.agg(*[expr.alias(column) for column, expr in agg_exprs.items()])


def publish_study_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish the verdicts and the data for all tables and figures, and return the release index.

    All tables share one cleaned panel and the same two models. The index records each table's row
    and ticker counts, and model B's AUC gain from each of the three tables that report it, which
    must agree. A rerun overwrites the release; the index stays empty until the run completes.
    """
    folder = output_folder(spark, output_dir, "release")
    empty_index = spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
    write_table(empty_index, folder, RELEASE_INDEX)
    build_figures = partial(
        _figure_tables, Catalog(spark, data_dir).read("crisis_periods")
    )
    written_tables = _run_study(
        spark,
        data_dir,
        folder,
        benchmark,
        ModelStore(spark, boosting, model_dir),
        build_figures,
    )
    entries = [
        _index_entry(name, table)
        for name, table in written_tables.items()
        if name not in INTERMEDIATE_TABLES
    ]
    return write_table(union_by_name([empty_index, *entries]), folder, RELEASE_INDEX)


def study_from_raw_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    tickers: Sequence[str] | None = None,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the panel from the raw feeds, save it, and run the full analysis on the saved file.

    To rerun only the analysis, pass ``output_dir`` to ``study_results_summary`` as its ``data_dir``.
    """
    folder = output_folder(spark, output_dir, "study")
    build_panel(spark, data_dir, folder, period, tickers)
    return study_results_summary(
        spark, folder, folder, boosting=boosting, model_dir=model_dir
    )


def benchmark_tone_effect(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Compute the benchmark's mean next-day volatility by news tone group directly from the raw feeds."""
    feeds = RawFeeds(Catalog(spark, data_dir), period, [benchmark])
    market_series = merge_market_series(
        [feeds.macro_series(), feeds.news_series()], period
    )
    panel = assemble_panel(feeds.price_features(), market_series)
    selected_df = panel.select(*cleaning.REQUIRED_COLUMNS, *hypotheses.INPUT_COLUMNS)
    # An assembled panel has one row per ticker and date, so no ticker needs skew handling.
    cleaned_df = cleaning.clean_panel(selected_df, largest=())
    return hypotheses.group_means(hypotheses.sentiment_days(cleaned_df))
