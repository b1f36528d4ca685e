"""Jobs that predict next-day volatility direction and evaluate the predictive value of sentiment."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import CALM_REGIME, FEATURES, KEY_COLUMNS, STRESS_REGIME
from tonevol.operators import bootstrap, direction, logistic, roc
from tonevol.operators.boosting import STUDY_BOOSTING, Boosting
from tonevol.operators.direction import LABEL
from tonevol.operators.forecast import MIN_REGIME_ROWS, DirectionForecast, with_regime
from tonevol.operators.frames import (
    join_group_stats,
    melt,
    add_missing_columns,
    get_existing_columns,
    union_by_name,
    add_missing_labels,
)
from tonevol.plans.inputs import load_feature_table
from tonevol.runtime import concurrently, materialize, output_folder
from tonevol.sources.models import ModelStore
from tonevol.sources.panel_files import write_tables

MARKET_SIGNAL = "intraday_range"
SENTIMENT_SIGNAL = "polygon_negative_pct"
AUC_ERROR = 0.004
TEST_YEARS = (2023, 2024, 2025)


def direction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature table with a chronological train/test split."""
    return direction.split_by_date(load_feature_table(spark, data_dir))


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row count, date range, class balance and majority baseline, per split and overall."""
    daily_splits = direction.summarise_daily_splits(load_feature_table(spark, data_dir))
    up_share = F.sum("n_up") / F.sum("n")
    summary = (
        daily_splits.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split")
        .agg(
            F.sum("n").alias("n"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            up_share.alias("up_share"),
            direction.majority_accuracy(up_share).alias("majority_accuracy"),
        )
    )
    return add_missing_labels(summary, "split", ["train", "test", "all"]).fillna(
        0, ["n"]
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact univariate AUC per split, overall and by market regime."""
    features_df = with_regime(direction_features(spark, data_dir), ["split"])
    scores = melt(
        features_df,
        get_existing_columns(features_df, FEATURES),
        ["split", "regime", LABEL],
        "feature",
    )
    regime_filters = {
        "all": F.lit(True),
        **{name: F.col("regime") == name for name in (STRESS_REGIME, CALM_REGIME)},
    }
    aucs = roc.subset_aucs(scores, LABEL, "value", ["split", "feature"], regime_filters)
    eligible_aucs = aucs.filter(F.col("n") >= MIN_REGIME_ROWS)
    return eligible_aucs.selectExpr(
        "split", "subset AS regime", "feature", "n", "n_up", "auc"
    )


def feature_roc_curves(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = (MARKET_SIGNAL, SENTIMENT_SIGNAL),
) -> DataFrame:
    """Compute exact per-feature ROC curves over all rows, for choosing alert thresholds."""
    features_df = load_feature_table(spark, data_dir)
    scores = melt(
        features_df, get_existing_columns(features_df, features), [LABEL], "feature"
    )
    return roc.roc_curve(scores, LABEL, "value", ["feature"])


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's yearly AUC from single-pass sketches to detect drift."""
    features_df = load_feature_table(spark, data_dir).withColumn(
        "calendar_year", F.year("date")
    )
    aucs = roc.approx_auc(
        features_df,
        LABEL,
        get_existing_columns(features_df, FEATURES),
        ["calendar_year"],
        AUC_ERROR,
    )
    return aucs.withColumnsRenamed({"variable": "feature", "auc": "auc_estimate"})


def bootstrap_auc_difference(
    spark: SparkSession,
    data_dir: str,
    score_a: str = MARKET_SIGNAL,
    score_b: str = SENTIMENT_SIGNAL,
) -> DataFrame:
    """Compute a paired bootstrap confidence interval for the test AUC difference between two features."""
    scores_df = load_feature_table(spark, data_dir).select(
        *KEY_COLUMNS, LABEL, score_a, score_b
    )
    test_df = direction.split_by_date(scores_df).filter(F.col("split") == "test")
    interval = bootstrap.bootstrap_auc_difference(
        test_df, KEY_COLUMNS, LABEL, score_a, score_b
    )
    return interval.select(test_df.agg(F.count("*")).scalar().alias("n"), "*")


def logistic_direction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regressions to convergence, with and without sentiment, as baselines for the tree models."""
    return logistic.fit_logistic_baselines(direction_features(spark, data_dir))


def _forecast(
    spark: SparkSession, data_dir: str, boosting: Boosting, model_dir: str | None
) -> DirectionForecast:
    store = ModelStore(spark, boosting, model_dir)
    return DirectionForecast(
        direction_features(spark, data_dir), store.model, store.models
    )


def direction_predictions(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the test set predictions of the market-only model A and the full model B."""
    return _forecast(spark, data_dir, boosting, model_dir).predictions.drop("vix")


def sentiment_predictive_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate whether model B outperforms model A on the test set, with a bootstrap confidence interval.

    Also writes the comparison and the underlying predictions to ``output_dir``.
    """
    forecast = _forecast(spark, data_dir, boosting, model_dir)
    tables = {
        "sentiment_predictive_value": forecast.comparison(),
        "direction_predictions": forecast.predictions.drop("vix"),
    }
    written_tables = write_tables(
        spark, tables, output_folder(spark, output_dir, "forecast")
    )
    return written_tables["sentiment_predictive_value"]


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the full model's features by importance and flag the sentiment features."""
    return _forecast(spark, data_dir, boosting, model_dir).importance()


def model_roc_curves(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute both models' exact ROC curves on the test set."""
    return _forecast(spark, data_dir, boosting, model_dir).roc_curves()


def model_auc_by_regime(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute both models' test AUC in the stress and calm regimes."""
    return _forecast(spark, data_dir, boosting, model_dir).aucs_by_regime()


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute both models' train and test log loss per boosting iteration to detect overfitting."""
    return _forecast(spark, data_dir, boosting, model_dir).loss_curves()


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    test_years: Sequence[int] = TEST_YEARS,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain both models for each test year on all earlier years to check whether the AUC gain is stable."""
    features_df = materialize(load_feature_table(spark, data_dir))
    store = ModelStore(spark, boosting, model_dir)
    auc_columns = ["auc_a", "auc_b", "auc_gain"]

    def evaluate_fold(test_year: int) -> DataFrame:
        fold_df = features_df.filter(F.year("date") <= test_year)
        split_df = direction.split_at_cutoff(
            fold_df, cutoff=date(test_year - 1, 12, 31)
        )
        forecast = DirectionForecast(split_df, store.model, store.models)
        summary = split_df.filter(F.col("split") == "test").agg(
            F.lit(test_year).alias("test_year"),
            *forecast.sizes.columns(),
            direction.majority_accuracy(F.avg(LABEL)).alias("baseline_accuracy"),
        )
        if not forecast.sizes.have_both_classes:
            return add_missing_columns(summary, auc_columns)
        return join_group_stats(summary, forecast.aucs().select(*auc_columns), by=())

    fold_results = concurrently(
        spark, {year: partial(evaluate_fold, year) for year in test_years}
    )
    return union_by_name(fold_results.values())
