"""Tests for the direction model jobs when the models are trained on columnar blocks."""

import pickle
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    copy_tables_except,
    run_sql_definition,
    append_input_rows,
    to_pandas,
)
from tonevol.columns import FEATURES, KEY_COLUMNS, NEWS_TONE
from tonevol.operators import binned_trees, boosting, forecast
from tonevol.plans import prediction, study
from tonevol.sources.models import ModelStore
from tonevol.streaming import jobs

ONE_TREE = boosting.Boosting(trees=1)


@pytest.fixture(scope="module")
def fits(tmp_path_factory):
    """Force the large-table training path instead of MLlib and yield the training kwargs for a job."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
        patch.setattr(boosting, "GBTClassifier", None)
        yield {
            "boosting": FAST_BOOSTING_SETTINGS,
            "model_dir": tmp_path_factory.mktemp("models"),
        }


@pytest.fixture(scope="module")
def predicted(spark, planted_dir, fits):
    predictions = to_pandas(
        prediction.direction_predictions(spark, planted_dir, **fits)
    )
    return predictions.merge(
        to_pandas(run_sql_definition("direction_features", planted_dir)), how="left"
    )


@pytest.fixture
def passes(monkeypatch):
    """Force block-based training regardless of row count and record each histogram pass."""
    calls = []
    original_histograms = binned_trees._TrainingRows.histograms

    def spy_histograms(*args):
        calls.append(args)
        return original_histograms(*args)

    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(binned_trees._TrainingRows, "histograms", spy_histograms)
    return calls


def aucs(predictions):
    return [
        brute_force.auc(predictions.vol_up, predictions[name])
        for name in ("prob_a", "prob_b")
    ]


def test_final_loss_matches_predictions(spark, planted_dir, fits, predicted):
    curves = to_pandas(
        prediction.boosting_loss_curve(spark, planted_dir, **fits).orderBy("trees")
    )
    assert len(curves) == 2 * FAST_BOOSTING_SETTINGS.trees
    for model, curve in curves.groupby("model"):
        assert curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
        expected_loss = brute_force.log_loss(
            predicted.vol_up, predicted[f"prob_{model.lower()}"]
        )
        assert curve.test_loss.iloc[-1] == pytest.approx(expected_loss)


def test_every_held_out_row_is_predicted(planted_dir, predicted):
    features = to_pandas(run_sql_definition("direction_features", planted_dir))
    assert list(predicted.split) == list(features.split[features.split == "test"])
    assert (predicted.pred_b == (predicted.prob_b > 0.5)).all()
    auc_a, auc_b = aucs(predicted)
    assert 0.7 < auc_a < auc_b - 0.05


def test_auc_gain_is_consistent_across_published_tables(
    spark, planted_dir, fits, predicted, tmp_path
):
    input_dir = copy_tables_except(planted_dir, tmp_path)
    append_input_rows(input_dir, "crisis_periods", [])
    index = to_pandas(
        study.publish_study_report(spark, input_dir, tmp_path / "release", **fits)
    )
    auc_a, auc_b = aucs(predicted)
    assert len(index) == 29
    assert list(index.auc_gain.dropna()) == pytest.approx([auc_b - auc_a] * 3, abs=1e-9)


def test_study_summary_matches_predictions(
    spark, planted_dir, fits, predicted, tmp_path
):
    (h3_result,) = (
        study.study_results_summary(spark, planted_dir, tmp_path, **fits)
        .orderBy("hypothesis")
        .tail(1)
    )
    assert (h3_result.n, h3_result.verdict) == (len(predicted), "Supported")
    assert [h3_result.auc_a, h3_result.auc_b] == pytest.approx(aucs(predicted))


def test_study_from_raw_sources_trains_on_built_panel(spark, tiny_dir, fits, tmp_path):
    (h3_result,) = (
        study.study_from_raw_sources(spark, tiny_dir, tmp_path, **fits)
        .orderBy("hypothesis")
        .tail(1)
    )
    predictions = to_pandas(
        spark.read.parquet(f"{tmp_path}/direction_predictions.parquet")
    )
    assert [h3_result.n, h3_result.auc_a, h3_result.auc_b] == pytest.approx(
        [len(predictions), *aucs(predictions)]
    )


def test_concurrent_folds_each_detect_effect(spark, planted_dir, fits):
    folds = prediction.walk_forward_validation(
        spark, planted_dir, (2023, 2024), **fits
    ).collect()
    years = [
        date.year
        for date in to_pandas(
            run_sql_definition("direction_features", planted_dir)
        ).date
    ]
    assert len(folds) == 2
    for fold in folds:
        assert fold.n_train == sum(year < fold.test_year for year in years)
        assert fold.auc_b > fold.auc_a > 0.5


def test_news_tone_is_most_important_sentiment_feature(spark, planted_dir, fits):
    ranked = to_pandas(
        prediction.feature_importance(spark, planted_dir, **fits).orderBy("position")
    )
    assert sorted(ranked.feature) == sorted(FEATURES)
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.feature[ranked.is_sentiment].iloc[0] == NEWS_TONE


def test_regime_aucs_use_predictions_from_single_fit(
    spark, planted_dir, fits, predicted
):
    stress, calm = (
        prediction.model_auc_by_regime(spark, planted_dir, **fits)
        .orderBy("regime")
        .collect()
    )
    is_stress = predicted.vix > predicted.vix.median()
    assert [stress.auc_a, stress.auc_b] == pytest.approx(aucs(predicted[is_stress]))
    assert [calm.auc_a, calm.auc_b] == pytest.approx(aucs(predicted[~is_stress]))


def test_roc_curves_have_one_point_per_distinct_probability(
    spark, planted_dir, fits, predicted
):
    curves = to_pandas(
        prediction.model_roc_curves(spark, planted_dir, **fits).orderBy("point_no")
    )
    for (model, curve), auc in zip(
        curves.groupby("model"), aucs(predicted), strict=True
    ):
        assert list(curve.threshold[1:]) == sorted(
            set(predicted[f"prob_{model.lower()}"]), reverse=True
        )
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)


def test_model_comparison_matches_predictions(
    spark, planted_dir, fits, predicted, tmp_path
):
    result = prediction.sentiment_predictive_value(
        spark, planted_dir, tmp_path, **fits
    ).first()
    assert [result.auc_a, result.auc_b] == pytest.approx(aucs(predicted))
    assert 0 < result.ci_low < result.auc_gain < result.ci_high


def test_resumed_stream_scores_with_saved_model(
    spark, planted_dir, fits, predicted, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    rows = pq.read_table(f"{planted_dir}/saved_panel.parquet").to_pylist()
    append_input_rows(input_dir, "saved_panel", rows)
    initial_count = jobs.stream_direction_scores(
        spark, input_dir, output_dir, **fits
    ).count()
    append_input_rows(
        input_dir,
        "saved_panel",
        [{**row, "row_id": -1 - row["row_id"]} for row in rows],
    )
    scores = to_pandas(jobs.stream_direction_scores(spark, input_dir, output_dir))
    joined = scores.merge(
        to_pandas(run_sql_definition("finite_panel", input_dir))
    ).merge(predicted, on=list(FEATURES))
    assert len(scores) == scores.row_id.nunique() == 2 * initial_count
    assert (joined.row_id < 0).any()
    assert (joined.prob == joined.prob_b).all()


def test_models_in_same_fold_share_training_passes(
    spark, planted_dir, passes, tmp_path
):
    prediction.walk_forward_validation(
        spark, planted_dir, (2023, 2024), ONE_TREE, tmp_path
    )
    assert len(passes) == 2 * ONE_TREE.depth


def test_predictions_train_only_missing_models_in_shared_passes(
    spark, planted_dir, passes, tmp_path
):
    joint_df = prediction.direction_predictions(
        spark, planted_dir, ONE_TREE, tmp_path / "together"
    )
    assert len(passes) == ONE_TREE.depth
    prediction.feature_importance(spark, planted_dir, ONE_TREE, tmp_path / "apart")
    separate_df = prediction.direction_predictions(
        spark, planted_dir, ONE_TREE, tmp_path / "apart"
    )
    assert [len(active_trees) for _, active_trees in passes[:: ONE_TREE.depth]] == [
        2,
        1,
        1,
    ]
    assert sorted(separate_df.collect()) == sorted(joint_df.collect())


@pytest.fixture
def hypotheses_only(monkeypatch):
    """Stub out the descriptive and figure tables, which the hypothesis verdicts do not need."""
    for builder_name in ("_descriptive_tables", "_figure_tables"):
        monkeypatch.setattr(study, builder_name, lambda *_: {})


def test_study_report_shares_training_passes(
    spark, tiny_dir, passes, hypotheses_only, tmp_path
):
    study.publish_study_report(
        spark, tiny_dir, tmp_path, boosting=ONE_TREE, model_dir=tmp_path / "models"
    )
    assert len(passes) == ONE_TREE.depth


def test_study_summary_shares_training_passes(
    spark, tiny_dir, passes, hypotheses_only, tmp_path
):
    study.study_results_summary(
        spark, tiny_dir, tmp_path, boosting=ONE_TREE, model_dir=tmp_path / "models"
    )
    assert len(passes) == ONE_TREE.depth


def test_study_from_raw_sources_shares_training_passes(
    spark, tiny_dir, passes, hypotheses_only, tmp_path
):
    study.study_from_raw_sources(
        spark, tiny_dir, tmp_path, boosting=ONE_TREE, model_dir=tmp_path / "models"
    )
    assert len(passes) == ONE_TREE.depth


def test_model_comparison_shares_training_passes(spark, planted_dir, passes, tmp_path):
    prediction.sentiment_predictive_value(
        spark, planted_dir, tmp_path, ONE_TREE, tmp_path / "models"
    )
    assert len(passes) == ONE_TREE.depth


def test_auc_by_regime_shares_training_passes(spark, planted_dir, passes, tmp_path):
    prediction.model_auc_by_regime(spark, planted_dir, ONE_TREE, tmp_path)
    assert len(passes) == ONE_TREE.depth


def test_roc_curves_share_training_passes(spark, planted_dir, passes, tmp_path):
    prediction.model_roc_curves(spark, planted_dir, ONE_TREE, tmp_path)
    assert len(passes) == ONE_TREE.depth


@pytest.fixture
def feature_bytes(monkeypatch):
    """Record, for each fit, the bytes that a training pass reads per row and feature."""
    sizes = []
    original_training_rows = binned_trees._TrainingRows

    def spy_training_rows(spark, blocks, *args):
        local_blocks = blocks.collect()
        features = [
            block[name]
            for block in local_blocks
            for name in block.keys() - {"labels", "hashes", "odds"}
        ]
        row_count = sum(len(block["labels"]) for block in local_blocks)
        sizes.append(len(pickle.dumps(features)) / row_count / len(FEATURES))
        return original_training_rows(spark, blocks, *args)

    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(binned_trees, "_TrainingRows", spy_training_rows)
    return sizes


def test_feature_importance_run_length_encodes_market_features(
    spark, data_dir, feature_bytes, tmp_path
):
    ranked = to_pandas(
        prediction.feature_importance(spark, data_dir, ONE_TREE, tmp_path)
    )
    assert ranked.importance.sum() == pytest.approx(1)
    assert max(feature_bytes) < 0.9


def test_auc_by_regime_run_length_encodes_market_features(
    spark, data_dir, feature_bytes, tmp_path
):
    assert (
        prediction.model_auc_by_regime(spark, data_dir, ONE_TREE, tmp_path).count() == 2
    )
    assert max(feature_bytes) < 0.9


def test_roc_curves_run_length_encode_market_features(
    spark, data_dir, feature_bytes, tmp_path
):
    curves_df = prediction.model_roc_curves(spark, data_dir, ONE_TREE, tmp_path)
    assert curves_df.where("fpr = 1 AND tpr = 1").count() == 2
    assert max(feature_bytes) < 0.9


def test_model_comparison_run_length_encodes_market_features(
    spark, data_dir, feature_bytes, tmp_path
):
    result_df = prediction.sentiment_predictive_value(
        spark, data_dir, tmp_path, ONE_TREE, tmp_path / "models"
    )
    assert result_df.first().auc_b > 0.5
    assert max(feature_bytes) < 0.9


def test_large_study_computes_distributions_once_after_training(
    spark, tiny_dir, passes, monkeypatch, tmp_path
):
    pass_counts = []
    original_distributions = study.summaries.variable_distributions

    def spy_distributions(*args):
        pass_counts.append(len(passes))
        return original_distributions(*args)

    monkeypatch.setattr(study.summaries, "variable_distributions", spy_distributions)
    study.study_results_summary(
        spark, tiny_dir, tmp_path, boosting=ONE_TREE, model_dir=tmp_path / "models"
    )
    assert pass_counts == [ONE_TREE.depth]
    for name in ("iqr_outliers", "describe_columns"):
        assert_same_rows(
            pq.read_table(tmp_path / f"{name}.parquet"),
            run_sql_definition(name, tiny_dir),
        )


def test_roc_curves_do_not_compute_split_sizes(spark, planted_dir, fits, monkeypatch):
    monkeypatch.setattr(forecast, "split_sizes", None)
    curves_df = prediction.model_roc_curves(spark, planted_dir, **fits)
    assert curves_df.where("fpr = 1 AND tpr = 1").count() == 2


def test_model_names_are_stable_without_decimal_aggregation(
    spark, planted_dir, passes, monkeypatch, tmp_path
):
    train_df = prediction.direction_features(spark, planted_dir).where(
        "split = 'train'"
    )
    labels, hashes = zip(
        *train_df.select(
            "vol_up", F.xxhash64(*KEY_COLUMNS, *FEATURES, "vol_up")
        ).collect()
    )
    model_name = ModelStore(spark, ONE_TREE)._name(
        [len(labels), sum(labels)], Decimal(sum(hashes)), FEATURES
    )
    schemas, original_first = [], type(train_df).first

    def spy_first(df):
        schemas.append(df.schema.simpleString())
        return original_first(df)

    monkeypatch.setattr(type(train_df), "first", spy_first)
    prediction.sentiment_predictive_value(
        spark, planted_dir, tmp_path, ONE_TREE, tmp_path / "models"
    )
    assert (tmp_path / "models" / model_name).is_dir()
    assert schemas and "decimal" not in "".join(schemas)
