"""Test the gradient-boosted tree models and their reports on a panel with an injected tone effect."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    day,
    run_sql_definition,
    create_df,
    records,
    to_pandas,
)
from tonevol.columns import (
    CALM_REGIME,
    FEATURES,
    MARKET_FEATURES,
    NEWS_TONE,
    SENTIMENT_FEATURES,
    STRESS_REGIME,
)
from tonevol.operators import boosting
from tonevol.operators.boosting import STUDY_BOOSTING
from tonevol.operators.forecast import DirectionForecast
from tonevol.plans import prediction
from tonevol.runtime import concurrently
from tonevol.sources.models import ModelStore


@pytest.fixture(scope="module")
def table(planted_dir):
    return to_pandas(run_sql_definition("direction_features", planted_dir))


@pytest.fixture(scope="module")
def predicted(spark, planted_dir):
    return to_pandas(
        prediction.direction_predictions(spark, planted_dir, FAST_BOOSTING_SETTINGS)
    )


def aucs(predictions_pdf):
    return [
        brute_force.auc(predictions_pdf.vol_up, predictions_pdf[name])
        for name in ("prob_a", "prob_b")
    ]


def test_full_model_detects_injected_effect_on_test_split(table, predicted):
    test_pdf = table[table.split == "test"]
    assert len(predicted) == len(test_pdf) == len(predicted.merge(test_pdf))
    assert (predicted.pred_b == (predicted.prob_b > 0.5)).all()
    auc_a, auc_b = aucs(predicted)
    assert 0.7 < auc_a < auc_b - 0.05


def compute_reference_aucs(train_pdf, test_pdf):
    """Compute both models' AUCs using second-order boosting with the study's hyperparameters."""
    return [
        brute_force.auc(
            test_pdf.vol_up,
            brute_force.boosted_scores(
                train_pdf, test_pdf, list(features), STUDY_BOOSTING
            ),
        )
        for features in (MARKET_FEATURES, FEATURES)
    ]


@pytest.fixture(scope="module")
def sample_rows(data_dir):
    return to_pandas(run_sql_definition("direction_features", data_dir)).sort_values(
        ["ticker", "date"]
    )


@pytest.fixture(scope="module")
def full_size(spark, data_dir):
    """Run the prediction job and one walk-forward fold concurrently with the study's hyperparameters."""
    jobs = {
        "predictions": lambda: to_pandas(
            prediction.direction_predictions(spark, data_dir)
        ),
        "fold": lambda: prediction.walk_forward_validation(
            spark, data_dir, [2024]
        ).first(),
    }
    return concurrently(spark, jobs)


def test_full_size_model_aucs_match_second_order_boosting(full_size, sample_rows):
    expected = compute_reference_aucs(
        *(sample_rows[sample_rows.split == split] for split in ("train", "test"))
    )
    auc_a, auc_b = aucs(full_size["predictions"])
    assert auc_a == pytest.approx(expected[0], abs=0.05)
    assert auc_b == pytest.approx(expected[1], abs=0.03)


def test_full_size_fold_aucs_match_second_order_boosting(full_size, sample_rows):
    years = np.array([date.year for date in sample_rows.date])
    expected = compute_reference_aucs(
        sample_rows[years < 2024], sample_rows[years == 2024]
    )
    fold = full_size["fold"]
    assert [fold.auc_a, fold.auc_b] == pytest.approx(expected, abs=0.05)


def test_model_is_independent_of_core_count(tmp_path):
    def fit_and_predict(cores):
        command = [
            sys.executable,
            "-m",
            "tests.fit_on_cores",
            str(cores),
            str(tmp_path / str(cores)),
        ]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
        return pq.read_table(tmp_path / str(cores)).sort_by("id")["prob"].to_pylist()

    with ThreadPoolExecutor() as pool:
        one_core_probs, four_core_probs = pool.map(fit_and_predict, (1, 4))
    assert one_core_probs == pytest.approx(four_core_probs, abs=1e-12)


def test_no_leakage_from_test_labels_or_excluded_features(
    spark, planted_dir, predicted, tmp_path
):
    features_df = prediction.direction_features(spark, planted_dir).repartition(3)
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("vol_up")).otherwise(
        F.col("vol_up")
    )
    altered_df = features_df.withColumns(
        {"vol_up": flipped_label, NEWS_TONE: F.lit(0.0)}
    )
    predictions_df = DirectionForecast(
        altered_df, ModelStore(spark, FAST_BOOSTING_SETTINGS, tmp_path).model
    ).predictions
    columns = ["ticker", "date", "prob_a"]
    assert_same_rows(
        predictions_df.select(columns), predicted[columns].to_dict("records")
    )


def test_cached_model_is_reused_only_for_same_training_inputs(
    spark, planted_dir, tmp_path, monkeypatch
):
    fit_calls = []
    train_classifier = boosting.train_classifier

    def train_classifier_spy(*args):
        fit_calls.append(args)
        return train_classifier(*args)

    monkeypatch.setattr(boosting, "train_classifier", train_classifier_spy)
    df = prediction.direction_features(spark, planted_dir).withColumn(
        "vol_up", F.lit(1)
    )
    cases = [
        (df, ["vix"], FAST_BOOSTING_SETTINGS, 1),
        (
            df.repartition(3).withColumn("returns", F.lit(0.0)),
            ["vix"],
            FAST_BOOSTING_SETTINGS,
            1,
        ),
        (df.withColumn("vix", F.col("vix") + 1), ["vix"], FAST_BOOSTING_SETTINGS, 2),
        (df, ["returns"], FAST_BOOSTING_SETTINGS, 3),
        (df, ["vix"], boosting.STUDY_BOOSTING, 4),
    ]
    for train_df, features, settings, expected_fit_count in cases:
        ModelStore(spark, settings, tmp_path).model(train_df, features)
        assert len(fit_calls) == expected_fit_count


def test_model_comparison_metrics_match_predictions(
    spark, planted_dir, table, predicted, tmp_path
):
    result = prediction.sentiment_predictive_value(
        spark, planted_dir, tmp_path, FAST_BOOSTING_SETTINGS
    ).first()
    saved_df = spark.read.parquet(f"{tmp_path}/direction_predictions.parquet")
    assert_same_rows(saved_df, predicted.to_dict("records"))
    assert (result.n_train, result.n_test) == (
        len(table) - len(predicted),
        len(predicted),
    )
    assert result.baseline_accuracy == pytest.approx(
        predicted.vol_up.value_counts(True).max()
    )
    assert result.accuracy_b == pytest.approx(
        (predicted.pred_b == predicted.vol_up).mean()
    )
    assert [result.auc_a, result.auc_b] == pytest.approx(aucs(predicted))
    assert 0 < result.ci_low < result.auc_gain < result.ci_high
    assert result.supported


def test_roc_curves_integrate_to_exact_auc(spark, planted_dir, predicted):
    curves = to_pandas(
        prediction.model_roc_curves(spark, planted_dir, FAST_BOOSTING_SETTINGS).orderBy(
            "point_no"
        )
    )
    for (model, curve), auc in zip(
        curves.groupby("model"), aucs(predicted), strict=True
    ):
        thresholds = sorted(set(predicted[f"prob_{model.lower()}"]), reverse=True)
        assert list(curve.threshold[1:]) == thresholds
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)


def test_regimes_split_test_rows_at_median_vix(spark, planted_dir, table, predicted):
    test_pdf = predicted.merge(table)
    expected = []
    for regime, regime_pdf in test_pdf.groupby(
        np.where(test_pdf.vix > test_pdf.vix.median(), STRESS_REGIME, CALM_REGIME)
    ):
        auc_a, auc_b = aucs(regime_pdf)
        metrics = {"auc_a": auc_a, "auc_b": auc_b, "auc_gain": auc_b - auc_a}
        expected.append(
            {
                "regime": regime,
                "n": len(regime_pdf),
                "n_up": regime_pdf.vol_up.sum(),
                **metrics,
            }
        )
    assert_same_rows(
        prediction.model_auc_by_regime(spark, planted_dir, FAST_BOOSTING_SETTINGS),
        expected,
    )


def test_tone_is_the_most_important_sentiment_feature(spark, planted_dir):
    ranked = to_pandas(
        prediction.feature_importance(
            spark, planted_dir, FAST_BOOSTING_SETTINGS
        ).orderBy("position")
    )
    assert sorted(ranked.feature) == sorted(FEATURES)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    sentiment_features = list(ranked.feature[ranked.is_sentiment])
    assert (sentiment_features[0], set(sentiment_features)) == (
        NEWS_TONE,
        set(SENTIMENT_FEATURES),
    )


def test_loss_curves_end_at_final_log_loss(spark, planted_dir, predicted):
    curves = to_pandas(
        prediction.boosting_loss_curve(
            spark, planted_dir, FAST_BOOSTING_SETTINGS
        ).orderBy("trees")
    )
    for model in "AB":
        curve = curves[curves.model == model]
        assert list(curve.trees) == list(range(1, FAST_BOOSTING_SETTINGS.trees + 1))
        assert curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
        final_loss = brute_force.log_loss(
            predicted.vol_up, predicted[f"prob_{model.lower()}"]
        )
        assert curve.test_loss.iloc[-1] == pytest.approx(final_loss)


def test_walk_forward_validation_trains_on_earlier_years_only(
    spark, planted_dir, table
):
    folds_df = prediction.walk_forward_validation(
        spark, planted_dir, (2020, 2023, 2030), FAST_BOOSTING_SETTINGS
    )
    empty_train_fold, middle_fold, empty_test_fold = folds_df.orderBy(
        "test_year"
    ).collect()
    years = np.array([date.year for date in table.date])
    assert (middle_fold.n_train, middle_fold.n_test) == (
        (years < 2023).sum(),
        (years == 2023).sum(),
    )
    assert middle_fold.auc_gain == middle_fold.auc_b - middle_fold.auc_a > 0.05
    assert (
        empty_train_fold.n_train,
        empty_train_fold.auc_a,
        empty_train_fold.baseline_accuracy >= 0.5,
    ) == (0, None, True)
    assert tuple(empty_test_fold) == (2030, len(table), 0, None, None, None, None)


def test_training_on_one_class_predicts_that_class(spark):
    rows = [
        ("A", day(n), float(n), int(n != 3), "train" if n < 2 else "test")
        for n in range(4)
    ]
    df = create_df(
        spark, rows, "ticker string, date date, vix double, vol_up int, split string"
    )
    forecast = DirectionForecast(df)
    assert {
        (row["prob_a"], row["pred_b"]) for row in records(forecast.predictions)
    } == {(1.0, 1)}
    assert tuple(forecast.importance().first()) == ("vix", 0.0, 1, False)
    assert forecast.loss_curves().isEmpty()
