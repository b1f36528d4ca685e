"""Check labels, splits, AUCs, the bootstrap and the logistic baseline against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    run_sql_definition,
    create_df,
    records,
    settings,
    to_pandas,
)
from tonevol.columns import FEATURES, MARKET_FEATURES
from tonevol.operators import bootstrap, direction, logistic, roc
from tonevol.operators.ranking import ROWS_PER_SLICE_SETTING
from tonevol.plans import prediction

SCORES_SCHEMA = "key int, label int, a double, b double"


@pytest.fixture(scope="module")
def scored_rows():
    """Generate labelled rows with a fine-grained score `a` and a mostly zero score `b`."""
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 400)
    a = np.round(rng.normal(labels * 0.3), 2)
    b = np.round(rng.normal(labels * 1.5)) * (rng.random(400) < 0.5)
    return list(zip(range(400), labels, a, b))


def test_label_is_positive_only_for_strict_increase(spark):
    rows = [("A", day(n), volatility) for n, volatility in enumerate((0.1, 0.2, 0.2))]
    panel_df = create_df(spark, rows, "ticker string, date date, parkinson_vol double")
    assert collect_column(direction.build_feature_table(panel_df), "vol_up") == [
        1,
        0,
        0,
    ]
    assert collect_column(
        direction.build_feature_table(panel_df, drop_unlabelled=True), "vol_up"
    ) == [1, 0]


@pytest.mark.parametrize(
    ("rows", "last_training_day"), [(1, 0), (5, 3), (6, 4), (7, 4), (16, 12)]
)
def test_training_cutoff_is_at_80_percent_of_rows(spark, rows, last_training_day):
    df = create_df(spark, [(day(n), 0) for n in range(rows)], "date date, vol_up int")
    assert direction.find_training_cutoff(df) == day(last_training_day)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    df = create_df(
        spark, zip((0, 0, 1, 1), (0.1, 0.5, 0.5, 0.9)), "label int, score double"
    )
    assert tuple(roc.roc_auc(df, "label", "score").first()) == (4, 2, 0.875)
    assert tuple(roc.roc_auc(df.where("label = 1"), "label", "score").first()) == (
        2,
        2,
        None,
    )
    assert roc.roc_curve(df.where("label = 1"), "label", "score").isEmpty()


def test_approximate_aucs_are_within_error_bound(spark, any_dir):
    features_pdf = to_pandas(run_sql_definition("direction_features", any_dir))
    by_year = features_pdf.groupby([date.year for date in features_pdf.date])
    estimates = records(prediction.approx_feature_auc(spark, any_dir))
    assert len(estimates) == len(FEATURES) * len(by_year)
    for row in estimates:
        year_pdf = by_year.get_group(row["calendar_year"])
        assert (row["n"], row["n_up"]) == (len(year_pdf), year_pdf.vol_up.sum())
        exact_auc = brute_force.auc(year_pdf.vol_up, year_pdf[row["feature"]])
        assert row["auc_estimate"] == pytest.approx(exact_auc, abs=prediction.AUC_ERROR)


def test_bootstrap_matches_resampling_with_replacement(spark, scored_rows):
    _, labels, a, b = map(np.array, zip(*scored_rows))
    resample_indices = np.random.default_rng(0).integers(
        0, len(labels), (3000, len(labels))
    )
    gains = np.array(
        [
            brute_force.auc(labels[idx], b[idx]) - brute_force.auc(labels[idx], a[idx])
            for idx in resample_indices
        ]
    )
    scores_df = create_df(spark, scored_rows, SCORES_SCHEMA)
    result = bootstrap.bootstrap_auc_difference(
        scores_df, ["key"], "label", "a", "b"
    ).first()
    assert result.auc_a == pytest.approx(brute_force.auc(labels, a), rel=1e-12)
    assert result.auc_b == pytest.approx(brute_force.auc(labels, b), rel=1e-12)
    assert result.gain_mean == pytest.approx(gains.mean(), abs=0.25 * gains.std())
    expected_ci = np.quantile(gains, [0.025, 0.975])
    assert [result.ci_low, result.ci_high] == pytest.approx(
        expected_ci, abs=0.6 * gains.std()
    )
    assert result.supported == (result.ci_low > 0)


def test_resampled_aucs_are_independent_of_partitioning(spark, scored_rows, request):
    def collect_resampled_aucs(df):
        return records(
            bootstrap.compute_resampled_aucs(
                df, ["key"], "label", ["a", "b"], resamples=30
            )
        )

    scores_df = create_df(spark, scored_rows, SCORES_SCHEMA)
    expected = collect_resampled_aucs(scores_df)
    request.getfixturevalue("thin_slices")
    assert_same_rows(
        collect_resampled_aucs(scores_df.repartition(5)), expected, tolerance=0
    )


def test_low_cardinality_scores_are_partitioned_without_skew(spark):
    scores_df = spark.range(100_000).selectExpr(
        "'a' AS variable", "double(id % 5) AS value", "xxhash64(id) AS stream"
    )
    with settings(spark, {ROWS_PER_SLICE_SETTING: 2_000}):
        partitioned_df = bootstrap.partition_scores(scores_df)
    assert (
        partitioned_df.groupBy(*bootstrap.GROUP_KEYS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_500
    )
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() > 25


def test_both_scores_use_the_same_resamples(spark, scored_rows):
    scores_df = create_df(spark, scored_rows, SCORES_SCHEMA).selectExpr(
        "key", "label", "a", "exp(a) AS b"
    )
    result = bootstrap.bootstrap_auc_difference(
        scores_df, ["key"], "label", "a", "b"
    ).first()
    assert (result.ci_low, result.ci_high, result.supported) == (0, 0, False)


def test_single_class_bootstrap_returns_null_metrics(spark, scored_rows):
    scores_df = create_df(spark, scored_rows, SCORES_SCHEMA).where("label = 0")
    result = bootstrap.bootstrap_auc_difference(
        scores_df, ["key"], "label", "a", "b"
    ).first()
    assert tuple(result) == (None, None, None, None, None, False)


def test_bootstrap_job_uses_test_split(spark, any_dir):
    test_pdf = to_pandas(run_sql_definition("direction_features", any_dir)).query(
        "split == 'test'"
    )
    result = prediction.bootstrap_auc_difference(spark, any_dir).first()
    assert result.n == len(test_pdf)
    assert result.auc_a == pytest.approx(
        brute_force.auc(test_pdf.vol_up, test_pdf.intraday_range)
    )
    assert result.auc_b == pytest.approx(
        brute_force.auc(test_pdf.vol_up, test_pdf.polygon_negative_pct)
    )
    assert result.ci_low < result.auc_b - result.auc_a < result.ci_high


def test_logistic_baselines_converge_to_optimum(spark, any_dir):
    features_pdf = to_pandas(run_sql_definition("direction_features", any_dir))
    labels = features_pdf.vol_up.to_numpy()
    is_train = (features_pdf.split == "train").to_numpy()
    fits = {
        row.model: row
        for row in prediction.logistic_direction_baseline(spark, any_dir).collect()
    }
    for model, features in {"A": list(MARKET_FEATURES), "B": list(FEATURES)}.items():
        fit, values = fits[model], features_pdf[features]
        scaled = (values - values[is_train].mean()) / values[is_train].std()
        design_matrix = np.column_stack([np.ones(len(features_pdf)), scaled])
        optimum = brute_force.ridge_logistic(
            design_matrix[is_train], labels[is_train], logistic.PENALTY
        )
        probs = 1 / (1 + np.exp(-design_matrix @ fit.coefficients))
        assert fit.coefficients == pytest.approx(optimum, abs=3e-4)
        assert (fit.n_train, fit.n_test) == (is_train.sum(), (~is_train).sum())
        assert fit.train_loss == pytest.approx(
            brute_force.log_loss(labels[is_train], probs[is_train])
        )
        assert fit.test_loss == pytest.approx(
            brute_force.log_loss(labels[~is_train], probs[~is_train])
        )
        assert fit.test_auc == pytest.approx(
            brute_force.auc(labels[~is_train], probs[~is_train])
        )


def test_feature_constant_in_training_is_standardized_to_zero(spark):
    rows = [
        ("train", 0.1, 1.0),
        ("train", 0.1, 2.0),
        ("train", 0.1, 3.0),
        ("test", 7.0, 5.0),
    ]
    scaled_df = logistic.standardize(
        create_df(spark, rows, "split string, x double, y double"), ["x", "y"]
    )
    assert tuple(scaled_df.where("split = 'test'").first()) == ("test", 0, 3)
