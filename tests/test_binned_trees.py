"""Tests for gradient-boosted trees on tables large enough to be trained in columnar blocks."""

import gc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import FAST_BOOSTING_SETTINGS, to_pandas
from tonevol.operators import binned_trees, boosting
from tonevol.operators.boosting import Boosting
from tonevol.runtime import application_folder

FEATURE_NAMES = ["vix", "returns", "volume_change"]
NUM_ROWS = 70_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic training data whose features have fewer distinct values than bins."""
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id",
        "string(id % 100) AS ticker",
        "date_from_unix_date(int(id div 100)) AS date",
        "round(sin(id), 1) AS vix",
        "round(cos(id * sqrt(2)), 1) AS returns",
        "round(sin(id * sqrt(3)), 1) AS volume_change",
        "int(sin(id) * (cos(id * sqrt(2)) + 0.3) + sin(id * sqrt(3)) / 3 > sin(id * sqrt(7))) AS vol_up",
    )


def probabilities(model, rows):
    return (
        to_pandas(boosting.predict_direction(model, rows))
        .sort_values("id")
        .prob.to_numpy()
    )


def test_each_tree_level_runs_one_task_without_shuffle(spark, rows):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_training_tasks(num_trees):
        sc.setLocalProperty("spark.jobGroup.id", f"fit-{num_trees}")
        try:
            boosting.train_classifier(rows, FEATURE_NAMES, Boosting(trees=num_trees))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"fit-{num_trees}"))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(stage.numCompletedTasks for stage in stages if stage)

    assert count_training_tasks(3) - count_training_tasks(1) == 2 * Boosting.depth


def test_matches_mllib_without_subsampling(rows, monkeypatch):
    settings = replace(
        FAST_BOOSTING_SETTINGS, row_share=1, feature_share=1, min_leaf_rows=1_500
    )
    binned_model = boosting.train_classifier(rows, FEATURE_NAMES, settings)
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", NUM_ROWS)
    mllib_model = boosting.train_classifier(rows, FEATURE_NAMES, settings)
    assert (
        type(binned_model.stages[-1])
        is boosting.BinnedTreesModel
        is not type(mllib_model.stages[-1])
    )
    metrics = {
        probabilities: rows,
        boosting.losses_by_tree: rows,
        boosting.importances: FEATURE_NAMES,
    }
    for metric, arg in metrics.items():
        np.testing.assert_allclose(
            metric(binned_model, arg), metric(mllib_model, arg), atol=1e-5
        )


def test_auc_with_subsampling_is_comparable_to_second_order_boosting(rows):
    continuous_df = rows.withColumn("vix", F.sin("id"))
    train = continuous_df.where("id < 50000")
    test = continuous_df.where("id >= 50000")
    settings = Boosting(trees=40)
    scores = probabilities(
        boosting.train_classifier(train, FEATURE_NAMES, settings), test
    )
    test_pdf = to_pandas(test)
    reference_scores = brute_force.boosted_scores(
        to_pandas(train), test_pdf, FEATURE_NAMES, settings
    )
    assert (
        brute_force.auc(test_pdf.vol_up, scores)
        > brute_force.auc(test_pdf.vol_up, reference_scores) - 0.01
    )


def test_model_depends_on_seed_but_not_partitioning_or_checkpointing(
    spark, rows, monkeypatch
):
    expected = binned_trees.fit(rows, FEATURE_NAMES, FAST_BOOSTING_SETTINGS, NUM_ROWS)
    assert (
        binned_trees.fit(
            rows, FEATURE_NAMES, replace(FAST_BOOSTING_SETTINGS, seed=1), NUM_ROWS
        )
        != expected
    )
    for name, value in {
        "MAX_TASK_ROWS": 20_000,
        "TREES_PER_UPDATE": 1,
        "TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(binned_trees, name, value)
    app_dir = Path(urlparse(application_folder(spark)).path)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    before = {*app_dir.iterdir(), *get_cached_rdds()}
    assert (
        binned_trees.fit(
            rows.repartition(7), FEATURE_NAMES, FAST_BOOSTING_SETTINGS, NUM_ROWS
        )
        == expected
    )
    assert {*app_dir.iterdir(), *get_cached_rdds()} <= before


def test_constant_features_predict_base_rate(rows):
    constant_df = rows.withColumn("vix", F.lit(1.0))
    model = boosting.train_classifier(constant_df, ["vix"], Boosting(trees=2))
    assert boosting.importances(model, ["vix"]) == [0]
    (probability,) = set(probabilities(model, constant_df))
    assert probability == pytest.approx(rows.agg(F.avg("vol_up")).first()[0], abs=0.01)


def test_joint_training_matches_separate_training(rows):
    feature_sets = [["volume_change", "vix"], FEATURE_NAMES]
    expected = [
        binned_trees.fit(rows, features, FAST_BOOSTING_SETTINGS, NUM_ROWS)
        for features in feature_sets
    ]
    assert (
        binned_trees.fit_ensembles(rows, feature_sets, FAST_BOOSTING_SETTINGS, NUM_ROWS)
        == expected
    )


def test_histogram_task_limits_objects_scanned_by_gc():
    assert len(gc.get_objects()) > binned_trees.MAX_SCANNED_OBJECTS
    try:
        binned_trees._compute_histograms((1, 0, 0), [], 0, iter([]))
        assert len(gc.get_objects()) < binned_trees.MAX_SCANNED_OBJECTS
    finally:
        gc.unfreeze()


def test_training_partitions_are_balanced(rows, monkeypatch):
    partition_sizes = []
    training_rows_cls = binned_trees._TrainingRows

    def record_partition_sizes(spark, blocks, *args):
        partition_sizes.extend(
            blocks.map(lambda block: len(block["labels"])).glom().map(sum).collect()
        )
        return training_rows_cls(spark, blocks, *args)

    monkeypatch.setattr(binned_trees, "_TrainingRows", record_partition_sizes)
    monkeypatch.setattr(binned_trees, "MAX_TASK_ROWS", NUM_ROWS // 4)
    binned_trees.fit(rows, FEATURE_NAMES, Boosting(trees=1), NUM_ROWS)
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < 1.2 * NUM_ROWS / 4


@pytest.mark.parametrize("depth", [0, 4, 6])
def test_run_length_encoding_does_not_change_models(rows, monkeypatch, depth):
    panel = rows.withColumn("mood", F.expr("if(id % 97 = 0, cos(id), sin(id div 100))"))
    labelled = panel.withColumn(
        "vol_up", F.expr("if(mood > cos(id * sqrt(5)), vol_up, 0)")
    )
    fit_args = (
        labelled,
        [["mood"], ["mood", *FEATURE_NAMES]],
        replace(FAST_BOOSTING_SETTINGS, depth=depth),
        NUM_ROWS,
    )
    rle_models = binned_trees.fit_ensembles(*fit_args)
    monkeypatch.setattr(binned_trees, "MAX_CHANGE_SHARE", 0)
    assert binned_trees.fit_ensembles(*fit_args) == rle_models
    assert (rle_models[1].gains[0] > 0) == (depth > 0)


@pytest.mark.parametrize("label", [0, 1])
def test_histogram_sums_are_exact_at_max_task_size(label):
    layout = [(-1, 0), (0, 0)]
    size = binned_trees.BLOCK_ROWS
    sign = 2 * label - 1
    block = {
        **binned_trees._laid_out(np.zeros((2, size), np.uint8), layout),
        "labels": np.full(size, label, np.uint8),
        "hashes": np.zeros(size, np.uint32),
        "odds": np.full((1, size), -99 * sign, np.float32),
    }
    blocks = [block] * (binned_trees.MAX_TASK_ROWS // size + 1)
    try:
        counts, sums = binned_trees._compute_histograms(
            (1, 0, 0), [(layout, [], [], [0])], layout, iter(blocks)
        )[0]
    finally:
        gc.unfreeze()
    assert counts[0, :, 0].tolist() == [size * len(blocks)] * 2
    assert (sums == sign * counts * binned_trees.TICKS_PER_UNIT).all()


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_training_uses_lookup_tables_for_finished_trees_without_changing_models(
    rows, monkeypatch, depth
):
    panel = rows.withColumn("mood", F.expr("sin(id div 100)"))
    labelled = panel.withColumn(
        "vol_up", F.expr("if(mood > cos(id * sqrt(5)), vol_up, 0)")
    )
    fit_args = (
        labelled,
        [["mood"], ["returns"], ["mood", *FEATURE_NAMES]],
        Boosting(trees=7, depth=depth),
        NUM_ROWS,
    )
    traverse = binned_trees._nodes

    def traverse_unfinished_only(levels, *args):
        if len(levels) == depth:
            raise AssertionError("a finished tree was walked")
        return traverse(levels, *args)

    with monkeypatch.context() as patch:
        patch.setattr(binned_trees, "_nodes", traverse_unfinished_only)
        lookup_models = binned_trees.fit_ensembles(*fit_args)
    monkeypatch.setattr(binned_trees, "MAX_TABLE_LEAVES", 0)
    assert binned_trees.fit_ensembles(*fit_args) == lookup_models


@pytest.mark.parametrize("depth", [0, 2, 4, 5])
def test_scores_match_full_tree_traversal(rows, monkeypatch, depth):
    ensemble = binned_trees.fit(
        rows, FEATURE_NAMES, Boosting(trees=3, depth=depth), NUM_ROWS
    )
    ensemble = ensemble._replace(trees=ensemble.trees * 7)
    bins = binned_trees._bin_features(
        rows.select(*FEATURE_NAMES).toArrow().columns, ensemble.edges
    )
    expected = binned_trees._sigmoid(
        binned_trees._add_tree_predictions(np.zeros(NUM_ROWS), ensemble.trees, bins)
    )
    if depth in (2, 4):
        monkeypatch.setattr(binned_trees, "_nodes", None)
    np.testing.assert_array_equal(
        rows.select(binned_trees.probability(ensemble)).toArrow()[0], expected
    )


def test_partition_count_above_core_count_rounds_up_to_multiple_of_cores(
    spark, rows, monkeypatch
):
    partition_counts = []
    training_rows_cls = binned_trees._TrainingRows

    def record_partition_count(spark, blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return training_rows_cls(spark, blocks, *args)

    monkeypatch.setattr(binned_trees, "_TrainingRows", record_partition_count)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    single_task_model = binned_trees.fit(
        rows, FEATURE_NAMES, Boosting(trees=1), NUM_ROWS
    )
    monkeypatch.setattr(binned_trees, "MAX_TASK_ROWS", NUM_ROWS // 4)
    assert (
        binned_trees.fit(rows, FEATURE_NAMES, Boosting(trees=1), NUM_ROWS)
        == single_task_model
    )
    assert partition_counts == [1, 6]
