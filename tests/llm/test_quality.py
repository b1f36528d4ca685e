"""Tests for the additive model and the quality classifier, evaluated on held-out data."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    generate_low_quality_text,
    get_physical_plan,
    generate_prose,
    write_input_table,
)
from tests.support import assert_same_rows, collect_column, create_df, to_pandas
from tonevol.llm import quality, queries
from tonevol.llm.additive_model import AdditiveSettings, fit_additive_model
from tonevol.llm.training import sample_training_data


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(4_000, 6))
    labels = ((features[:, 1] > 0) != (features[:, 4] > 0)).astype(int)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(
            features[:3_000], labels[:3_000], AdditiveSettings(pairs=num_pairs)
        )
        return (
            model,
            ((model.probabilities(features[3_000:]) >= 0.5) == labels[3_000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 4)
    assert fit_and_evaluate(0)[1] < 0.6 < 0.95 < accuracy


def fit_reference_tree(values, gradient, hessian, thresholds, depth):
    """Fit a greedy single-feature tree on raw values rather than histograms and return its prediction function."""

    def leaf_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    threshold = max(
        [np.inf, *thresholds],
        key=lambda t: round(leaf_score(values <= t) + leaf_score(values > t), 9),
    )
    if depth == 0 or threshold == np.inf:
        return lambda x: np.full(len(x), gradient.sum() / (hessian.sum() + 1))
    left, right = (
        fit_reference_tree(
            values[mask], gradient[mask], hessian[mask], thresholds, depth - 1
        )
        for mask in (values <= threshold, values > threshold)
    )
    return lambda x: np.where(x <= threshold, left(x), right(x))


def fit_reference_quadrant_tree(features, gradient, hessian, thresholds):
    """Fit the best tree that splits each of two features once and return its prediction function."""

    def get_quadrant(x, split):
        return (x > split) @ [2, 1]

    def get_leaf_values(split):
        quadrants = get_quadrant(features, split)
        return np.bincount(quadrants, gradient) / (np.bincount(quadrants, hessian) + 1)

    best_split = max(
        product(thresholds, thresholds),
        key=lambda split: get_leaf_values(split)[get_quadrant(features, split)]
        @ gradient,
    )
    return lambda x: get_leaf_values(best_split)[get_quadrant(x, best_split)]


def test_lookup_tables_match_reference_boosted_trees():
    rng = np.random.default_rng(1)
    thresholds = [0.5, 1.5, 2.5, 3.5, 4.5]
    x_train = rng.integers(6, size=(600, 2)).astype(float)
    x_test = rng.uniform(-2, 8, (200, 2))
    labels = (x_train[:, 0] * (x_train[:, 1] - 2) + rng.normal(0, 3, 600) > 1).astype(
        int
    )
    x_all = np.vstack([x_train, x_test])
    log_odds = np.full(len(x_all), np.log((labels.sum() + 1) / (601 - labels.sum())))
    for feature in [0, 1] * 4 + [None] * 3:
        predicted = 1 / (1 + np.exp(-log_odds[:600]))
        derivatives = labels - predicted, predicted * (1 - predicted)
        if feature is None:
            log_odds += 0.3 * fit_reference_quadrant_tree(
                x_train, *derivatives, thresholds
            )(x_all)
        else:
            log_odds += 0.3 * fit_reference_tree(
                x_train[:, feature], *derivatives, thresholds, 2
            )(x_all[:, feature])
    model = fit_additive_model(
        x_train, labels, AdditiveSettings(cycles=4, pair_cycles=3, learning_rate=0.3)
    )
    assert model.probabilities(x_all) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_extracts_expected_text_features():
    features = dict(
        zip(
            quality.FEATURES,
            quality.measure("É go go!\n\n4 \N{FIRE}\n4 \N{FIRE}".encode()),
            strict=True,
        )
    )
    char_counts = {
        "letters": 4,
        "capitals": 1,
        "digits": 2,
        "spaces": 7,
        "exclamations": 1,
        "symbols": 2,
    }
    expected = {
        "words": 7,
        "distinct_words": 5 / 7,
        "repeated_lines": 3 / 17,
        "finished_lines": 1 / 3,
    }
    expected |= {char_class: count / 17 for char_class, count in char_counts.items()}
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_scores_unseen_and_edge_case_texts_without_truncation_or_shuffle(spark):
    rng = random.Random(5)
    docs_df = create_documents_df(
        spark,
        [
            (
                n,
                (
                    generate_prose(rng, rng.randint(2, 40))
                    if n % 3
                    else generate_low_quality_text(rng)
                ),
            )
            for n in range(300)
        ],
    )
    labels_df = create_df(
        spark, [(n, int(n % 3 > 0)) for n in range(300)], "doc_id bigint, quality int"
    )
    model = quality.fit_quality_model(
        sample_training_data(docs_df, labels_df, "quality")
    )
    texts = [
        generate_prose(rng),
        generate_prose(rng, 9_000),
        generate_low_quality_text(rng),
        generate_prose(rng, 50) + " BA!!" * 50_000,
        None,
        "",
    ]
    scored_df = create_df(spark, enumerate(texts), "n int, text string").withColumn(
        "score", quality.quality_score(model, F.col("text"))
    )
    scores = collect_column(scored_df, "score", "n")
    assert [score >= 0.5 for score in scores[:4]] == [True, True, False, False]
    assert 0 <= scores[4] == scores[5] <= 1
    assert "Exchange" not in get_physical_plan(scored_df)
    assert quality.build_lookup_tables(spark, model).count() == sum(
        term.table.size for term in model.terms
    )


def test_training_sample_respects_max_rows_and_skips_invalid_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, None),
            (4, "b"),
            (5, "c"),
            (6, "d"),
            (None, "e"),
        ],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (9, 1),
        (None, 1),
    ]
    labels_df = create_df(spark, label_rows, "doc_id bigint, quality int")
    sample_df = sample_training_data(docs_df, labels_df, "quality").select(
        "text", "label"
    )
    assert sample_df.orderBy("text").collect() == [(None, 0), ("a", 1), ("d", 0)]
    assert sample_training_data(docs_df, labels_df, "quality", max_rows=1).count() == 1


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    scored_pdf = to_pandas(queries.quality_classifier(spark, data_dir))
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(queries.quality_classifier, 1, 3), (queries.toxicity_grammar, 0, 5)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tiny_dir, tmp_path, job, fold, folds
):
    pq.write_table(
        pq.read_table(f"{tiny_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    labels = pq.read_table(f"{tiny_dir}/labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    write_input_table(tmp_path, "labels", labels)
    assert_same_rows(job(spark, tmp_path), job(spark, tiny_dir), tolerance=0)
