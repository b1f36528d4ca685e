"""End-to-end tests of the study, starting from a saved panel or from the raw feeds."""

import re

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    copy_tables_except,
    day,
    run_sql_definition,
    read_text,
    records,
    append_input_rows,
    to_pandas,
)
from tonevol import definitions
from tonevol.columns import OHLCV_COLUMNS, HIGH_TONE, LOW_TONE
from tonevol.operators.cleaning import REQUIRED_COLUMNS
from tonevol.plans import inputs, study
from tonevol.sources.storage import Location

DELIVERED_PANEL_JOBS = (
    "clean_panel",
    "missing_profile",
    "constant_profile",
    "iqr_outliers",
    "describe_columns",
    "ticker_stats",
    "correlation_matrix",
    "volatility_correlations",
    "capm_fit",
    "abnormal_returns",
    "model_roc_curves",
    "asymmetry_regression",
    "interaction_regression",
    "direction_predictions",
)


@pytest.fixture(scope="module")
def built_dir(tiny_dir, tmp_path_factory):
    """Return a directory whose ``saved_panel`` table is built from the SQL definitions."""
    directory = tmp_path_factory.mktemp("built")
    rows = records(run_sql_definition("build_panel", tiny_dir))
    append_input_rows(
        directory,
        "saved_panel",
        [
            {**r, **dict.fromkeys(OHLCV_COLUMNS), "row_id": n}
            for n, r in enumerate(rows)
        ],
    )
    return directory


def values(spark, directory, table, column):
    return {
        row[column]
        for row in spark.read.parquet(f"{directory}/{table}.parquet").collect()
    }


def test_injected_effects_support_all_hypotheses(spark, planted_dir, tmp_path):
    summary_df = study.study_results_summary(
        spark, planted_dir, tmp_path, boosting=FAST_BOOSTING_SETTINGS
    )
    verdicts = dict(summary_df.select("hypothesis", "verdict").collect())
    assert verdicts == {"H1": "Supported", "H2": "Supported", "H3": "Supported"}
    assert all(
        pq.read_table(tmp_path / f"{table}.parquet").num_rows
        for table in DELIVERED_PANEL_JOBS
    )
    assert read_text(tmp_path / "verdicts").count("  Supported (n=") == 3


def test_missing_columns_are_excluded_from_tables_and_models(
    spark, planted_dir, tmp_path
):
    columns = [
        "row_id",
        "date",
        "ticker",
        "volatility_21d",
        "parkinson_vol",
        "vix",
        "polygon_sentiment_mean",
    ]
    panel = pq.read_table(f"{planted_dir}/saved_panel.parquet", columns=columns)
    pq.write_table(panel, tmp_path / "saved_panel.parquet")
    summary_df = study.study_results_summary(
        spark, tmp_path, tmp_path, "UNLISTED", FAST_BOOSTING_SETTINGS
    )
    h1, h2, h3 = summary_df.orderBy("hypothesis").collect()
    assert {(row.n, row.p_value, row.verdict) for row in (h1, h2)} == {
        (0, None, "Not supported")
    }
    assert h3.verdict == "Supported"
    assert values(spark, tmp_path, "describe_columns", "variable") == set(columns[3:])
    assert values(spark, tmp_path, "feature_importance", "feature") == set(columns[3:])
    terms = values(spark, tmp_path, "asymmetry_regression", "term")
    assert terms == {"intercept", "sent_neg", "sent_pos", "vix"}


def test_volatility_only_panel_supports_no_hypotheses(spark, planted_dir, tmp_path):
    panel = pq.read_table(
        f"{planted_dir}/saved_panel.parquet", columns=list(REQUIRED_COLUMNS)
    )
    pq.write_table(panel, tmp_path / "saved_panel.parquet")
    summary_df = study.study_results_summary(
        spark, tmp_path, tmp_path, boosting=FAST_BOOSTING_SETTINGS
    )
    assert [row.verdict for row in summary_df.collect()] == ["Not supported"] * 3
    assert values(spark, tmp_path, "model_auc_by_regime", "regime") == set()


def test_study_runs_from_raw_feeds_and_restarts_from_saved_panel(
    spark, tiny_dir, built_dir, tmp_path
):
    summary_df = study.study_from_raw_sources(
        spark, tiny_dir, tmp_path, boosting=FAST_BOOSTING_SETTINGS
    )
    h1, h2, h3 = rows = records(summary_df.orderBy("hypothesis"))
    spy_days = to_pandas(run_sql_definition("sentiment_days", built_dir)).query(
        "ticker == 'SPY'"
    )
    expected = brute_force.two_sample_test(
        *(spy_days.vol_next[spy_days.sent_group == g] for g in (LOW_TONE, HIGH_TONE))
    )
    assert (h1["statistic"], h1["p_value"]) == pytest.approx(
        (expected["t"], expected["p_welch"])
    )
    assert h2["n"] == len(spy_days)
    assert h3["n"] == len(
        to_pandas(run_sql_definition("direction_features", built_dir)).query(
            "split == 'test'"
        )
    )
    assert (tmp_path / "quality_report").exists()
    assert_same_rows(
        study.study_results_summary(
            spark, tmp_path, tmp_path, boosting=FAST_BOOSTING_SETTINGS
        ),
        rows,
    )


def test_benchmark_tone_effect_matches_sentiment_group_means(
    spark, tiny_dir, built_dir
):
    expected = [
        row
        for row in records(run_sql_definition("sentiment_group_means", built_dir))
        if row["ticker"] == "SPY"
    ]
    assert len(expected) == 3
    assert_same_rows(study.benchmark_tone_effect(spark, tiny_dir), expected)


def test_publish_overwrites_previous_release_and_returns_manifest(
    spark, empty_dir, planted_dir, tmp_path
):
    input_dir = copy_tables_except(planted_dir, tmp_path)
    release_dir = tmp_path / "release"
    append_input_rows(input_dir, "crisis_periods", [("slump", day(20), day(400))])
    empty_input_manifest = to_pandas(
        study.publish_study_report(spark, empty_dir, release_dir)
    )
    manifest = to_pandas(
        study.publish_study_report(
            spark, input_dir, release_dir, boosting=FAST_BOOSTING_SETTINGS
        )
    )
    assert (
        len(set(manifest.table_name))
        == len(manifest)
        == len(empty_input_manifest)
        == 29
    )
    assert empty_input_manifest.auc_gain.isna().all()
    for name, row_count, ticker_count, point_count, _ in manifest.fillna(-1).itertuples(
        index=False
    ):
        table = pq.read_table(release_dir / f"{name}.parquet")
        assert (row_count, point_count) == (
            (-1, len(table)) if name == "model_roc_curves" else (len(table), -1)
        )
        assert ticker_count == (
            len(table["ticker"].unique()) if "ticker" in table.column_names else -1
        )
        if name in definitions.names():
            assert_same_rows(table, run_sql_definition(name, input_dir))
    auc_gains = list(manifest.auc_gain.dropna())
    assert auc_gains == pytest.approx([auc_gains[0]] * 3, abs=1e-9)
    metrics_pattern = rf"auc_a=.*auc_b=.*auc_gain={auc_gains[0]:.4f}, ci_low=.*ci_high="
    assert re.search(metrics_pattern, read_text(release_dir / "verdicts"))


def test_csv_panel_is_parsed_once_and_preserves_row_order(spark, tmp_path):
    # Synthetic rows; deduplication must keep the first row for each date.
    lines = [f"SPY,{day(n % 5)},0.2,{n}" for n in range(50)]
    (tmp_path / "saved_panel.csv").write_text(
        "\n".join([",".join(REQUIRED_COLUMNS), *lines])
    )
    with inputs.delivered_and_cleaned(spark, tmp_path) as (raw_df, cleaned_df):
        files = {*raw_df.inputFiles(), *cleaned_df.inputFiles()}
        assert {file.rsplit(".")[-1] for file in files} == {"parquet"}
        assert_same_rows(raw_df, records(inputs.read_raw_panel(spark, tmp_path)))
        assert_same_rows(
            cleaned_df, records(inputs.load_cleaned_panel(spark, tmp_path))
        )
    assert not any(Location(spark, file).exists() for file in files)
