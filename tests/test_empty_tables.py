"""On empty input tables, jobs with fixed-size output keep their row count and all others return no rows."""

import pytest

from tonevol.jobs import JOBS

ROW_COUNTS = {
    "select_post_source": 2,
    "source_volume": 2,
    "source_silences": 2,
    "validate_price_bars": 0,
    "explain_news_tone": 0,
    "coverage_gaps": 0,
    "outlier_days": 0,
    "crisis_distributions": 0,
    "volatility_episodes": 0,
    "false_discovery_screen": 0,
    "ingest_forum_posts": 0,
    "import_lexicon_file": 0,
    "score_forum_posts": 0,
    "clean_panel": 0,
    "sentiment_granger_test": 0,
    "stationarity_test": 0,
    "daily_search_trend": 2193,
    "panel_quality_report": 0,
    "panel_csv_round_trip": 0,
    "constant_profile": 23,
    "panel_overview": 2,
    "iqr_outliers": 6,
    "describe_columns": 8,
    "feature_histograms": 0,
    "approx_column_quantiles": 0,
    "ticker_volatility_ranking": 0,
    "distribution_drift": 0,
    "yearly_volatility_ranks": 0,
    "volatility_rank_migration": 0,
    "group_regime_contrasts": 0,
    "sentiment_smoothing_screen": 0,
    "correlation_matrix": 66,
    "volatility_correlations": 14,
    "volatility_rank_correlations": 14,
    "clustered_volatility_correlations": 14,
    "crisis_recovery": 0,
    "crisis_recovery_curves": 0,
    "pooled_asymmetry_test": 3,
    "pooled_interaction_regression": 0,
    "time_split_summary": 3,
    "feature_auc_screen": 0,
    "bootstrap_auc_difference": 1,
    "logistic_direction_baseline": 0,
    "feature_importance": 13,
    "walk_forward_validation": 3,
    "study_from_raw_sources": 3,
    "restated_bars_upsert": 0,
    "stream_bars_with_news": 0,
    "stream_direction_scores": 0,
}


@pytest.mark.parametrize(("name", "rows"), ROW_COUNTS.items())
def test_row_count(spark, empty_dir, name, rows):
    assert len(JOBS[name](spark, empty_dir).collect()) == rows
