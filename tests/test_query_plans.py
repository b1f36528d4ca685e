"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from tests.support import get_shuffle_partition_sizes
from tonevol.jobs import JOBS
from tonevol.operators import hypotheses
from tonevol.runtime import cached

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_job(job_name):
        JOBS[job_name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("score_articles", 0),
        ("score_posts", 0),
        ("price_features", 2),
        ("clean_panel", 1),
        ("sentiment_group_means", 1),
        ("regime_slopes", 1),
        ("regime_sample", 1),
        ("group_regime_contrasts", 1),
        ("sentiment_lead_lag", 1),
        ("sentiment_smoothing_screen", 1),
        ("crisis_period_stats", 1),
        ("volatility_episodes", 1),
        ("coverage_gaps", 2),
        ("crisis_recovery", 2),
        ("explain_news_tone", 2),
        ("abnormal_returns", 2),
        ("rolling_beta", 2),
        ("ticker_news_sentiment", 2),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_slow_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Arguments: hashpartitioning") == shuffles
    assert not any(
        operator in plan for operator in (*SLOW_OPERATORS, "SinglePartition")
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("abnormal_returns")
    assert "EqualTo(ticker,SPY)" in plan
    assert all(
        "vix" not in read_schema for read_schema in re.findall("ReadSchema: .*", plan)
    )
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan_of("price_features")


@pytest.mark.parametrize("name", ["ticker_news_sentiment", "explain_news_tone"])
def test_each_text_is_parsed_and_scored_once(plan_of, name):
    plan = plan_of(name)
    assert [
        plan.count(call) for call in ("from_json(", "RLIKE(", "regexp_extract_all(")
    ] == [1, 1, 1]


def test_filter_on_score_does_not_recompute_score(spark, tiny_dir, capsys):
    JOBS["score_articles"](spark, tiny_dir).filter("score BETWEEN 0.1 AND 0.5").explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1


def test_duplicates_are_reduced_before_shuffle(plan_of):
    assert "partial_min_by" in plan_of("price_features")
    assert "row_number(), 3, Partial" in plan_of("first_volatility_rows")


def test_out_of_period_news_is_filtered_before_scoring(plan_of):
    # A formatted plan lists its nodes bottom-up, starting at the scan.
    nodes = plan_of("daily_news_sentiment").split("\n\n")
    (scoring_index,) = [
        i for i, node in enumerate(nodes) if "regexp_extract_all(" in node
    ]
    assert any(
        "Filter" in node and "<= 2026-01-01" in node for node in nodes[1:scoring_index]
    )


def test_cached_sentiment_days_stay_partitioned_by_ticker(spark, tiny_dir):
    with cached(JOBS["sentiment_days"](spark, tiny_dir)) as days_df:
        for result_df in (
            hypotheses.asymmetry_test(days_df),
            hypotheses.asymmetry_regression(days_df),
        ):
            assert result_df.collect()
            assert get_shuffle_partition_sizes(result_df) == []
