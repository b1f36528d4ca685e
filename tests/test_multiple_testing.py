"""Test adjusted p-values against a reference Benjamini-Hochberg implementation."""

import random

import pytest

from tests.support import assert_rows, create_df, records
from tonevol.operators.multiple_testing import control_discovery_rate
from tonevol.plans import tone_effects


def adjust_p_value(p_value, p_values):
    family = [p for p in p_values if p is not None]
    if p_value is None:
        return len(family), None, False
    q_value = min(
        p * len(family) / sum(other <= p for other in family)
        for p in set(family)
        if p >= p_value
    )
    return len(family), q_value, q_value < 0.05


@pytest.mark.usefixtures("thin_slices")
def test_adjustment_handles_ties_zeros_and_nulls_across_many_slices(spark):
    rng = random.Random(4)
    families = {
        "mixed": [round(rng.random() ** 3, 3) for _ in range(200)]
        + [0.0] * 60
        + [1.0, None],
        "flat": [0.9 + i / 1_000 for i in range(90)],
        "single": [0.05],
        "untested": [None, None],
    }
    rows = [
        (name, n, p)
        for name, p_values in families.items()
        for n, p in enumerate(p_values)
    ]
    tests_df = create_df(
        spark, rows, "family string, n int, p_value double"
    ).repartition(3)
    result_df = control_discovery_rate(tests_df, ["family"])
    assert_rows(
        result_df,
        [(name, n, p, *adjust_p_value(p, families[name])) for name, n, p in rows],
    )
    assert result_df.filter("q_value NOT BETWEEN p_value AND 1").isEmpty()


def test_false_discovery_screen_adjusts_each_hypothesis_separately(spark, any_dir):
    tests_by_hypothesis = {
        "H1": tone_effects.sentiment_asymmetry_test(spark, any_dir).select(
            "ticker", "mean_diff", "p_welch"
        ),
        "H2": tone_effects.crisis_amplification_test(spark, any_dir).select(
            "ticker", "interaction_coef", "interaction_p"
        ),
    }
    expected = []
    for hypothesis, tests_df in tests_by_hypothesis.items():
        rows = [tuple(row.values()) for row in records(tests_df)]
        family = [p for *_, p in rows]
        expected += [
            (ticker, hypothesis, effect, p, *adjust_p_value(p, family))
            for ticker, effect, p in rows
        ]
    assert_rows(
        tone_effects.false_discovery_screen(spark, any_dir), expected, tolerance=1e-7
    )
