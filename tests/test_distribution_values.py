"""Check quartiles, IQR fences, rankings, peaks and outliers against NumPy, using synthetic data."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows, day, create_df, append_input_rows, to_pandas
from tonevol.operators import outliers
from tonevol.operators.summaries import DESCRIPTIVE_VARIABLES, KEY_VARIABLES
from tonevol.plans import explore

pytestmark = pytest.mark.usefixtures("thin_slices")

SESSIONS = {"SPY": 160, "B": 80, "a": 80, "FLAT": 79, "ONE": 1}
PERIODS = [
    ("early", day(0), day(49)),
    ("overlap", day(40), day(99)),
    ("last", day(159), day(170)),
]
# Q1 is 10 and Q3 is 20, so the inner fences are -5 and 35 and the outer fences are -20 and 50.
IQR_BOUNDARY_VALUES = [-20.001, -20, -5.001, -5, 35, 35.001, 50, 50.001] + [
    10,
    15,
    20,
    20,
    10,
    12,
    18,
] * 56


@pytest.fixture(scope="module")
def panel():
    rng = np.random.default_rng(1)
    size = sum(SESSIONS.values())
    shared_volatility = rng.lognormal(-1, 0.7, 80).round(1)
    shared_volatility[[20, 60]] = 9.0
    return pd.DataFrame(
        {
            "ticker": np.repeat(list(SESSIONS), list(SESSIONS.values())),
            "date": [
                day(offset) for count in SESSIONS.values() for offset in range(count)
            ],
            "volatility_21d": [
                *rng.lognormal(-0.5, 0.5, 160).round(2),
                *shared_volatility,
                *shared_volatility[::-1],
                *[0.2] * 79,
                3,
            ],
            "parkinson_vol": 1e6 + rng.standard_t(2, size),
            "returns": np.where(
                rng.random(size) < 0.3, np.nan, rng.standard_t(2, size).round(0) / 64
            ),
            "vix": rng.permutation(IQR_BOUNDARY_VALUES),
            "fear_greed_value": [0, 100] + [50] * (size - 2),
            "polygon_sentiment_mean": np.nan,
            "polygon_positive_pct": [np.nan] * (size - 1) + [0.5],
            "polygon_negative_pct": 0.1,
        }
    )


@pytest.fixture(scope="module")
def folder(panel, tmp_path_factory):
    """Write the panel to an input directory, adding extreme rows that cleaning must drop."""
    folder, rows = tmp_path_factory.mktemp("distributions"), panel.to_dict("records")
    rows += [
        {**rows[5], "volatility_21d": 99},
        {**rows[5], "date": day(300), "volatility_21d": np.inf},
    ]
    append_input_rows(
        folder,
        "saved_panel",
        [{"row_id": row_id, **row} for row_id, row in enumerate(rows)],
    )
    append_input_rows(
        folder, "crisis_periods", [*PERIODS, ("backwards", day(30), day(10))]
    )
    return folder


def is_outlier(values, iqr_multiplier, of=None):
    q1, q3 = np.quantile(values if of is None else of, [0.25, 0.75])
    lower_fence = round(q1 - iqr_multiplier * (q3 - q1), 9)
    upper_fence = round(q3 + iqr_multiplier * (q3 - q1), 9)
    return (values < min(lower_fence, q1)) | (values > max(upper_fence, q3))


def compute_summary_stats(values):
    if values.empty:
        return 0, *[None] * 7
    stddev = values.std() if len(values) > 1 else None
    return (
        len(values),
        values.mean(),
        stddev,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )


def compute_whisker_stats(values):
    outlier_mask = is_outlier(values, 1.5)
    return values[~outlier_mask].min(), values[~outlier_mask].max(), outlier_mask.sum()


def compute_box_plot_stats(values):
    return (
        len(values),
        *np.quantile(values, [0.25, 0.5, 0.75]),
        *compute_whisker_stats(values),
    )


def get_non_null_values(panel):
    return {
        name: panel[name].dropna().astype(float)
        for name in KEY_VARIABLES
        if panel[name].notna().any()
    }


def test_summary_stats_match_numpy(spark, panel, folder):
    expected = [
        (name, *compute_summary_stats(panel[name].dropna()))
        for name in DESCRIPTIVE_VARIABLES
    ]
    assert_rows(explore.describe_columns(spark, folder), expected)


def test_value_on_outer_fence_is_not_an_outlier(spark, panel, folder):
    expected = [("polygon_sentiment_mean", None, None, None, None, 0, 0.0)]
    for name, values in get_non_null_values(panel).items():
        (q1, q3), count = np.quantile(values, [0.25, 0.75]), is_outlier(values, 3).sum()
        expected.append(
            (
                name,
                q1,
                q3,
                4 * q1 - 3 * q3,
                4 * q3 - 3 * q1,
                count,
                100 * count / len(panel),
            )
        )
    assert ("vix", 10, 20, -20, 50, 2, 0.5) in expected
    assert ("fear_greed_value", 50, 50, 50, 50, 2, 0.5) in expected
    assert_rows(explore.iqr_outliers(spark, folder), expected)


def test_whiskers_include_values_on_inner_fence(spark, panel, folder):
    expected = [
        (name, *compute_box_plot_stats(values))
        for name, values in get_non_null_values(panel).items()
    ]
    assert ("vix", 400, 10, 15, 20, -5, 35, 6) in expected
    assert_rows(explore.box_stats(spark, folder), expected)


def test_ranking_breaks_median_ties_by_ticker_code_point(spark, panel, folder):
    volatility = panel.groupby("ticker").volatility_21d
    assert volatility.median()["B"] == volatility.median()["a"]
    expected = [
        (
            ticker,
            position,
            *compute_box_plot_stats(volatility.get_group(ticker)),
            panel.volatility_21d.median(),
        )
        for position, ticker in enumerate(["ONE", "SPY", "B", "a", "FLAT"], 1)
    ]
    assert_rows(explore.ticker_volatility_ranking(spark, folder), expected)


def test_tied_peaks_resolve_to_earliest_date(spark, panel, folder):
    peaks = panel.loc[panel.groupby("ticker").volatility_21d.idxmax()].iloc[:, :4]
    assert list(peaks.set_index("ticker").date[["B", "a", "FLAT"]]) == [
        day(20),
        day(19),
        day(0),
    ]
    assert_rows(explore.peak_volatility(spark, folder), peaks.itertuples(index=False))
    top_episodes = to_pandas(
        explore.volatility_episodes(spark, folder).where("position = 1")
    ).merge(peaks)
    assert sorted(top_episodes.ticker[top_episodes.peak_date == top_episodes.date]) == [
        "B",
        "SPY",
        "a",
    ]


def test_outlier_days_lists_all_values_outside_whiskers(spark, panel, folder):
    expected = []
    for name, values in get_non_null_values(panel).items():
        (q1, q3), is_extreme = np.quantile(values, [0.25, 0.75]), is_outlier(values, 3)
        for index, value in values[is_outlier(values, 1.5)].items():
            side, excess = ("high", value - q3) if value > q3 else ("low", q1 - value)
            distance = excess / (q3 - q1) if q3 > q1 else None
            expected.append(
                (
                    panel.ticker[index],
                    panel.date[index],
                    name,
                    value,
                    side,
                    distance,
                    is_extreme[index],
                )
            )
    assert_rows(explore.outlier_days(spark, folder), expected)


def test_crisis_distributions_use_per_period_box_stats_and_global_fences(
    spark, panel, folder
):
    period_masks = {
        name: panel.date.between(start, end) for name, start, end in PERIODS
    }
    period_masks["outside"] = ~pd.DataFrame(period_masks).any(axis=1)
    expected = []
    for name, all_values in get_non_null_values(panel).items():
        baseline_rate = is_outlier(all_values, 3).mean()
        for period, in_period in period_masks.items():
            if len(values := all_values[in_period]):
                outlier_mask = is_outlier(values, 3, of=all_values)
                outlier_stats = (
                    outlier_mask.sum(),
                    100 * outlier_mask.mean(),
                    outlier_mask.mean() / baseline_rate,
                )
                expected.append(
                    (
                        period,
                        name,
                        *compute_summary_stats(values),
                        *compute_whisker_stats(values),
                        *outlier_stats,
                    )
                )
    assert_rows(explore.crisis_distributions(spark, folder), expected)


def test_surge_episode_spans_dips_and_nulls_but_requires_an_outlier(spark):
    # The quartiles are 1 and 2, so the upper fence is 3.5.
    baseline = [1.0] * 8 + [2.0] * 8
    values = [*baseline, 3, 9, 3, None, 9, 2, 3.5, 2, 12, *baseline, 9, 2.5, None]
    rows = [("A", day(offset), value) for offset, value in enumerate(values)] + [
        ("B", day(0), None)
    ]
    episodes_df = outliers.find_surge_episodes(
        create_df(spark, rows, "ticker string, date date, level double"), "level"
    )
    assert_rows(
        episodes_df,
        [
            ("A", 1, day(24), day(24), 1, 1, day(24), 12.0, 6.0, False),
            ("A", 2, day(16), day(20), 4, 2, day(17), 9.0, 4.5, False),
            ("A", 3, day(41), day(42), 2, 1, day(41), 9.0, 4.5, True),
        ],
    )
