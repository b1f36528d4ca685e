"""Check column expressions against known expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.support import collect_column, create_df
from tonevol.functions import labels, numeric, significance, times
from tonevol.functions.moments import pearson, sample_std
from tonevol.functions.payloads import parse_json_records


def evaluate(spark, function, inputs, *types):
    """Apply a column function to each input (a single value or an argument tuple) and return the results."""
    column_names = [f"argument_{index}" for index in range(len(types))]
    rows = [
        (n, *(value if len(types) > 1 else [value])) for n, value in enumerate(inputs)
    ]
    df = create_df(spark, rows, {"n": "int", **dict(zip(column_names, types))})
    return collect_column(
        df.withColumn("result", function(*map(F.col, column_names))), "result", "n"
    )


def test_additional_timestamp_formats_are_opt_in(spark):
    valid = {
        "03/01/2020": datetime(2020, 3, 1),
        "3/1/2020 23:30": datetime(2020, 3, 1, 23, 30),
        "12/31/2020 3:04:05": datetime(2020, 12, 31, 3, 4, 5),
        "Fri Mar 1 23:30:00 -0500 2020": datetime(2020, 3, 2, 4, 30),
        "SUN, 01 MAR 2020 3:30:00 +0530": datetime(2020, 2, 29, 22),
        "sun, 1 mar 2020 23:30:00 gmt": datetime(2020, 3, 1, 23, 30),
        "Sep 09, 2020": datetime(2020, 9, 9),
        "Mar 1, 2020 12:05 am": datetime(2020, 3, 1, 0, 5),
        "Mar 1, 2020 12:05 PM": datetime(2020, 3, 1, 12, 5),
    }
    invalid = [
        "02/30/2020",
        "13/01/2020",
        "3/1/20",
        "3/1/2020 24:00",
        " 3/1/2020",
        "3/1/2020\n",
        "3/1/0000",
    ]
    invalid += [
        "Mar 1, 2020 0:30 AM",
        "Mar 1, 2020 11:30",
        "March 1, 2020",
        "Mär 1, 2020",
        "Mar  1, 2020",
    ]
    invalid += [
        "Xyz, 1 Mar 2020 23:30:00 GMT",
        "Sun, 1 Mar 2020 23:30:60 GMT",
        "Sun Mar 1 3:30:00 GMT 2020",
        None,
    ]
    inputs = [*valid, *invalid]
    parsed = evaluate(
        spark,
        lambda text: times.parse_instant(text, list(times.TIME_FORMATS)),
        inputs,
        "string",
    )
    assert parsed == [valid.get(text) for text in inputs]
    assert set(evaluate(spark, times.parse_instant, inputs, "string")) == {None}


def test_timestamp_strings_are_parsed_to_utc(spark):
    cases = {
        "2020-03-01": datetime(2020, 3, 1),
        "2020-03-01 10:00:00": datetime(2020, 3, 1, 10),
        "2020-03-01T10:00:00.25Z": datetime(2020, 3, 1, 10, 0, 0, 250_000),
        "2020-03-01T10:00:00.12345": datetime(2020, 3, 1, 10, 0, 0, 123_450),
        "2020-03-01T23:30:00-05:00": datetime(2020, 3, 2, 4, 30),
        "2020-03-01 01:00:00+05:30": datetime(2020, 2, 29, 19, 30),
    }
    assert evaluate(spark, times.parse_instant, cases, "string") == list(cases.values())


def test_invalid_or_partial_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "junk",
        "2020",
        "2020-3-1",
        "2021-02-29",
        "0000-01-01",
        "2020-03-01Z",
        "2020-03-01T10:00",
        "2020-03-01T24:00:00",
        "2020-03-01T10:00:60",
        "2020-03-01\n",
        " 2020-03-01",
        "2020-03-01T10:00:00+0100",
        "2020-03-01T10:00:00 UTC",
    ]
    assert evaluate(spark, times.parse_instant, invalid, "string") == [None] * len(
        invalid
    )


def test_epoch_seconds_convert_to_utc_date(spark):
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        1_577_923_199: date(2020, 1, 1),
        2**62: None,
    }
    assert evaluate(spark, times.epoch_to_date, cases, "bigint") == list(cases.values())


def test_parse_decimal_accepts_only_plain_finite_numbers(spark):
    valid = {" 12.5 ": 12.5, "+.5": 0.5, "7.": 7.0, "-1E2": -100.0}
    invalid = dict.fromkeys(
        ["1,204.50", "$18.20", "-", "", "1d", "0x10", "NaN", "Infinity", "1e999"]
    )
    cases = {**valid, **invalid}
    assert evaluate(spark, numeric.parse_decimal, cases, "string") == list(
        cases.values()
    )


def test_undefined_log_ratios_are_null(spark):
    inputs = [
        (math.e, 1.0),
        (0.0, 100.0),
        (50.0, 0.0),
        (-1.0, 2.0),
        (None, 1.0),
        (1e308, 1e-308),
    ]
    assert (
        evaluate(spark, numeric.log_ratio, inputs, "double", "double")
        == [1.0] + [None] * 5
    )


def test_fear_greed_bands_include_upper_bound(spark):
    values = [25, 26, 45, 46, 55, 56, 75, 76, None]
    bands = [-1, -0.5, -0.5, 0, 0, 0.5, 0.5, 1, None]
    assert evaluate(spark, labels.fear_greed_band, values, "int") == bands


def test_labels_match_in_upper_lower_or_title_case_or_by_code(spark):
    text_labels = {
        "POSITIVE": 1,
        "Neutral": 0,
        "negative": -1,
        "pOsitive": None,
        "2": None,
    }
    codes = {0: -1, 1: 0, 2: 1, 3: None}
    inputs = [
        *[(label, None) for label in text_labels],
        *[(None, code) for code in codes],
    ]
    scores = evaluate(spark, labels.label_score, inputs, "string", "int")
    assert scores == [*text_labels.values(), *codes.values()]


def test_score_on_threshold_is_neutral(spark):
    classes = evaluate(spark, labels.tone_class, [0.2, -0.2, 0.2001, -0.2001], "double")
    assert classes == ["neutral", "neutral", "positive", "negative"]


def test_parse_json_records_requires_valid_json_with_array_field(spark):
    # The malformed payloads are synthetic.
    cases = {
        '{"data": [{"id": "a"}, 5, null, "x", {"id": "b"}]}': [
            "a",
            None,
            None,
            None,
            "b",
        ],
        ' {"data": []} ': [],
        '{"data": [{"id": "a"}]': None,
        '{"data": [{"id": "a"}]} junk': None,
        '{"data": [{"id": "a"}]}}': None,
        "{'data': [{'id': 'a'}]}": None,
        '[{"data": [{"id": "a"}]}]': None,
        '{"data": {"id": "a"}}': None,
        **{
            '{"data": [{"id": "a"}]}' + suffix: None for suffix in made_up.TRAILING_JUNK
        },
        **{
            '{"data": [{"id": "a"}, 5]}' + suffix: None
            for suffix in made_up.TRAILING_JUNK
        },
    }
    ids = evaluate(
        spark,
        lambda body: parse_json_records(body, "data", "id: string").id,
        cases,
        "string",
    )
    assert ids == list(cases.values())


def test_student_t_p_values_match_reference_tables(spark):
    inputs = [(2.228138852, 10.0), (1.0, 1.0), (0.0, 5.0), (None, 5.0), (1.0, None)]
    p_values = evaluate(
        spark, significance.student_two_sided, inputs, "double", "double"
    )
    assert p_values[:3] == pytest.approx([0.05, 0.5, 1.0], rel=1e-8)
    assert p_values[3:] == [None, None]


def test_student_t_tail_is_accurate_for_large_t_and_degrees_of_freedom(spark):
    inputs = [
        (t, dof) for t in (-3.0, 1e-4, 0.7, 8.0, 30.0) for dof in (4.5, 80.0, 1e6)
    ]
    p_values = evaluate(
        spark, significance.student_upper_tail, inputs, "double", "double"
    )
    expected = [brute_force.student_upper_tail(*case) for case in inputs]
    assert p_values == pytest.approx(expected, rel=1e-7, abs=0)


def test_normal_tails_are_flushed_to_zero_when_tiny(spark):
    p_values = evaluate(
        spark, significance.normal_upper_tail, [-1.0, 30.0, 37.3, None], "double"
    )
    expected = [
        brute_force.normal_upper_tail(-1),
        brute_force.normal_upper_tail(30),
        0.0,
    ]
    assert p_values[:3] == pytest.approx(expected, rel=1e-10, abs=0)
    assert p_values[3] is None


def test_correlation_p_value_edge_cases(spark):
    inputs = [(1.0, 3), (-1.0, 9), (1.0, 2), (None, 9), (0.0, 9)]
    assert evaluate(spark, significance.correlation_p, inputs, "double", "int") == [
        0,
        0,
        None,
        None,
        1,
    ]


def test_constant_column_is_detected_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.rand(1).alias("y")
    )
    x, y = F.col("x"), F.col("y")
    assert tuple(df.agg(sample_std(x), pearson(x, y), pearson(y, -y)).first()) == (
        0.0,
        None,
        -1.0,
    )
