"""Tests for reading feeds with varying schemas and for reading and writing panel files."""

import json
import logging
import math
from datetime import UTC, datetime

import pytest

from tests import made_up
from tests.support import (
    TABLES,
    assert_same_rows,
    collect_column,
    day,
    create_df,
    records,
    append_input_rows,
)
from tonevol.plans import feeds, quality, sentiment
from tonevol.plans.inputs import FeedOptions, read_raw_panel
from tonevol.settings import STUDY_PERIOD, Period
from tonevol.sources import posts
from tonevol.sources.catalog import Catalog
from tonevol.sources.panel_files import read_panel, write_panel


def create_feed_df(spark, count, text_column="text"):
    rows = [(n, "2020-05-05", "hello") for n in range(count)] + [
        (-1, "2019-05-05", "early")
    ]
    return create_df(spark, rows, f"id bigint, created string, {text_column} string")


def test_post_columns_resolve_to_first_matching_alias(spark):
    rows = [
        ("17", "2020-01-09", datetime(2020, 1, 3, 23, tzinfo=UTC), "second", "first", 2)
    ]
    schema = "id string, created string, timestamp timestamp, body string, tweet string, Sentiment bigint"
    (post,) = posts.normalize_feed(create_df(spark, rows, schema), "other").collect()
    assert tuple(post) == ("other", 17, day(2), "first", None, 2)


def test_date_column_is_accepted_as_timestamp(spark):
    feed_df = create_df(spark, [(day(4), "hello")], "Date date, message string")
    (post,) = posts.normalize_feed(feed_df, "other").collect()
    assert tuple(post) == ("other", None, day(4), "hello", None, None)


def test_selects_first_feed_with_enough_usable_posts(spark):
    candidates = {
        "textless": create_feed_df(spark, 500, text_column="Text"),
        "short": create_feed_df(spark, 99),
        "enough": create_feed_df(spark, 100),
        "large": create_feed_df(spark, 500),
    }
    assert posts.first_usable_feed(candidates.items(), STUDY_PERIOD)[0] == "enough"
    comparison = (
        posts.compare_feeds(candidates, STUDY_PERIOD).orderBy("priority").collect()
    )
    assert [tuple(row) for row in comparison] == [
        ("textless", 1, 501, 0, 0, False, False),
        ("short", 2, 100, 100, 99, False, False),
        ("enough", 3, 101, 101, 100, True, True),
        ("large", 4, 501, 501, 500, True, False),
    ]


def test_reads_csv_and_json_lines_tables(spark, tmp_path):
    (tmp_path / "index_closes.csv").write_text(
        "quote_id,symbol,Date,Close\n1,^VIX,2020-01-02,12.5\n2,^TNX,2020-01-02,n/a\n"
    )
    body = json.dumps({"results": [{"published_utc": "2020-01-03", "title": "Up"}]})
    (tmp_path / "news_pages.json").write_text(
        json.dumps({"page_id": 1, "ticker": "A", "body": body})
    )
    assert tuple(feeds.macro_series(spark, tmp_path).first()) == (day(1), 12.5, None)
    assert tuple(
        feeds.news_articles(spark, tmp_path).select("date", "title").first()
    ) == (day(2), "Up")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_bars"):
        Catalog(spark, tmp_path).read("price_bars")


def test_rejects_table_stored_in_multiple_formats(spark, tmp_path):
    append_input_rows(tmp_path, "lexicon", [])
    (tmp_path / "lexicon.csv").write_text("token,valence\n")
    with pytest.raises(ValueError, match="as parquet and as csv"):
        Catalog(spark, tmp_path).read("lexicon")


def replace_blanks_with_null(rows):
    def is_blank(value):
        return value == "" or (isinstance(value, float) and math.isnan(value))

    return [
        {name: None if is_blank(v) else v for name, v in row.items()} for row in rows
    ]


def test_csv_round_trip_preserves_edge_case_text_and_numbers(spark, tmp_path):
    texts = [
        " padded ",
        " ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    texts += ["back\\slash\\", "#first", "NULL", "NaN", "東区\N{FIRE}", "\t", "", None]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, math.nan]
    rows = [
        {
            "row_id": 2**63 - 1 - n,
            "date": day(n),
            "ticker": "A",
            "open": text,
            "returns": numbers[n % len(numbers)],
            "fear_greed_value": -n,
            "missing_flags": text,
        }
        for n, text in enumerate(texts)
    ]
    append_input_rows(tmp_path / "in", "saved_panel", rows)
    expected = replace_blanks_with_null(
        records(create_df(spark, rows, TABLES["saved_panel"]))
    )
    first_pass_df = quality.panel_csv_round_trip(
        spark, tmp_path / "in", tmp_path / "once"
    )
    second_pass_df = quality.panel_csv_round_trip(
        spark, tmp_path / "once", tmp_path / "twice"
    )
    assert_same_rows(first_pass_df, expected, tolerance=0)
    assert_same_rows(second_pass_df, expected, tolerance=0)


def test_csv_round_trip_preserves_sample_panel(spark, data_dir):
    panel_df = read_raw_panel(spark, data_dir)
    result_df = quality.panel_csv_round_trip(spark, data_dir)
    assert result_df.dtypes == panel_df.dtypes
    assert_same_rows(
        result_df, replace_blanks_with_null(records(panel_df)), tolerance=0
    )


def test_rerun_overwrites_panel_and_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    schema = "date date, ticker string"
    write_panel(create_df(spark, [(day(0), "OLD"), (day(1), "OLD")], schema), tmp_path)
    path = write_panel(create_df(spark, [(day(0), "NEW")], schema), tmp_path)
    assert records(read_panel(spark, path)) == [{"date": day(0), "ticker": "NEW"}]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_cleans_csv_written_by_pandas(spark, tmp_path):
    (tmp_path / "saved_panel.csv").write_text(
        "date,ticker,Close,volatility_21d,parkinson_vol,volume_change,fear_greed_value\r\n"
        "2020-01-01,A,10.5,,,,53.0\r\n"
        "2020-01-02,A,11.5,0.2,0.3,inf,\r\n"
        "2020-01-02,A,99.0,0.9,0.9,0.9,9.0\r\n"
    )
    (row,) = quality.clean_panel(spark, tmp_path).collect()
    assert tuple(row) == (day(1), "A", 11.5, 0.2, 0.3, None, 53)


def test_forum_ingestion_parses_dates_and_logs_rejected_count(spark, tmp_path, caplog):
    # The posts are synthetic.
    late_night_post = (1, None, "Wed Jan 01 23:30:00 -0500 2020", " hi ")
    rows = [
        late_night_post,
        late_night_post,
        (2, "A", "2020-01-03", None),
        (3, "A", "soon", "x"),
        (4, "A", None, "x"),
    ]
    append_input_rows(tmp_path, "forum_posts", rows)
    with caplog.at_level(logging.INFO, "tonevol"):
        ingested_df = feeds.ingest_forum_posts(spark, tmp_path, tmp_path)
    assert [tuple(row.values()) for row in records(ingested_df.orderBy("post_id"))] == [
        *[("forum_posts", 1, None, datetime(2020, 1, 2, 4, 30), day(1), " hi ")] * 2,
        ("forum_posts", 2, "A", datetime(2020, 1, 3), day(2), None),
    ]
    assert "of 5 forum posts, dropped 2" in caplog.text


def test_lexicon_import_gives_same_result_from_table_and_file(spark, tmp_path):
    # The lines are synthetic, and some are deliberately malformed.
    lines = [
        "good\t-1\t0.5\t[1, 2]",
        ' "Big, Win\\ \t +.5e1 \r',
        "# up\t3",
        "good\t-3.",
        "good\tNaN",
        "",
    ]
    lines += ["\t1", "alone", "a\t-1,5", "b\t1.5f", "c\t1e999", "bad\t\t2"]
    lexicon_path = tmp_path / "words.txt"
    lexicon_path.write_bytes("\n".join(lines).encode("utf-8-sig"))
    append_input_rows(tmp_path, "lexicon", [("good", 2.0), ("bad", -2.5)])
    append_input_rows(tmp_path, "lexicon_lines", [*enumerate(lines, 1), (99, None)])
    expected = [('"Big, Win\\', 5, "added", 2), ("# up", 3, "added", 3)]
    expected += [("bad", -2.5, "kept", None), ("good", -3, "replaced", 4)]
    for source in (None, lexicon_path):
        assert (
            sorted(feeds.import_lexicon_file(spark, tmp_path, source).collect())
            == expected
        )


def test_scoring_accepts_custom_lexicon_and_extra_timestamp_formats(spark, tmp_path):
    lexicon_path = tmp_path / "words.txt"
    lexicon_path.write_text("good\t-1\n")
    made_up.write_word_lists(tmp_path)
    append_input_rows(tmp_path, "post_archive", [(1, "1/2/2020", "good", None)])
    assert sentiment.score_posts(spark, tmp_path).isEmpty()
    for lexicon in (
        str(lexicon_path),
        feeds.import_lexicon_file(spark, tmp_path, lexicon_path),
    ):
        options = FeedOptions(lexicon=lexicon, time_forms=["month-first"])
        assert collect_column(
            sentiment.score_posts(spark, tmp_path, options), "score"
        ) == [-0.25]


def test_article_count_is_zero_for_out_of_period_news_and_null_for_empty_source(
    spark, odd_dir, empty_dir
):
    no_news_period = Period(day(1_000), day(1_002))
    for input_dir, expected_count in ((odd_dir, 0), (empty_dir, None)):
        assert (
            collect_column(
                sentiment.daily_news_sentiment(spark, input_dir, no_news_period),
                "polygon_article_count",
            )
            == [expected_count] * 3
        )
