"""Streams reach the batch result whatever the order of arrival, across stops and failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    copy_tables_except,
    run_sql_definition,
    fail_once,
    append_input_rows,
    to_pandas,
)
from tonevol.columns import FEATURES
from tonevol.plans import build, prediction
from tonevol.sources.stored_tables import KeyedTable
from tonevol.streaming import jobs
from tonevol.streaming.runner import ROCKSDB_PROVIDER, STATE_DEFAULTS, Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.stream_news_sentiment, ["news_pages"]),
        (jobs.stream_post_sentiment, ["posts"]),
        (jobs.stream_price_features, ["price_bars"]),
        (jobs.stream_bars_with_news, ["price_bars", "news_pages"]),
    ],
)
def test_shuffled_arrivals_with_a_replayed_batch(
    spark, odd_dir, tmp_path, monkeypatch, job, tables
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    made_up.write_word_lists(inbox)

    def deliver(third):
        for table in tables:
            rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
            random.Random(0).shuffle(rows)
            append_input_rows(inbox, table, rows[third::3])

    deliver(0)
    job(spark, inbox, output, ONE_FILE_PER_BATCH)
    deliver(1)
    deliver(2)
    fail_once(monkeypatch, KeyedTable, "upsert", after_running=True)
    with pytest.raises(StreamingQueryException):
        job(spark, inbox, output, ONE_FILE_PER_BATCH)
    assert_same_rows(
        job(spark, inbox, output, ONE_FILE_PER_BATCH),
        run_sql_definition(job.__name__, odd_dir),
    )


def test_streamed_scores_come_from_one_unchanging_model(spark, planted_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    rows = pq.read_table(f"{planted_dir}/saved_panel.parquet").to_pylist()
    append_input_rows(inbox, "saved_panel", rows)
    jobs.stream_direction_scores(spark, inbox, output, boosting=FAST_BOOSTING_SETTINGS)
    newcomers = [
        {**row, "ticker": f"NEW{row['ticker']}", "row_id": -1 - row["row_id"]}
        for row in rows
    ]
    append_input_rows(inbox, "saved_panel", newcomers[::2])
    scores = to_pandas(
        jobs.stream_direction_scores(
            spark, inbox, output, boosting=FAST_BOOSTING_SETTINGS
        )
    )

    table = to_pandas(run_sql_definition("direction_features", planted_dir))
    delivered = to_pandas(run_sql_definition("finite_panel", inbox)).dropna(
        subset=FEATURES
    )
    scorable = delivered[delivered.date > table.date[table.split == "train"].max()]
    assert sorted(scores.row_id) == sorted(scorable.row_id)
    batch = to_pandas(
        prediction.direction_predictions(spark, planted_dir, FAST_BOOSTING_SETTINGS)
    ).merge(table)
    paired = scores.merge(scorable).merge(batch, on=list(FEATURES))
    assert (paired.row_id < 0).any()
    assert (paired.prob == paired.prob_b).all()
    assert (paired.pred == paired.pred_b).all()


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_news_sentiment,
        jobs.stream_post_sentiment,
        jobs.stream_bars_with_news,
    ],
)
def test_text_streams_take_a_large_lexicon_and_keep_state_on_disk(
    spark, odd_dir, tmp_path, job
):
    inbox = copy_tables_except(odd_dir, tmp_path)
    append_input_rows(
        inbox,
        "lexicon",
        [("results", 0.7), *[(f"word{n}", 1.0) for n in range(110_000)]],
    )
    assert_same_rows(
        job(spark, inbox, tmp_path), run_sql_definition(job.__name__, inbox)
    )
    assert ROCKSDB_PROVIDER in (tmp_path / "checkpoint/offsets/0").read_text()
    assert list((tmp_path / "checkpoint/state").rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_a_freshly_built_panel_can_be_streamed(spark, tiny_dir, tmp_path):
    panel = to_pandas(build.build_panel(spark, tiny_dir, tmp_path))
    scores = to_pandas(
        jobs.stream_direction_scores(
            spark, tmp_path, tmp_path / "scores", boosting=FAST_BOOSTING_SETTINGS
        )
    )
    batch = to_pandas(
        prediction.direction_predictions(spark, tmp_path, FAST_BOOSTING_SETTINGS)
    )
    complete = batch.merge(panel.dropna(subset=FEATURES))
    paired = scores.merge(complete)
    assert 0 < len(scores) == len(complete) == len(paired)
    assert scores.row_id.isna().all()
    assert (paired.prob == paired.prob_b).all()
