"""Test that incremental merges are idempotent, order-independent and recoverable after interruption."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    fail_once,
    create_df,
)
from tonevol.columns import PANEL_SCHEMA
from tonevol.operators.panel import MARKET_COLUMNS
from tonevol.operators.prices import price_features
from tonevol.plans.incremental import PriceTable, RestatedBars, StoredPanel
from tonevol.plans.inputs import RawFeeds, raw_feeds
from tonevol.settings import STUDY_PERIOD, Period
from tonevol.sources import catalog
from tonevol.sources.catalog import ArrivalWindowCatalog
from tonevol.sources.stored_tables import KeyedTable

SCHEMA = {"ticker": "string", "date": "date", "close": "double"}
CUTOFF_DATE = date(2021, 1, 1)


def open_table(spark, table_dir):
    return KeyedTable(spark, table_dir, SCHEMA, ["ticker", "date"])


def collect_sorted_rows(table):
    return sorted(tuple(row) for row in table.read().collect())


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert collect_sorted_rows(table) == []
    table.upsert(
        create_df(
            spark, [("A", day(0), 1), ("A", day(40), 2), ("B", day(40), 3)], SCHEMA
        )
    )
    january_files = list_parquet_files(tmp_path / "rows/month=202001")
    table.upsert(create_df(spark, [("A", day(40), None), ("A", day(80), 4)], SCHEMA))
    table.upsert(create_df(spark, [], SCHEMA))
    assert collect_sorted_rows(table) == [
        ("A", day(0), 1),
        ("A", day(40), None),
        ("A", day(80), 4),
        ("B", day(40), 3),
    ]
    assert list_parquet_files(tmp_path / "rows/month=202001") == january_files != []
    assert list_parquet_files(tmp_path / "staging") == []


def test_partition_lost_in_failed_swap_is_restored(spark, tmp_path, monkeypatch):
    open_table(spark, tmp_path).upsert(
        create_df(spark, [("A", day(0), 1), ("B", day(0), 2)], SCHEMA)
    )
    fail_once(monkeypatch, KeyedTable, "_write")
    with pytest.raises(InterruptedError):
        open_table(spark, tmp_path).upsert(create_df(spark, [("A", day(0), 5)], SCHEMA))
    shutil.rmtree(tmp_path / "rows/month=202001")
    assert collect_sorted_rows(open_table(spark, tmp_path)) == [
        ("A", day(0), 5),
        ("B", day(0), 2),
    ]


def test_small_upserts_are_appended_until_partition_needs_compaction(
    spark, tmp_path, monkeypatch
):
    table = open_table(spark, tmp_path)
    expected_closes = {}

    def upsert(tickers, close):
        expected_closes.update(dict.fromkeys(tickers, close))
        table.upsert(
            create_df(spark, [(ticker, day(0), close) for ticker in tickers], SCHEMA)
        )

    def verify_and_count_stored_rows():
        assert collect_sorted_rows(table) == sorted(
            (ticker, day(0), close) for ticker, close in expected_closes.items()
        )
        return pq.read_table(tmp_path / "rows").num_rows

    upsert("ABCDEFGHIJKLMNOPQRST", 1)
    initial_files = list_parquet_files(tmp_path)
    upsert("AZ", 2)
    fail_once(monkeypatch, KeyedTable, "_write", after_running=True)
    with pytest.raises(InterruptedError):
        upsert("A", None)
    assert verify_and_count_stored_rows() == 24
    assert set(initial_files) < set(list_parquet_files(tmp_path))
    upsert("BC", 3)
    assert verify_and_count_stored_rows() == 21
    upsert("B", 4)
    table.compact()
    assert verify_and_count_stored_rows() == 21


def test_late_bar_upsert_reads_only_nearby_partitions_and_rewrites_none(
    spark, tmp_path
):
    close = F.expr("100 + sin(id)")
    bars_df = spark.range(7_000).select(
        F.expr("string(id % 10) AS ticker"),
        F.expr("date_add(DATE '2020-01-01', int(id div 10)) AS date"),
        F.col("id").alias("bar_id"),
        *[
            (close + offset).alias(name)
            for name, offset in {"open": 0, "high": 1, "low": -1, "close": 0}.items()
        ],
        F.col("id").alias("volume"),
    )
    table = PriceTable(spark, tmp_path)
    is_late = F.col("bar_id") == 2_000
    table.upsert(table.receive(bars_df.filter(~is_late)))
    original_contents = {
        file: file.read_bytes() for file in list_parquet_files(tmp_path / "rows")
    }
    pruned_files = [
        file
        for file in original_contents
        if file.parent.name not in {f"month=20200{n}" for n in (6, 7, 8)}
    ]
    # Corrupt the partitions that should be pruned so that any attempt to read them fails.
    for file in pruned_files:
        file.write_bytes(b"unreadable")
    revised_df = table.receive(bars_df.filter(is_late))
    assert revised_df.count() == 22
    table.upsert(revised_df)
    for file in pruned_files:
        file.write_bytes(original_contents[file])
    assert set(original_contents) < set(list_parquet_files(tmp_path))
    assert_same_rows(table.read().drop("bar_id"), price_features(bars_df))


def test_late_bar_upsert_matches_full_recompute(spark, tiny_dir, tmp_path):
    bars_df = raw_feeds(spark, tiny_dir).bars()
    is_late = (F.col("ticker") == "SPY") & (F.col("date") == date(2020, 7, 1))
    table = PriceTable(spark, tmp_path)
    table.upsert(table.receive(bars_df.filter(~is_late)))
    revised_df = table.receive(bars_df.filter(is_late))
    assert revised_df.count() == 22
    table.upsert(revised_df)
    assert_same_rows(
        table.read().drop("bar_id"), run_sql_definition("price_features", tiny_dir)
    )


def test_restated_bars_handle_out_of_order_repeated_and_interrupted_merges(
    spark, odd_dir, tmp_path, monkeypatch
):
    early_df = ArrivalWindowCatalog(spark, odd_dir, None, CUTOFF_DATE).read(
        "price_bars"
    )
    late_df = ArrivalWindowCatalog(spark, odd_dir, CUTOFF_DATE, None).read("price_bars")
    bars = RestatedBars(spark, tmp_path)
    bars.merge(late_df)
    fail_once(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(InterruptedError):
        bars.merge(early_df)
    bars.merge(early_df)
    bars.merge(late_df)
    assert_same_rows(bars.read(), run_sql_definition("restated_bars_upsert", odd_dir))


def test_stored_panel_handles_out_of_order_repeated_and_interrupted_merges(
    spark, odd_dir, tmp_path, monkeypatch
):
    early_feeds = RawFeeds(ArrivalWindowCatalog(spark, odd_dir, None, CUTOFF_DATE))
    panel = StoredPanel(spark, tmp_path)
    panel.merge(
        "late", RawFeeds(ArrivalWindowCatalog(spark, odd_dir, CUTOFF_DATE, None))
    )
    # Trading days are upserted first, so this fails after they are written but before the panel rows are.
    fail_once(monkeypatch, KeyedTable, "upsert", call=2)
    with pytest.raises(InterruptedError):
        panel.merge("../early", early_feeds)
    panel.merge("../early", early_feeds)
    written_files = list_parquet_files(tmp_path / "panel")
    panel.merge("../early", early_feeds)
    assert list_parquet_files(tmp_path / "panel") == written_files
    assert_same_rows(panel.read(), run_sql_definition("build_panel", odd_dir))


def test_merge_stages_only_price_columns_and_recovers_full_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    panel = StoredPanel(spark, tmp_path)
    panel.merge(
        "early", RawFeeds(ArrivalWindowCatalog(spark, odd_dir, None, CUTOFF_DATE))
    )
    fail_once(monkeypatch, PriceTable, "_apply")
    with pytest.raises(InterruptedError):
        panel.merge(
            "late", RawFeeds(ArrivalWindowCatalog(spark, odd_dir, CUTOFF_DATE, None))
        )
    staged_columns = {
        name
        for file in list_parquet_files(tmp_path / "panel/staging")
        for name in pq.read_schema(file).names
    }
    assert "close" in staged_columns and staged_columns.isdisjoint(MARKET_COLUMNS)
    assert_same_rows(
        StoredPanel(spark, tmp_path).read(), run_sql_definition("build_panel", odd_dir)
    )
    assert all(
        set(PANEL_SCHEMA) < set(pq.read_schema(file).names)
        for file in list_parquet_files(tmp_path / "panel/rows")
    )


def test_merge_over_shorter_period_preserves_earlier_rows(spark, tiny_dir, tmp_path):
    panel = StoredPanel(spark, tmp_path)
    start = date(2020, 7, 10)
    panel.merge("early", RawFeeds(ArrivalWindowCatalog(spark, tiny_dir, None, start)))
    earlier_rows = panel.read().filter(F.col("date") < start).toArrow()
    july_files = list_parquet_files(tmp_path / "panel/rows/month=202007")
    shorter_period = Period(start, STUDY_PERIOD.end)
    panel.merge(
        "late",
        RawFeeds(ArrivalWindowCatalog(spark, tiny_dir, start, None), shorter_period),
    )
    assert july_files and not any(file.exists() for file in july_files)
    assert_same_rows(panel.read().filter(F.col("date") < start), earlier_rows)


def test_single_file_batch_is_repartitioned_across_all_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "SPREAD_BYTES_PER_CORE", 1)
    fetched_at = "timestamp(if(id < 1000, '2020-06-01', '2022-06-01')) AS fetched_at"
    pages_df = spark.range(8_000, numPartitions=8).selectExpr(
        "id AS page_id", fetched_at
    )
    pages_df.write.parquet(f"{tmp_path}/news_pages.parquet")
    early_catalog = ArrivalWindowCatalog(spark, tmp_path, None, CUTOFF_DATE)
    late_catalog = ArrivalWindowCatalog(spark, tmp_path, CUTOFF_DATE, None)
    partition_ids_df = early_catalog.spread(
        "news_pages", early_catalog.read("news_pages")
    ).select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        spark.sparkContext.defaultParallelism,
        1_000,
    )
    multi_file_df = late_catalog.read("news_pages")
    assert late_catalog.spread("news_pages", multi_file_df) is multi_file_df
