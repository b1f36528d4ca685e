"""Tests for the CLI and for resolving working and output directories."""

import logging
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    TABLES,
    assert_same_rows,
    copy_tables_except,
    day,
    run_sql_definition,
    settings,
)
from tonevol.cli import main
from tonevol.runtime import OUTPUT_DIR_CONF_KEY, application_folder, output_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_prints_result(odd_dir, capsys):
    main(["select_post_source", odd_dir])
    assert "post_archive" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(odd_dir, tmp_path):
    period_args = ["--start", "2020-01-03", "--end", "2020-01-05"]
    main(["daily_search_trend", odd_dir, *period_args, "--save", str(tmp_path)])
    saved = pq.read_table(tmp_path / "daily_search_trend.parquet")
    assert saved["date"].to_pylist() == [day(2), day(3), day(4)]


def test_merge_delivery_requires_name_and_target_table(odd_dir):
    with pytest.raises(SystemExit):
        main(["merge_delivery", odd_dir])


def test_merge_delivery_accepts_subset_of_tables(odd_dir, tmp_path):
    deliveries = {
        "no-bars": copy_tables_except(odd_dir, tmp_path / "first", "price_bars"),
        "only-bars": copy_tables_except(
            odd_dir, tmp_path / "second", *TABLES.keys() - {"price_bars"}
        ),
    }
    for name, input_dir in deliveries.items():
        main(
            [
                "merge_delivery",
                str(input_dir),
                "--output",
                str(tmp_path),
                "--delivery",
                name,
            ]
        )
    merged = pq.read_table(tmp_path / "panel/rows").drop_columns(
        ["bar_id", "revision", "month"]
    )
    assert_same_rows(merged, run_sql_definition("build_panel", odd_dir))


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        application_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_output_dir_has_separate_root_and_is_logged(spark, odd_dir, tmp_path, caplog):
    assert application_folder(spark).removeprefix("file:") not in output_folder(
        spark, None, "anything"
    )
    with settings(spark, {OUTPUT_DIR_CONF_KEY: str(tmp_path)}), caplog.at_level(
        logging.INFO, "tonevol"
    ):
        main(["sentiment_asymmetry_test", odd_dir])
    (output_dir,) = tmp_path.iterdir()
    assert str(output_dir) in caplog.text
    assert (output_dir / "asymmetry_regression.parquet").exists()
