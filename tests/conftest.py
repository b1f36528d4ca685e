"""Fixtures for the shared Spark session and test data directories."""

import os
import random
from pathlib import Path

import pytest

from tests import made_up
from tests.support import TABLES, append_input_rows
from tonevol.operators.ranking import ROWS_PER_SLICE_SETTING
from tonevol.runtime import OUTPUT_DIR_CONF_KEY, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "tonevol-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            OUTPUT_DIR_CONF_KEY: str(tmp_path_factory.mktemp("outputs")),
            # Dates must be UTC regardless of the session time zone, so test with a large offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    made_up.write_all_tables(input_dir)
    return str(input_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_input_rows(input_dir, table, [])
    return str(input_dir)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    """Write a synthetic panel in which all three hypotheses hold."""
    input_dir = tmp_path_factory.mktemp("planted")
    sessions = dict.fromkeys(("SPY", "AAA", "BBB"), 450)
    append_input_rows(
        input_dir,
        "saved_panel",
        made_up.generate_panel_rows(random.Random(3), sessions, tone_effect=0.15),
    )
    return str(input_dir)


@pytest.fixture
def thin_slices(spark):
    """Force the ranking operators to partition small inputs as they would a large table."""
    spark.conf.set(ROWS_PER_SLICE_SETTING, 40)
    yield
    spark.conf.unset(ROWS_PER_SLICE_SETTING)
