"""Tests that every job with a SQL definition returns the same rows as that SQL."""

import pytest

from tests.support import assert_same_rows, run_sql_definition
from tonevol import definitions
from tonevol.jobs import JOBS

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in definitions.names()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_on_sample_data(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), run_sql_definition(name, data_dir))


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_on_edge_case_data_with_many_slices(spark, odd_dir, name):
    expected = run_sql_definition(name, odd_dir)
    assert expected.num_rows
    assert_same_rows(JOBS[name](spark, odd_dir), expected)
