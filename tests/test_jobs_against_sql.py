"""Tests that jobs without reference SQL return no rows for empty input."""

import pytest
from tests.support.jobs import JOBS
from tremorlake.plain_sql import has_plain_sql

JOBS_WITH_SQL = [name for name in JOBS if has_plain_sql(name)]


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []
