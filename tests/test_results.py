"""Compare every job that has an exact result with its SQL statement or brute-force reference implementation."""

import pytest

from orderloom.jobs import JOBS
from orderloom.plain_sql import has_statement, render_statement
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_its_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, render_statement(name))
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), REFERENCE_IMPLEMENTATIONS[name](data_dir)
    )
