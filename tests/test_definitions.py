"""Check that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from kerbflow.catalog import jobs
from kerbflow.definitions import get_sql_definition
from tests.support import assert_matches_definition

JOBS = jobs()
JOBS_WITH_SQL_DEFINITION = sorted(
    name for name, job in JOBS.items() if get_sql_definition(job)
)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, request, name, tables):
    assert_matches_definition(spark, JOBS[name], request.getfixturevalue(tables))


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL_DEFINITION)))
def test_job_without_sql_definition_handles_empty_tables(spark, empty, name):
    expected = (
        [("all", None, None, None, 0, 0)] if name == "approx_active_devices" else []
    )
    assert JOBS[name](spark, empty).collect() == expected
