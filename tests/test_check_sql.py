"""Compare each job's column names, types and rows with its reference SQL query."""

import pytest

from tallymart.plans.catalog import GROUPS, JOBS, load_reference_sql
from tests.support import assert_same, rows_of, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_reference_sql(job)]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in JOBS_WITH_SQL and name != "publish_results"
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(spark, request, tables, name):
    job = JOBS[name]
    source_dir = request.getfixturevalue(tables)
    check_order = job in GROUPS["reports"]
    assert_same(
        job(spark, source_dir),
        run_sql(load_reference_sql(job), source_dir),
        check_order,
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert rows_of(JOBS[name](spark, empty)) == []
