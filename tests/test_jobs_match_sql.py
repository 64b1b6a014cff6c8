"""Every job with a reference SQL statement returns exactly the same rows as DuckDB."""

import pytest

from canvass.jobs.catalog import JOBS
from tests.ahead import precompute_cases
from tests.compare import SQL_STATEMENTS, assert_matches_sql


@pytest.fixture(scope="module")
def folders(awkward, sample, empty):
    return {"awkward": awkward, "sample": sample, "empty": empty}


@pytest.fixture(scope="module")
def results(spark, request, folders):
    def run(job, tables):
        return JOBS[job](spark, folders[tables]).toArrow()

    return precompute_cases(request, test_job_matches_its_statement, run)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_job_matches_its_statement(request, results, folders, tables, job):
    assert_matches_sql(results[request.node.name].result(), job, folders[tables])


@pytest.mark.parametrize("job", [job for job in JOBS if job not in SQL_STATEMENTS])
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(spark, empty, job):
    assert JOBS[job](spark, empty).isEmpty()
