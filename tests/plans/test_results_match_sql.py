"""Compare each job's output with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casegraph.plans.registry import JOBS
from tests.support.expected import SQL_STATEMENTS, assert_matches_sql
from tests.support.tables import SourceFolder

# Jobs with a surrogate key that SQL cannot reproduce: (key column, SQL statement for the remaining columns).
SURROGATE_KEYS = {
    "city_jail_rows_load": ("guid", "city_jail_rows"),
    "officer_encounters_load": ("edge_id", "officer_encounters"),
    "prosecutor_cases_load": ("defendant_id", "prosecutor_referrals"),
    "state_arrests_load": ("guid", "state_arrest_rows"),
}
JOBS_WITH_SQL = [
    name for name in JOBS if name in SQL_STATEMENTS or name in SURROGATE_KEYS
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return SourceFolder(tmp_path_factory.mktemp("empty") / "source").path


@pytest.fixture(scope="module")
def running_jobs(spark, request):
    """Run the selected test cases' jobs concurrently, since a single job on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, source_dir):
        return JOBS[job](spark, source_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(job, tables, running_jobs, request):
    result = running_jobs[job, tables].result()
    statement_name = job
    if job in SURROGATE_KEYS:
        surrogate_key, statement_name = SURROGATE_KEYS[job]
        assert len(result[surrogate_key].drop_null().unique()) == result.num_rows
        result = result.drop_columns(surrogate_key)
    assert_matches_sql(result, request.getfixturevalue(tables), statement_name)
    if tables == "sample_tables":
        assert result.num_rows > 0
