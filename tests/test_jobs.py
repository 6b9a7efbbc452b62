"""Test every job on sample, messy and empty tables against its reference SQL query."""

import pytest

from beatbook.equivalents import find_job_sql_files
from beatbook.jobs import find_jobs
from tests import made_up
from tests.compare import assert_matches_sql
from tests.plans import assert_scalable, recorded_writes
from tests.settings import STRESS_CONF, overridden
from tests.side_by_side import side_by_side

JOBS = find_jobs()
SQL_JOBS = find_job_sql_files()
ANALYSIS_PACKAGES = tuple(
    f"beatbook.plans.{name}" for name in ("quality", "reports", "spatial")
)
ANALYSIS_JOBS = [
    job for job in SQL_JOBS if JOBS[job].__module__.startswith(ANALYSIS_PACKAGES)
]


def test_every_sql_file_has_a_job():
    assert set(SQL_JOBS) <= set(JOBS)


def test_readme_lists_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"- `{job}`: " not in readme] == []


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    def check_job(job):
        assert_matches_sql(JOBS[job](spark.newSession(), sample_dir), sample_dir, job)

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_sql_on_sample_tables(request, sample_runs, job):
    sample_runs[request.node.name].result()


@pytest.fixture(scope="module")
def messy_runs(request, spark, messy_dir):
    def check_job(job):
        session = spark.newSession()
        with overridden(session, STRESS_CONF):
            result = JOBS[job](session, messy_dir)
            assert_scalable(
                result, *(df for df in written_dfs if df.sparkSession is session)
            )
            if job in SQL_JOBS:
                assert_matches_sql(result, messy_dir, job)
            else:
                assert result.collect()

    with recorded_writes() as written_dfs, side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_messy_tables_without_broadcasts(request, messy_runs, job):
    messy_runs[request.node.name].result()


@pytest.fixture(scope="module")
def reseeded_runs(request, spark, tmp_path_factory):
    tables = made_up.generate_messy_tables(seed=8)
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("reseeded"), **tables)

    def check_job(job):
        assert_matches_sql(JOBS[job](spark.newSession(), data_dir), data_dir, job)

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("job", ANALYSIS_JOBS)
def test_analysis_job_matches_sql_on_reseeded_messy_tables(request, reseeded_runs, job):
    reseeded_runs[request.node.name].result()


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    def collect_job_output(job):
        return JOBS[job](spark.newSession(), empty_dir).collect()

    with side_by_side(request, collect_job_output) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_on_empty_tables(request, empty_runs, job):
    assert empty_runs[request.node.name].result() == []
