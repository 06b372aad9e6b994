"""Check that each job with equivalent SQL returns the same rows as that SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from askframe.jobs import discover_jobs, load_equivalent_sql
from tests.support import assert_same_rows, run_sql, sample_dir

JOBS = [job for job in discover_jobs().values() if load_equivalent_sql(job)]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, empty_dir):
    """Yield futures of each selected case's job and SQL results. Small jobs mostly wait, so cases run concurrently."""
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scenarios = {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (edge_case_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(job, tables):
        session, data_dir = scenarios[tables]
        return job(session, data_dir).toArrow(), run_sql(
            load_equivalent_sql(job), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(outcomes, job, tables):
    actual, expected = outcomes[job, tables].result()
    assert_same_rows(actual, expected)
    assert (
        tables == "empty" or expected.num_rows > 0
    ), "these tables give the job nothing to do"


def test_jobs_are_discovered():
    assert len(JOBS) > 100
