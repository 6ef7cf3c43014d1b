"""Run every job on sample, messy and empty sources, comparing results with its reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermart.jobs import find_jobs
from ordermart.operators.audits import AuditError
from ordermart.plain_sql import load_reference_sql
from tests.support import assert_matches_sql, get_physical_plan

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_reference_sql(job)]
JOBS_REQUIRING_ROWS = {
    *("customer_lifetime_value", "lifetime_value_refresh", "lifetime_value_repair"),
    *(
        "nightly_run",
        "nightly_incremental_run",
        "published_model_catalog",
        "model_change_feed",
    ),
}


@pytest.fixture(scope="module")
def runs(request, spark, spread, small, messy, empty):
    """Run the selected tests' jobs in a thread pool, since query planning dominates the runtime of small jobs."""
    job_args = {
        "sample": (spark, small),
        "messy": (spread, messy),
        "empty": (spark, empty),
    }

    def run_job(name, kind):
        result = JOBS[name](*job_args[kind])
        assert "CartesianProduct" not in get_physical_plan(
            result
        ) and "NestedLoop" not in get_physical_plan(result)
        return result.toArrow(), job_args[kind][1]

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["kind"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("kind", ["sample", "messy"])
def test_job_matches_reference_sql(runs, name, kind):
    result, folder = runs[name, kind].result()
    assert result.num_rows > 0 or name == "order_amount_outliers" and kind == "sample"
    assert_matches_sql(result, JOBS[name], folder)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("kind", ["empty"])
def test_job_handles_empty_input(runs, name, kind):
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(AuditError, match="must have data"):
            runs[name, kind].result()
        return
    result, folder = runs[name, kind].result()
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, JOBS[name], folder)
    else:
        assert result.num_rows == 0
