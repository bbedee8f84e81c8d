"""Test that every job with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse import catalog
from tests.comparison import assert_same_rows, run_sql

JOBS = catalog.jobs()

# These are tested against error bounds, held-out outcomes or a direct solution instead.
JOBS_WITHOUT_SQL = {
    "approx_active_counts",
    "approx_arrival_lag",
    "approx_usage_percentiles",
    "lifetime_value_forecast",
    "power_score_drivers",
    "power_user_churn_model",
    "power_user_conversion_model",
    "user_behavior_segments",
}


def get_reference_sql(job_name: str) -> str:
    package = JOBS[job_name].__module__.removesuffix(".jobs")
    return getattr(import_module(f"{package}.sql"), job_name.upper())


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently and yield their futures.

    On small inputs, a single job leaves most cores idle.
    """

    def run_job(job_name, input_dir):
        return JOBS[job_name](spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["feeds"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["odd_feeds", "empty_feeds", "small_feeds"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_sql(results, request, name, feeds):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(feeds))
    assert_same_rows(results[name, feeds].result(), expected)
