"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tallyhouse import catalog
from tallyhouse.ingest.csv_format import FORMATS
from tallyhouse.ingest.jobs import csv_rejection_reasons
from tallyhouse.quality.jobs import firm_usage_tests
from tallyhouse.reports.jobs import firm_top_users, power_user_scores
from tests.comparison import get_physical_plan

ANALYSIS_JOBS = {
    name: job
    for name, job in catalog.jobs().items()
    if job.__module__ in ("tallyhouse.reports.jobs", "tallyhouse.quality.jobs")
}


def find_event_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "usage_events.parquet" in node]


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_analysis_jobs_avoid_cross_joins_and_python_udfs(spark, odd_feeds, name):
    plan = get_physical_plan(ANALYSIS_JOBS[name](spark, odd_feeds))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_feeds):
    (scan,) = find_event_scans(get_physical_plan(power_user_scores(spark, small_feeds)))
    assert "LessThan(created,2024-10-24T00:00)" in scan and "IsNotNull(user_id)" in scan
    assert (
        "firm_id" not in scan
        and "feedback_score" not in scan
        and "received_at" not in scan
    )


def test_scores_need_only_two_hash_aggregations(spark, small_feeds):
    plan_tree = get_physical_plan(power_user_scores(spark, small_feeds)).split("\n\n")[
        0
    ]
    assert plan_tree.count("Exchange") == 2
    assert not re.search("Expand|Sort|ObjectHashAggregate", plan_tree)


def test_model_quality_checks_share_one_scan(spark, small_feeds):
    assert (
        len(find_event_scans(get_physical_plan(firm_usage_tests(spark, small_feeds))))
        == 1
    )


def test_csv_lines_are_parsed_once(spark, small_feeds):
    plan = get_physical_plan(csv_rejection_reasons(spark, small_feeds))
    assert plan.count("from_csv") == len(FORMATS)


def test_top_users_limit_is_applied_before_shuffle(spark, small_feeds):
    assert "row_number(), 3, Partial" in get_physical_plan(
        firm_top_users(spark, small_feeds)
    )
