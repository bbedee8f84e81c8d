"""Test the watermark audit against a run-by-run replay of the scheduler log."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse.defaults import RUN_DATE
from tallyhouse.quality import jobs
from tallyhouse.sources.feeds import EVENTS, SCHEDULER_RUNS
from tests.comparison import values


def simulate_watermark_counts(feeds, lookback_days=0):
    """Count firm events by date and load status, simulating the refresh watermark."""
    events = [
        (row["created"].date(), row["received_at"])
        for row in pq.read_table(EVENTS.path(feeds)).to_pylist()
        if row["firm_id"] is not None
        and row["created"]
        and row["created"].date() <= RUN_DATE
    ]
    runs = pq.read_table(SCHEDULER_RUNS.path(feeds)).to_pylist()
    statuses = ["pending"] * len(events)
    watermark = date.min
    for run in sorted(runs, key=lambda run: (run["started_at"], run["run_id"])):
        if run["outcome"] != "succeeded":
            continue
        for index, (event_date, received_at) in enumerate(events):
            if received_at <= run["started_at"] and event_date <= run["run_date"]:
                within_lookback = (
                    event_date + timedelta(days=lookback_days) >= watermark
                )
                statuses[index] = (
                    "loaded"
                    if within_lookback or statuses[index] == "loaded"
                    else "lost"
                )
        loaded_dates = (
            event_date
            for (event_date, _), status in zip(events, statuses)
            if status == "loaded"
        )
        watermark = max(loaded_dates, default=date.min)
    return Counter(
        (event_date, status) for (event_date, _), status in zip(events, statuses)
    )


def test_audit_status_counts_match_replay(spark, odd_feeds):
    statuses = ("loaded", "lost", "pending")
    audit = values(jobs.watermark_loss_audit(spark, odd_feeds), "date", *statuses)
    actual = {
        (event_date, status): n
        for event_date, *counts in audit
        for status, n in zip(statuses, counts)
        if n
    }
    assert actual == simulate_watermark_counts(odd_feeds)
    assert {status for _, status in actual} == set(statuses)


@pytest.mark.parametrize("lookback_days", [0, 1, 30])
def test_lookback_coverage_matches_replay(spark, odd_feeds, lookback_days):
    coverage = values(
        jobs.lookback_coverage(spark, odd_feeds), "lookback_days", "events"
    )
    covered_count = sum(
        event_count for days, event_count in coverage if days <= lookback_days
    )
    status_counts = simulate_watermark_counts(odd_feeds, lookback_days)
    assert covered_count == sum(
        n for (_, status), n in status_counts.items() if status == "loaded"
    )
