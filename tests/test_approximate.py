"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.reports import jobs, sql
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["large_feeds", "odd_feeds", "empty_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


def pair_approx_and_exact_rows(estimates, exact_sql, feeds, *sort_keys):
    """Assert that shared columns match, then return (approximate, exact) row pairs."""
    sort_order = [(column, "ascending") for column in sort_keys]
    estimates, exact = estimates.toArrow().sort_by(sort_order), run_sql(
        exact_sql, feeds
    ).sort_by(sort_order)
    shared_columns = [
        column for column in exact.column_names if column in estimates.column_names
    ]
    assert_same_rows(estimates.select(shared_columns), exact.select(shared_columns))
    return zip(estimates.to_pylist(), exact.to_pylist())


def assert_quantiles(row, sorted_values, quantiles, tolerance):
    assert [row[column] for column in quantiles] == sorted(
        row[column] for column in quantiles
    )
    for column, quantile in quantiles.items():
        lower_rank = bisect_left(sorted_values, row[column])
        upper_rank = bisect_right(sorted_values, row[column])
        assert upper_rank > lower_rank
        assert lower_rank <= (quantile + tolerance) * len(sorted_values) + 1
        assert upper_rank >= (quantile - tolerance) * len(sorted_values) - 1


def test_active_counts_are_within_five_percent(spark, feeds):
    estimates = jobs.approx_active_counts(spark, feeds)
    row_pairs = pair_approx_and_exact_rows(
        estimates, sql.EXACT_ACTIVE_COUNTS, feeds, "grain", "period_start"
    )
    for row, exact in row_pairs:
        assert row["approx_users"] == pytest.approx(exact["users"], rel=0.05, abs=2)
        assert row["approx_firms"] == pytest.approx(exact["firms"], rel=0.05, abs=2)


def test_usage_percentiles_are_within_rank_tolerance(spark, feeds):
    estimates = jobs.approx_usage_percentiles(spark, feeds)
    for row, exact in pair_approx_and_exact_rows(
        estimates, sql.ORDERED_USAGE_VALUES, feeds, "month", "metric"
    ):
        assert_quantiles(
            row, exact["ordered"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005
        )


def test_lag_percentiles_are_within_rank_tolerance(spark, feeds):
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = jobs.approx_arrival_lag(spark, feeds)
    for row, exact in pair_approx_and_exact_rows(
        estimates, sql.ORDERED_ARRIVAL_LAGS, feeds, "received_date"
    ):
        assert_quantiles(row, exact["ordered"], quantiles, 0.002)
