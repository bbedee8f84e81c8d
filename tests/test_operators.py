"""Test the reusable operators against brute-force reference implementations."""

import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.functions.dates import day_bit, month_start
from tallyhouse.models.dimensions import FIRM
from tallyhouse.operators import activity, graphs, periods, point_in_time
from tallyhouse.sources.feeds import FIRMS
from tallyhouse.sources.scratch import Scratch
from tests.comparison import get_physical_plan, values
from tests.feeds import day, make_firm_snapshot, create_df

NEW_YEAR = day("2024-01-01")


@pytest.mark.parametrize("since", [None, day("2024-02-10")])
@pytest.mark.parametrize("try_broadcast", [False, True])
def test_point_in_time_join_uses_latest_version_as_of_fact_date(
    spark, since, try_broadcast
):
    rng = random.Random(1)
    days = [NEW_YEAR + timedelta(days=n) for n in range(100)]
    start_dates = {1: days[5:], 2: rng.sample(days, 4), 3: [day("1990-05-05")]}
    snapshots = [
        make_firm_snapshot(str(d), 1, firm=firm)
        for firm in start_dates
        for d in start_dates[firm]
    ]
    versions_df = FIRM.build(create_df(spark, FIRMS.schema, snapshots), days[-1])
    facts = [
        (firm, d)
        for firm in (None, 1, 2, 3, 4)
        for d in days
        if d >= (since or NEW_YEAR)
    ]

    joined_df = point_in_time.attach_versions(
        create_df(spark, "firm_id bigint, date date", facts),
        versions_df,
        "firm_id",
        ["firm_created_date"],
        days[-1],
        since,
        try_broadcast,
    )

    assert values(joined_df) == [
        (firm, d, max((s for s in start_dates.get(firm, []) if s <= d), default=None))
        for firm, d in facts
    ]


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(point_in_time, "BROADCAST_LIMIT_BYTES", limit)
    versions_df = FIRM.build(
        create_df(spark, FIRMS.schema, [make_firm_snapshot("2023-01-01", 1)]), NEW_YEAR
    )
    facts_df = create_df(spark, "firm_id bigint, date date", [(10, NEW_YEAR)])
    joined_df = point_in_time.attach_versions(
        facts_df, versions_df, "firm_id", ["firm_size"], NEW_YEAR, try_broadcast=True
    )
    assert join in get_physical_plan(joined_df)


def test_day_bitmask_detects_activity_within_window(spark):
    march_dates = [day("2024-03-01") + timedelta(days=n) for n in range(31)]
    window_starts = [NEW_YEAR + timedelta(days=n) for n in range(140)]
    rows = [
        (event_date, start) for event_date in march_dates for start in window_starts
    ]
    summaries_df = create_df(spark, "date date, first date", rows).withColumns(
        {"month": month_start("date"), "day_mask": day_bit("date")}
    )
    actual = values(
        summaries_df.filter(activity.active_within("first", 14)), "date", "first"
    )
    assert actual == [
        (event_date, start)
        for event_date, start in rows
        if 0 <= (event_date - start).days < 14
    ]


def test_fill_months_starts_at_first_month_per_key(spark):
    rows = [
        (1, day("2023-12-01"), 4),
        (1, day("2024-02-01"), 6),
        (2, day("2024-03-01"), 1),
    ]
    counts_df = create_df(spark, "id int, month date, n bigint", rows)
    assert values(periods.fill_months(counts_df, day("2024-03-15"), ["id"])) == sorted(
        [*rows, (1, NEW_YEAR, 0), (1, day("2024-03-01"), 0)]
    )


def test_assign_spell_ids_treats_null_as_distinct_state(spark):
    states = [None, None, "a", "a", None, "a", "b"]
    series_df = create_df(
        spark, "id int, t int, state string", [(1, *item) for item in enumerate(states)]
    )
    spells = values(
        periods.assign_spell_ids(series_df, "id", "t", "state"), "t", "spell"
    )
    assert [spell_id for _, spell_id in spells] == [0, 0, 1, 1, 2, 3, 4]


@pytest.fixture
def passes(monkeypatch):
    """Record one file path for each iteration that a graph operator materializes."""
    stored_paths, original_store = [], Scratch.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        stored_paths.append(Path(urlparse(stored_df.inputFiles()[0]).path))
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    return stored_paths


def test_long_chains_resolve_in_few_iterations(spark, passes):
    nodes = random.Random(2).sample(range(10**6), 300)
    edges = [*zip(nodes, nodes[1:]), (-1, nodes[-2]), (-2, -3)]
    resolved_df = graphs.resolve_chains(
        create_df(spark, "node bigint, next bigint", edges)
    )
    expected_chain_rows = [
        (node, nodes[-1], 299 - i) for i, node in enumerate(nodes[:-1])
    ]
    assert values(resolved_df) == sorted(
        [*expected_chain_rows, (-1, nodes[-1], 2), (-2, -3, 1)]
    )
    assert (
        len(passes) <= 11 and [file for file in passes if file.exists()] == passes[-1:]
    )


def test_connected_components_match_brute_force(spark, passes):
    rng = random.Random(3)
    path = rng.sample(range(1000, 2000), 200)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(3000, 3200)),
        *((5000, n) for n in range(4000, 4300)),
        *((rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)),
        (9000, 9000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual_df = graphs.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )

    assert values(actual_df) == sorted(
        (n, min(members)) for n, members in components.items() if n > min(members)
    )
    assert (
        len(passes) <= 11 and [file for file in passes if file.exists()] == passes[-1:]
    )
