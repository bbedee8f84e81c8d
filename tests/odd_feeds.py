"""Small edge-case feeds with many ties, nulls, extremes and boundary values.

All names and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.feeds import (
    day,
    make_feed_lines,
    make_event,
    make_firm_snapshot,
    time,
    make_user_snapshot,
    write_feeds,
)

INT_MAX = 2**31 - 1
USER_IDS = (None, -(2**63), -1, 0, 1, 2, 3, 4, 5, 6, 7, 2**63 - 1)
FIRM_IDS = (None, -(2**63), 0, 10, 11, 12, 2**63 - 1)
EVENT_TYPES = ("ASSISTANT", "VAULT", "WORKFLOW") * 5 + (None, "", "vault", " VAULT")

# The last two sort one way by code point and the other way in UTF-16.
TITLES = (None, "", "Partner", "partner", "Partner ", "é", "é", "￮", "\U00020000")

# January and April have no events. 02:30 on 10 March falls in the session time zone's DST gap.
DAYS = tuple(
    map(
        day,
        """2023-11-30 2023-12-01 2023-12-31 2024-02-01 2024-02-29 2024-03-01 2024-03-10 2024-03-31
        2024-05-31 2024-06-30 2024-07-01 2024-08-01 2024-08-31 2024-09-01 2024-09-30 2024-10-01
        2024-10-02 2024-10-03 2024-10-15 2024-10-16 2024-10-23 2024-10-24 2024-11-06 2024-11-07
        2034-01-01""".split(),
    )
)
MICROSECOND = timedelta(microseconds=1)
ONE_DAY = timedelta(days=1)
TIMES_OF_DAY = (timedelta(0), timedelta(hours=2, minutes=30), ONE_DAY - MICROSECOND)
ARRIVAL_DELAYS = (timedelta(0),) * 4 + (
    ONE_DAY,
    ONE_DAY + MICROSECOND,
    40 * ONE_DAY,
    -30 * ONE_DAY,
)

EVENT_LINES = (
    "1,10,ASSISTANT,3,5,2024-10-24 08:00:00",
    "1,10,ASSISTANT,3,5,2024-10-24 08:00:00\r",
    '"2","11","VAULT","","-1","2024-03-10 02:30:00"',
    ",,,,,",
    "3,,WORKFLOW,-007,99,2024-11-06 23:59:59",
    "3,12,WORKFLOW,1,1,2024-11-07 00:00:00",
    "4,12,VAULT,1,1,2024-01-15 00:00:00",
    "USER_ID,FIRM_ID,EVENT_TYPE,NUM_DOCS,FEEDBACK_SCORE,CREATED",
    "1,10,VAULT,2147483648,5,2024-10-24 08:00:00",
    "1,10,VAULT,1,5,2024-10-24T08:00:00",
    "1,10,VAULT,1,5,2024-10-24 24:00:00",
    "1,10,VAULT,1,5,2024-10-24 08:00:00\r\r",
    "1,10,VAULT,1,5",
    "",
    "\r",
    None,
)
USER_LINES = (
    '1,"Counsel, ""Disputes""",2024-08-05',
    "2, Partner ,2024-11-02",
    "9223372036854775808,Partner,2024-10-24",
    '3,Head of "Desk",2024-10-24',
    "+3,Partner,2024-10-24",
    "3,Partner,2024-02-30",
)
FIRM_LINES = (
    "10,2024-02-15,3,2400",
    "11,2024-11-01,,",
    "12,2024-1-05,1,1",
    "12,2024-10-24,1,1,",
)

RULES = (
    ("usage_events", ["user_id", "nonsense"], "not_null"),
    (
        "usage_events",
        ["created"],
        "not_null",
        None,
        None,
        None,
        None,
        date(2024, 10, 2),
    ),
    ("usage_events", ["user_id", "created", "user_id"], "unique"),
    ("usage_events", ["event_type"], "accepted_values", None, None, ["VAULT", None]),
    ("usage_events", ["event_type"], "accepted_values", None, None, [None]),
    ("usage_events", ["num_docs"], "in_range", -3, 5),
    ("usage_events", ["user_id"], "in_range", -(2**63), 2**40),
    ("usage_events", ["num_docs"], "in_range"),
    (
        "usage_events",
        ["firm_id"],
        "has_parent",
        None,
        None,
        None,
        "firm_feed",
        date(2024, 9, 1),
    ),
    ("firm_feed", ["firm_size"], "has_parent", None, None, None, "user_feed"),
    ("user_feed", ["id", "title"], "unique", None, None, None, None, date(2024, 3, 1)),
    ("user_feed", ["id"], "unique", None, None, None, None, date(2099, 1, 1)),
    ("User_Feed", ["id"], "not_null"),
    ("user_feed", ["ID"], "not_null"),
    ("user_feed", [None], "not_null"),
    ("user_feed", [], "unique"),
    ("user_feed", None, "unique"),
    ("user_feed", ["id", "nonsense"], "unique"),
    ("user_feed", ["id"], "is_prime"),
    ("user_feed", ["id"], "accepted_values", None, None, ["1"]),
    ("user_feed", ["title"], "accepted_values", None, None, []),
    ("user_feed", ["created"], "in_range", 0, 1),
    ("user_feed", ["id"], "has_parent", None, None, None, "usage_events"),
    ("user_feed", ["id"], "has_parent"),
)


def write_edge_case_feeds(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_feeds(
        folder,
        usage_events=generate_edge_case_events(rng),
        user_feed=generate_edge_case_user_snapshots(rng),
        firm_feed=_generate_firm_snapshots(rng),
        scheduler_runs=_generate_scheduler_runs(rng),
        feed_lines=[
            *make_feed_lines("events", "2024-10-24", EVENT_LINES, 100),
            *make_feed_lines("events", "2024-10-30", ["", "only,a,bad,line"], 200),
            *make_feed_lines("events", "2024-11-05", [], 300),
            *make_feed_lines("events", "2024-11-06", EVENT_LINES[::-1], 400),
            *make_feed_lines("users", "2024-10-24", USER_LINES, 500),
            *make_feed_lines("firms", "2024-10-20", FIRM_LINES, 600),
            *make_feed_lines("seats", "2024-10-24", ["1"], 700),
        ],
        check_rules=[
            (rule_id, *rule, *[None] * (8 - len(rule)), rng.choice(("warn", "error")))
            for rule_id, rule in enumerate(RULES)
        ],
    )


def generate_edge_case_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        created = _generate_timestamp(rng)
        rows.append(
            (
                rng.choice(USER_IDS),
                rng.choice(FIRM_IDS),
                rng.choice(EVENT_TYPES),
                rng.choice(
                    (None, None, -30, -1, 0, 1, 2, 5, 25) * 9 + (INT_MAX, -INT_MAX - 1)
                ),
                rng.choice((None, None, -1, 0, 1, 2, 3, 4, 5, 6)),
                created if rng.random() > 0.02 else None,
                created + rng.choice(ARRIVAL_DELAYS),
            )
        )
    redelivered = [
        (*row[:-1], row[-1] + rng.choice(ARRIVAL_DELAYS))
        for row in rng.sample(rows, 80)
    ]
    rows += (
        redelivered
        + _generate_borderline_power_user_events(rng)
        + _generate_firm_acquisitions()
    )
    rng.shuffle(rows)
    return rows


def generate_edge_case_user_snapshots(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.choice(USER_IDS[:-2]), rng.choice(TITLES), *_generate_snapshot_dates(rng))
        for _ in range(150)
    ]
    borderline_users = [
        make_user_snapshot(f"2024-07-{user_id - 19:02}", "Trainee", user_id)
        for user_id in range(20, 27)
    ]
    return [
        *rows,
        *borderline_users,
        make_user_snapshot("1999-01-01", "Never active", 99),
    ]


def _generate_firm_snapshots(rng: random.Random) -> list[tuple]:
    rows = [
        make_firm_snapshot("2020-01-01", 32, 1000, firm=20),
        make_firm_snapshot("2024-01-31", 1, firm=99),
    ]
    for _ in range(90):
        created, received_at = _generate_snapshot_dates(rng)
        size = rng.choice((None, -1, 0, 1, 5, 25, 100, 160, 500))
        revenue = rng.choice((None, -INT_MAX - 1, 0, 100, 500, 999, INT_MAX))
        rows.append((rng.choice(FIRM_IDS[:-1]), created, size, revenue, received_at))
    return rows


def _generate_borderline_power_user_events(rng: random.Random) -> list[tuple]:
    """Generate events for users who cross the power user threshold both ways and skip months."""
    return [
        make_event(
            f"2024-{month:02}-{day_of_month:02}",
            user_id,
            20,
            event_type,
            rng.choice((2, 4)),
            rng.randint(1, 5),
        )
        for user_id in range(20, 28)
        for month in (7, 8, 9, 10)
        for day_of_month in range(1, rng.choice((0, 2, 5, 9, 10, 10, 10)) + 1)
        for event_type in EVENT_TYPES[:3] * rng.randint(1, 2)
    ]


def _generate_firm_acquisitions() -> list[tuple]:
    """Generate successive acquisitions of firms 30 to 35. Firm 36 starts exactly when 35 ends."""
    firm_dates = zip(range(30, 37), (*DAYS[:6], DAYS[5]))
    return [
        make_event(str(event_date), user_id, firm_id)
        for firm_id, event_date in firm_dates
        for user_id in (30, 31)
    ]


def _generate_scheduler_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for number in range(45):
        started_at = (
            min(_generate_timestamp(rng), time("2024-10-16"))
            + rng.choice((0, 1)) * ONE_DAY
        )
        run_date = started_at.date() - rng.choice((0, 1, 1, 1, 60, -40)) * ONE_DAY
        outcome = rng.choice(("succeeded",) * 5 + ("failed", "Succeeded", None))
        rows.append((f"run-{rng.random():.3f}-{number}", run_date, started_at, outcome))
    return rows


def _generate_timestamp(rng: random.Random) -> datetime:
    return time(str(rng.choice(DAYS))) + rng.choice(TIMES_OF_DAY)


def _generate_snapshot_dates(rng: random.Random) -> tuple[date | None, datetime]:
    """Return a random snapshot date (occasionally null) and its arrival timestamp."""
    created = _generate_timestamp(rng)
    return created.date() if rng.random() > 0.05 else None, created + rng.choice(
        ARRIVAL_DELAYS
    )
