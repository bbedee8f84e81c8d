"""Tests for CSV parsing, loading and event validation. All malformed lines are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tallyhouse.ingest import events, landing
from tallyhouse.ingest.csv_format import EVENT_FILES, FIRM_FILES, USER_FILES, CsvFormat
from tallyhouse.ingest.deliveries import DeliveryStore
from tallyhouse.sources.feeds import EVENTS, FEED_LINES, Feed, SchemaMismatchError
from tallyhouse.sources.runs import Run
from tests.comparison import assert_same_rows, values
from tests.feeds import (
    to_arrow_table,
    day,
    make_feed_lines,
    make_event,
    create_df,
    time,
    write_feeds,
)

RUN = Run(day("2024-10-24"))


def parse(spark, csv_format, lines):
    lines_df = create_df(
        spark, FEED_LINES.schema, make_feed_lines(csv_format.name, "2024-10-24", lines)
    )
    parsed = values(
        csv_format.parse(lines_df), "line_no", "accepted", *csv_format.columns
    )
    return [tuple(fields) if accepted else None for _, accepted, *fields in parsed]


def parse_csv_line_reference(line):
    """Parse a CSV line into fields character by character. Return None for invalid quoting."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"':
            if state == "bare":
                return None
            fields[-1] += char * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else tuple(field or None for field in fields)


def test_csv_parsing_matches_reference_parser(spark):
    rng = random.Random(5)
    tokens = [*",,,,", *'""""', *"a \t\r\\#'é\0﻿ \x85", "😀", '","', "null"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(2, 9))) for _ in range(30_000)]
    csv_format = CsvFormat("notes", Feed("notes", dict.fromkeys("abc", "string")))
    reference_rows = [
        parse_csv_line_reference(line.removesuffix("\r")) for line in lines
    ]
    expected = [
        fields if fields and len(fields) == 3 else None for fields in reference_rows
    ]
    assert sum(fields is not None for fields in expected) > 1000
    comparisons = zip(lines, parse(spark, csv_format, lines), expected, strict=True)
    assert [case for case in comparisons if case[1] != case[2]] == []


def test_long_quoted_title_is_not_truncated(spark):
    title = 'Head of "Desk", ' * 20_000
    line = '1,"' + title.replace('"', '""') + '",2024-10-24'
    assert parse(spark, USER_FILES, [line]) == [(1, title, day("2024-10-24"))]


def test_rejects_malformed_and_out_of_range_values(spark):
    valid_line = '-9223372036854775808,"2024-02-29",007,-0'
    invalid_ids = ("+1", " 1", "1 ", "1.0", "1e3", "-", "١", "9223372036854775808")
    invalid_dates = (
        "2023-02-29",
        "2024-2-01",
        "0000-01-01",
        "2024-02-01 ",
        "01/02/2024",
        "2024-02",
    )
    invalid_lines = [
        *(f"{n},,," for n in invalid_ids),
        *(f",{d},," for d in invalid_dates),
        ",,2147483648,",
    ]
    parsed = parse(spark, FIRM_FILES, [valid_line, *invalid_lines])
    assert parsed == [(-(2**63), day("2024-02-29"), 7, 0)] + [None] * len(invalid_lines)

    times = ("23:59:59", "23:59:60", "24:00:00", "8:00:00", "08:00:00.5", "08:00:00Z")
    parsed = parse(
        spark, EVENT_FILES, [f",,,,,2024-10-24 {time_str}" for time_str in times]
    )
    assert parsed == [(None,) * 5 + (time("2024-10-24 23:59:59"),)] + [None] * 5


def test_files_are_loaded_exactly_once_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    monday_lines = make_feed_lines(
        "users", "2024-10-21", ["1,Partner,2024-10-21", "oops\r"]
    )
    tuesday_lines = make_feed_lines("users", "2024-10-22", ["2,Counsel,2024-10-22"], 10)
    deliveries = DeliveryStore(spark, str(tmp_path), USER_FILES)
    deliveries.load(create_df(spark, FEED_LINES.schema, monday_lines), RUN)
    all_lines_df = create_df(spark, FEED_LINES.schema, monday_lines + tuesday_lines)

    def fail(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries.ledger, "replace_partitions", fail)
        deliveries.load(all_lines_df, RUN)
    assert values(deliveries.accepted(), "id") == [(1,)]

    for _ in range(2):
        deliveries.load(all_lines_df, RUN)
        assert values(deliveries.accepted(), "id", "title") == [
            (1, "Partner"),
            (2, "Counsel"),
        ]
        assert values(deliveries.rejected(), "file_name", "line_no", "line_text") == [
            ("users_2024-10-21.csv", 3, "oops")
        ]


def test_parses_file_with_bom_and_crlf_line_endings(spark, tmp_path):
    landing_dir = tmp_path / "users 1999-01-01"
    landing_dir.mkdir()
    content = (
        "﻿ID,CREATED,FIRM_SIZE,ARR_IN_THOUSANDS\r\n7,2024-01-05,60,100\r\n\r\n8,,,"
    )
    (landing_dir / "firms_2024-10-24.csv").write_bytes(content.encode())
    parsed_df = FIRM_FILES.parse(landing.read_lines(spark, str(landing_dir)))
    assert values(
        parsed_df, "file_name", "file_date", "line_no", "id", "arr_in_thousands"
    ) == [
        ("firms_2024-10-24.csv", day("2024-10-24"), 2, 7, 100),
        ("firms_2024-10-24.csv", day("2024-10-24"), 4, 8, None),
    ]


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, session_setting
):
    for file_name in ("users_a.csv", "users_b.csv"):
        (tmp_path / file_name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    session_setting("spark.sql.files.maxPartitionBytes", "3000")
    numbered_lines = values(
        landing.read_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert numbered_lines == [(n, str(n)) for n in range(1, 3001) for _ in "ab"]


def test_exported_files_and_archived_lines_parse_identically(
    spark, odd_feeds, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_PIECE", 7)
    archived_df = FEED_LINES.read(spark, odd_feeds)
    landing.export_files(archived_df, EVENT_FILES, f"{tmp_path}/events")
    columns = ["file_date", "line_text", "accepted", *EVENT_FILES.columns]
    exported_df = EVENT_FILES.parse(landing.read_lines(spark, str(tmp_path)))
    assert_same_rows(
        exported_df.select(columns), EVENT_FILES.parse(archived_df).select(columns)
    )


def test_validation_quarantines_only_unusable_events(spark, tmp_path):
    rows = [
        make_event("2024-10-24 23:59", kind=None, docs=-4, score=0),
        make_event("2024-10-24", user=None),
        make_event("2024-10-24", user=None, firm=None),
        make_event("2024-10-25", user=None),
    ]
    feeds = write_feeds(tmp_path / "feeds", usage_events=rows)
    clean_table, quarantine_table = events.store_validated(
        spark, feeds, str(tmp_path), RUN
    )
    assert values(clean_table.read(), "problem", "feedback_score") == [
        (None, None),
        ("no_user", 5),
    ]
    assert values(quarantine_table.read(), "problem") == [("future_date",), ("no_ids",)]


@pytest.mark.parametrize("column", ["documents int", "num_docs bigint"])
def test_validation_fails_on_missing_column_or_type_mismatch(spark, tmp_path, column):
    mismatched_table = to_arrow_table(
        EVENTS.schema.replace("num_docs int", column), [make_event("2024-10-24")]
    )
    pq.write_table(mismatched_table, EVENTS.path(str(tmp_path)))
    with pytest.raises(SchemaMismatchError, match="num_docs must be int"):
        events.store_validated(spark, str(tmp_path), str(tmp_path), RUN)


def test_deduplication_accounts_for_every_row_and_is_idempotent(spark, odd_feeds):
    raw_df = EVENTS.read(spark, odd_feeds)
    deduped_df = events.deduplicate(raw_df)
    assert (
        sum(copies for (copies,) in values(deduped_df, "copies"))
        == raw_df.count()
        > deduped_df.count()
    )
    assert_same_rows(
        events.deduplicate(deduped_df).drop("copies"), deduped_df.drop("copies")
    )
