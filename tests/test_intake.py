"""Tests for file ingestion from a landing directory. All file contents are synthetic."""

import os

import pytest

from tallyhouse.ingest import landing
from tallyhouse.ingest.intake import FileIngestor
from tallyhouse.sources.runs import Run
from tests.comparison import values
from tests.feeds import day

HEADER = "ID,TITLE,CREATED\n"
PARTNER = "1,Partner,2024-01-01\n"
COUNSEL = "2,Counsel,2024-01-02\n"


@pytest.fixture
def intake(spark, tmp_path):
    return FileIngestor(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, tmp_path, intake):
    """Provide a helper that writes files with a given mtime, ingests them and returns statuses."""

    def write_and_ingest(mtime, files):
        for file_name, content in files.items():
            path = tmp_path / "inbox" / file_name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode())
            os.utime(path, (mtime, mtime))
        intake.take(
            landing.scan_files(spark, spark.read, f"{tmp_path}/inbox"),
            Run(day("2024-01-03")),
        )
        file_log_df = intake.record.read().filter(f"modified = {mtime * 1000}")
        return dict(values(file_log_df, "file_name", "status"))

    return write_and_ingest


def get_accepted_user_ids(intake):
    return [
        user_id for (user_id,) in values(intake.deliveries["users"].accepted(), "id")
    ]


def test_files_are_deduplicated_by_name_and_content(intake, deliver):
    assert deliver(1000, {"users.csv": HEADER + PARTNER}) == {"users.csv": "loaded"}
    duplicates = {
        "users.csv": HEADER + PARTNER,
        "re-sent {a} [b] 100%/users.csv": HEADER + PARTNER,
    }
    assert list(deliver(900_000, duplicates).values()) == ["duplicate", "duplicate"]
    assert get_accepted_user_ids(intake) == [1]
    assert deliver(900_001, {"users.csv": HEADER + COUNSEL}) == {"users.csv": "loaded"}
    assert get_accepted_user_ids(intake) == [1, 2]


def test_invalid_files_are_quarantined_without_blocking_valid_files(intake, deliver):
    files = {
        "2024-03-02/users.csv": "\ufeffid,Title,created\r\n" + PARTNER + "oops\n",
        "export.csv": HEADER + COUNSEL,
        "users_marked_twice.csv": "\ufeff\ufeff" + HEADER,
        "users_swapped.csv": "ID,CREATED,TITLE\n3,,\n",
    }
    statuses = ["loaded", "unrecognised", "bad_header", "bad_header"]
    assert deliver(1000, files) == dict(zip(files, statuses))
    assert get_accepted_user_ids(intake) == [1]
    assert values(intake.refused(), "file_name") == [
        (file_name,) for file_name in list(files)[1:]
    ]
    quarantined = values(intake.quarantine.read(), "file_name", "line_text")
    assert ("export.csv", COUNSEL.strip()) in quarantined
    assert max(values(intake.record.read(), "accepted_lines", "rejected_lines")) == (
        1,
        1,
    )


def test_processed_file_is_not_reread(intake, deliver):
    deliver(1000, {"users.csv": HEADER + PARTNER})
    # Same size and mtime but different content, which would be loaded if the file were reread.
    deliver(1000, {"users.csv": HEADER + COUNSEL})
    assert get_accepted_user_ids(intake) == [1] and intake.record.read().count() == 1


def test_retry_after_failed_file_log_write_does_not_duplicate_rows(
    intake, deliver, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(intake.record, "replace_partitions", None)
        deliver(1000, {"users.csv": HEADER + PARTNER})
    assert deliver(1000, {}) == {"users.csv": "loaded"}
    assert get_accepted_user_ids(intake) == [1]
    assert values(intake.record.read(), "accepted_lines") == [(1,)]
