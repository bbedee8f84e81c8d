"""Run metadata and the audit columns added to the rows that a run writes."""

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import timestamp_ntz_literal


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One execution for the business day `run_date`. A restart changes only `attempt`."""

    run_date: date
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=_utc_now)
    attempt: int = 1

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "_loaded_at": timestamp_ntz_literal(self.started_at),
                "_run_id": lit(self.run_id),
                "_run_date": lit(self.run_date),
            }
        )

    def written_after(self, df: DataFrame) -> DataFrame:
        """Return the rows written by runs later than this one."""
        # The date filter is redundant, but unlike the timestamp filter it prunes row groups.
        recent_df = df.filter(col("_run_date") >= self.run_date)
        return recent_df.filter(
            col("_loaded_at") > timestamp_ntz_literal(self.started_at)
        )

    def to_json(self) -> dict:
        return {
            "run_date": self.run_date.isoformat(),
            "run_id": self.run_id,
            "started_at": self.started_at.isoformat(),
            "attempt": self.attempt,
        }

    @classmethod
    def from_json(cls, document: dict) -> "Run":
        return cls(
            date.fromisoformat(document["run_date"]),
            document["run_id"],
            datetime.fromisoformat(document["started_at"]),
            document["attempt"],
        )


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop audit and other internal columns, whose names start with an underscore."""
    return df.drop(*(column for column in df.columns if column.startswith("_")))
