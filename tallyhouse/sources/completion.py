"""Completion marker that records a table's last committed write."""

import uuid
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql.types import StructType

from tallyhouse.sources.files import Location
from tallyhouse.sources.runs import Run

# Spark's readers skip files whose names start with an underscore.
FILE_NAME = "_completed.json"


@dataclass(frozen=True)
class Completion:
    """Commit metadata for a table. A directory is treated as a table only if it has this marker.

    Attributes:
        run: The run that last wrote to the table.
        exact_run: The last run that left the table equivalent to a full rebuild.
        schema: The table schema, stored so that an empty table can still be read.
        write_id: Unique ID of this write, distinct even between writes of the same run.
        swapping: Partition directories that a later, uncommitted write marked for replacement.
        revisions: Number of revisions pending compaction.
        revised_by: Key columns used to merge those revisions.
        stopped_at: The table's high-water mark, if later runs only backfilled earlier dates.
    """

    run: Run
    exact_run: Run
    schema: StructType
    write_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    swapping: tuple[str, ...] = ()
    revisions: int = 0
    revised_by: tuple[str, ...] = ()
    stopped_at: date | None = None

    @property
    def reached(self) -> date:
        """The high-water mark: the run date through which the table has been processed."""
        return self.stopped_at or self.run.run_date

    def followed_by(self, run: Run, schema: StructType, exact: bool) -> "Completion":
        return Completion(run, run if exact else self.exact_run, schema)

    def rewritten(self) -> "Completion":
        """Return a copy with a new write ID and no pending swaps, for a data-preserving rewrite."""
        return replace(self, write_id=uuid.uuid4().hex, swapping=())

    def is_by(self, run: Run) -> bool:
        """Return whether this write was made by any attempt of `run`."""
        return self.run.run_id == run.run_id

    def save(self, table_dir: Location) -> None:
        (table_dir / FILE_NAME).write_json(
            {
                "run": self.run.to_json(),
                "exact_run": self.exact_run.to_json(),
                "schema": self.schema.jsonValue(),
                "write_id": self.write_id,
                "swapping": self.swapping,
                "revisions": self.revisions,
                "revised_by": self.revised_by,
                "stopped_at": self.stopped_at and self.stopped_at.isoformat(),
            }
        )

    @classmethod
    def load(cls, table_dir: Location) -> "Completion | None":
        record = (table_dir / FILE_NAME).read_json()
        if record is None:
            return None
        return cls(
            Run.from_json(record["run"]),
            Run.from_json(record["exact_run"]),
            StructType.fromJson(record["schema"]),
            record["write_id"],
            tuple(record["swapping"]),
            record.get("revisions", 0),
            tuple(record.get("revised_by", ())),
            record.get("stopped_at") and date.fromisoformat(record["stopped_at"]),
        )
