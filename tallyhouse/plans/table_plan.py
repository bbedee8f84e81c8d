"""Table refresh modes and the base plan that dispatches between them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum

from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.completion import Completion
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import CorruptTableError, Table


class Mode(Enum):
    FULL = "full"  # Rebuild the entire table
    DAILY = (
        "daily"  # Recompute the latest partitions, ignoring late data for older ones
    )
    REPAIR = (
        "repair"  # Recompute everything affected by new rows to match a full rebuild
    )
    BACKFILL = "backfill"  # Recompute only the specified past dates


def get_last_completion(table: Table) -> Completion | None:
    """Return the last completion record, or None if the table is missing or corrupt."""
    try:
        return table.completion()
    except CorruptTableError:
        return None


def validate_run_order(previous_run: Run, run: Run) -> None:
    """Raise ValueError if `run` is dated before `previous_run`.

    An incremental run for an earlier date would truncate the current month's stored data.
    """
    if run.run_date < previous_run.run_date:
        raise ValueError(
            f"going from {previous_run.run_date} to {run.run_date} takes a full refresh"
        )


@dataclass
class TablePlan(ABC):
    """Base class for refreshing a single table in a pipeline run."""

    table: Table
    inputs: Inputs
    run: Run

    @property
    def run_date(self) -> date:
        return self.run.run_date

    def execute(self, mode: Mode, days: Sequence[date] = ()) -> None:
        """Refresh the table unless this run already has. Rebuild it if missing or corrupt.

        `days` lists the dates to recompute in backfill mode.
        """
        completion = get_last_completion(self.table)
        if completion and completion.is_by(self.run):
            return
        if completion is None or mode is Mode.FULL:
            return self.rebuild()
        validate_run_order(completion.run, self.run)
        if mode is Mode.DAILY:
            self.extend(replace(completion.run, run_date=completion.reached))
        elif mode is Mode.BACKFILL:
            self.backfill(days, completion.run)
        else:
            self.repair(completion.exact_run)

    @abstractmethod
    def rebuild(self) -> None:
        """Replace the whole table."""

    @abstractmethod
    def extend(self, previous_run: Run) -> None:
        """Refresh the table incrementally from where `previous_run` left off."""

    @abstractmethod
    def repair(self, exact: Run) -> None:
        """Apply all changes since `exact`, the last run whose output matched a full rebuild."""

    @abstractmethod
    def backfill(self, days: Sequence[date], previous_run: Run) -> None:
        """Recompute the data for `days` to match a full rebuild."""
