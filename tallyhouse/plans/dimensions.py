"""Update plans for the user and firm dimension tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.models.dimensions import START_DATE_COLUMN, Dimension
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.plans.table_plan import TablePlan
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Table

# The watermark of an empty table.
INITIAL_WATERMARK = date(1900, 1, 1)


def merge_snapshots(
    table: Table, dimension: Dimension, snapshots: DataFrame, run: Run
) -> None:
    """Merge `snapshots` into the stored history, handling out-of-order and duplicate arrivals.

    All versions of an ID are replaced together, and only if its history changes.
    """
    if table.exists():
        table.upsert(
            dimension.revised_histories(table.read(), snapshots), run, [dimension.key]
        )
    else:
        table.replace(dimension.versions(snapshots), run)


@dataclass
class SnapshotPlan(TablePlan):
    dimension: Dimension

    def snapshots(self) -> DataFrame:
        return self.dimension.snapshots(
            self.inputs.read(self.dimension.feed), self.run_date
        )

    def unused_snapshots(self, previous_run: Run) -> DataFrame:
        _, unprocessed_df = self.inputs.split(self.dimension.feed, previous_run)
        return self.dimension.snapshots(unprocessed_df, self.run_date)

    def backfill(self, days: Sequence[date], previous_run: Run) -> None:
        """Merge all new snapshots, since any of them may affect `days`."""
        self.extend(previous_run)


class HistoryPlan(SnapshotPlan):
    """Plan for a dimension with full history (SCD Type 2).

    Every run mode produces the same result as a full rebuild.
    """

    def rebuild(self) -> None:
        self.table.replace(self.dimension.versions(self.snapshots()), self.run)

    def extend(self, previous_run: Run) -> None:
        merge_snapshots(
            self.table, self.dimension, self.unused_snapshots(previous_run), self.run
        )

    def repair(self, exact: Run) -> None:
        self.extend(exact)


class LatestSnapshotPlan(SnapshotPlan):
    """Plan for a dimension that keeps only the latest snapshot per ID (SCD Type 1).

    A daily run loads snapshots dated on or after the table's maximum start date, so it misses
    late-arriving snapshots older than this watermark. A repair picks them up.
    """

    def snapshots(self) -> DataFrame:
        return super().snapshots().filter(col(START_DATE_COLUMN) >= INITIAL_WATERMARK)

    def rebuild(self) -> None:
        self.table.replace(self.dimension.latest(self.snapshots()), self.run)

    def extend(self, previous_run: Run) -> None:
        snapshots = self.snapshots()
        watermark = self.table.read().agg(F.max(START_DATE_COLUMN)).first()[0]
        if watermark:
            snapshots = snapshots.filter(
                col(START_DATE_COLUMN) >= min(watermark, previous_run.run_date)
            )
        self._upsert(snapshots, exact=False)

    def repair(self, exact: Run) -> None:
        ids = self.unused_snapshots(exact).select(self.dimension.key).distinct()
        self._upsert(
            join_skewed_aggregate(self.snapshots(), ids, ids.columns, "left_semi"),
            exact=True,
        )

    def _upsert(self, snapshots: DataFrame, exact: bool) -> None:
        latest_snapshots = self.dimension.latest(snapshots)
        self.table.upsert(latest_snapshots, self.run, [self.dimension.key], exact)
