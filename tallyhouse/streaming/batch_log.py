"""An append log of micro-batches, stored in a bounded number of partition folders."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Table

SLOTS = 16


class BatchLog(Table):
    """A table partitioned by `_slot`, or by a period and then `_slot`, with a batch id on each row.

    Slots are assigned round-robin. Each batch rewrites its slot in the periods that it has rows
    for, so a period never has more than `SLOTS` folders, and a retried batch replaces its own rows.
    """

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        run: Run,
        periods: Sequence[date] | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        arranged: bool = False,
    ) -> None:
        """Append the batch's `rows`, which fall in `periods`. `condense` may compact older rows."""
        slot = batch_id % SLOTS
        rows = rows.withColumns({"_batch": lit(batch_id), "_slot": lit(slot)})
        if batch_id < SLOTS or not self.exists():
            return self.replace_partitions(rows, run, arranged=arranged)
        existing_df = self.read(periods).filter(
            (col("_slot") == slot) & (col("_batch") < batch_id)
        )
        period_col = self.layout.partition_by[0]
        prefixes = (
            [""]
            if periods is None
            else [f"{period_col}={period}/" for period in periods]
        )
        self.rewrite(
            self._prepare(rows, run).unionByName(condense(existing_df)),
            [f"{prefix}_slot={slot}" for prefix in prefixes],
        )
