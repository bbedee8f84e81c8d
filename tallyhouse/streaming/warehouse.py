"""Streaming refresh of the five warehouse tables as CSV files land."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import refresh
from tallyhouse.plans.table_plan import get_last_completion
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.loaders import CsvFileLoader


class WarehouseRefreshSink(CsvFileLoader):
    """Loads each micro-batch of files, then repairs the same tables that batch refreshes use.

    Future-dated rows are stored immediately and picked up by a repair once their date is reached.
    Both steps are idempotent: each file is loaded only once, and a repair reprocesses everything
    not covered by the last completed repair.
    """

    name = "live_warehouse"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        run_date: date | None = None,
    ):
        super().__init__(spark, output_dir, run_date)
        self.input_dir = input_dir
        self.warehouse = Warehouse(spark, output_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        self._repair()

    def advance(self, empty_df: DataFrame) -> None:
        last_completion = get_last_completion(self.warehouse.platform_dashboard)
        if last_completion is None or last_completion.exact_run.run_date < self.today():
            self._repair()

    def _repair(self) -> None:
        refresh.repair(
            self.spark, self.input_dir, self.output_dir, self.today(), test=False
        )
