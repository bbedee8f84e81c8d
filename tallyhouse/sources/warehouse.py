"""The warehouse tables and their physical layout."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.sources.revisions import MergeOnReadTable
from tallyhouse.sources.tables import Layout, WriteDistribution, Table

# Dimensions are bucketed by a hash of the id, so that all versions of an id are replaced together.
# Large buckets are written as several files. Changing the bucket count requires a full refresh.
DIMENSION_BUCKETS = 8


def dimension_layout(key: str) -> Layout:
    return Layout(
        partition_by=("_bucket",),
        derive=f"int(pmod(xxhash64({key}), {DIMENSION_BUCKETS}))",
        sort_by=(key, "effective_start_date"),
    )


class Warehouse:
    """The five warehouse tables under `root`, and their test reports."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before_publish: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables: dict[str, Table] = {}

        def add_table(
            name: str, layout: Layout, table_type: type[Table] = Table
        ) -> Table:
            self.tables[name] = table_type(spark, root, name, layout, before_publish)
            return self.tables[name]

        self.dim_user = add_table(
            "dim_user", dimension_layout("user_id"), MergeOnReadTable
        )
        self.dim_firm = add_table(
            "dim_firm", dimension_layout("firm_id"), MergeOnReadTable
        )
        self.user_engagement = add_table(
            "user_engagement", Layout(("month",), sort_by=("user_id",))
        )
        self.firm_usage = add_table(
            "firm_usage", Layout(("date",), sort_by=("firm_id",))
        )
        self.platform_dashboard = add_table(
            "platform_dashboard", Layout(("date",), spread=WriteDistribution.EVENLY)
        )
        self.test_reports = Table(spark, root, "test_reports", Layout(("_run_date",)))

    def inventory(self) -> DataFrame:
        """Return each table's row count, date range, event total and last committed attempt."""
        summaries = (
            _describe(self.dim_user, "effective_start_date"),
            _describe(self.dim_firm, "effective_start_date"),
            _describe(self.user_engagement, "month", "total_queries"),
            _describe(self.firm_usage, "date", "total_queries"),
            _describe(self.platform_dashboard, "date", "total_events"),
        )
        return reduce(DataFrame.union, summaries)


def _describe(table: Table, date_col: str, events_col: str | None = None) -> DataFrame:
    return table.read().agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        (
            zero_if_null(F.sum(events_col)) if events_col else lit(None).cast("long")
        ).alias("events"),
        lit(table.completion().run.attempt).alias("attempt"),
    )
