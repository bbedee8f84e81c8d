"""Tables stored as plain partitioned Parquet folders, with safe overwrites and upserts.

A full write is staged and renamed into place. All other writes use Spark's dynamic partition
overwrite, which swaps folders only after its last task: a failed job changes nothing, and retried
tasks still find the files they read. A table must have only one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum, auto
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import DateType

from tallyhouse.sources.completion import Completion
from tallyhouse.sources.files import PARQUET_OPTIONS, Location
from tallyhouse.sources.pieces import SPLIT_COLUMN, repartition_into_splits
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import Scratch

Partition = date | int


class MissingTableError(LookupError):
    """The table has no committed write."""


class CorruptTableError(RuntimeError):
    """A partition was lost because the application crashed while swapping it."""


class WriteDistribution(Enum):
    """How rows are distributed across write tasks."""

    # Cluster by partition, for fewer, larger files. A skewed partition is split across many tasks.
    CLUSTERED = auto()
    # Keep the input partitioning, for writes to only a partition or two. Avoids a shuffle.
    AS_IS = auto()
    # Round-robin across all cores, for one row per partition, where file count dominates the cost.
    EVENLY = auto()


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table's folders and files.

    Attributes:
        partition_by: Partition columns. Reads and writes select partitions by the first.
        derive: SQL expression for the first partition column, if the input does not include it.
        sort_by: Sort order within files, which lets scans skip row groups.
    """

    partition_by: tuple[str, ...] = ()
    derive: str | None = None
    sort_by: tuple[str, ...] = ()
    spread: WriteDistribution = WriteDistribution.CLUSTERED

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort `rows` for writing."""
        spark = rows.sparkSession
        partition_cols = self.partition_by
        if self.spread is WriteDistribution.EVENLY:
            rows = rows.repartition(spark.sparkContext.defaultParallelism)
        elif self.spread is WriteDistribution.CLUSTERED and partition_cols:
            aqe_enabled = spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"
            rows = (
                rows.hint("rebalance", *partition_cols)
                if aqe_enabled
                else rows.repartition(*partition_cols)
            )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        return rows

    def writer(self, rows: DataFrame, arranged: bool = False) -> DataFrameWriter:
        rows = rows if arranged else self.arrange(rows)
        return rows.write.options(**PARQUET_OPTIONS).partitionBy(*self.partition_by)


class Table:
    """The table at `<root>/<name>`. Every write adds the run's audit columns to its rows.

    `before_publish` is called with the table's name when a full write has been staged. If it
    raises, the existing table is left unchanged.

    Writes with `arranged=True` skip repartitioning and sorting. A caller can thus apply
    `Layout.arrange` while the rows are narrow, and derive further columns afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        layout: Layout = Layout(),
        before_publish: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self._root = Location(spark, root)
        self._folder = self._root / name
        self._before_publish = before_publish
        # Listings are cached by completion record, so the next write invalidates them.
        self._listed_partitions = lru_cache(maxsize=1)(self._list_partitions)
        self._listed_rows = lru_cache(maxsize=1)(self._scan)

    @property
    def path(self) -> str:
        return self._folder.path

    def completion(self) -> Completion | None:
        """Return the record of the last committed write, or None if the table does not exist."""
        completion = Completion.load(self._folder)
        if completion and completion.swapping:
            missing = [
                name
                for name in completion.swapping
                if not (self._folder / name).exists()
            ]
            if missing:
                raise CorruptTableError(
                    f"{self.path} has lost {sorted(missing)} and must be rebuilt"
                )
        return completion

    def exists(self) -> bool:
        return self.completion() is not None

    def partitions(self) -> list[Partition]:
        """Return the sorted values of the first partition column without reading data files."""
        completion = self.completion()
        return list(self._listed_partitions(completion)) if completion else []

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only their folders are listed and scanned."""
        completion = self.completion()
        if completion is None:
            raise MissingTableError(f"{self.path} has not been completely written")
        if partitions is None:
            return self._listed_rows(completion, self.path)
        return self._scan_folders(completion, self._folders_of(partitions, completion))

    def read_since(self, start: Partition | None) -> DataFrame:
        """Read the partitions from `start` onward, or the whole table if it is None."""
        if start is None:
            return self.read()
        return self.read([value for value in self.partitions() if value >= start])

    def replace(self, rows: DataFrame, run: Run, arranged: bool = False) -> None:
        """Overwrite the table with `rows`. The previous version is kept under `_replaced`."""
        rows = self._prepare(rows, run)
        completion = Completion(run, run, rows.schema)
        staging = self._root / f"_staging/{self.name}/{completion.write_id}"
        self.layout.writer(rows, arranged).parquet(staging.path)
        if self._before_publish:
            self._before_publish(self.name)
        completion.save(staging)
        if self._folder.exists():
            self._folder.move_to(
                self._root / f"_replaced/{self.name}/{completion.write_id}"
            )
        staging.move_to(self._folder)

    def replace_partitions(
        self,
        rows: DataFrame,
        run: Run,
        covering: Collection[Partition] = (),
        exact: bool = True,
        advances: bool = True,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in `rows`.

        Partitions listed in `covering` are truncated if they receive no rows. `exact` says whether
        the result equals a full rebuild, and `advances` whether it is current as of the run date.
        """
        last_commit = self.completion()
        if last_commit is None:
            return self.replace(rows, run, arranged)
        rows = self._prepare(rows, run)
        covered_folders = [
            self._folder / name for name in self._folders_of(covering, last_commit)
        ]
        old_files = [set(folder.children()) for folder in covered_folders]
        self._overwrite_partitions(rows if arranged else self.layout.arrange(rows))
        for folder, files in zip(covered_folders, old_files):
            if set(folder.children()) == files:
                empty_df = rows.drop(*self.layout.partition_by).limit(0)
                empty_df.write.mode("overwrite").parquet(folder.path)
        new_commit = last_commit.followed_by(run, rows.schema, exact)
        replace(new_commit, stopped_at=None if advances else last_commit.reached).save(
            self._folder
        )

    def upsert(
        self, rows: DataFrame, run: Run, keys: Sequence[str], exact: bool = True
    ) -> None:
        """Insert `rows`, replacing existing rows with the same non-null `keys`.

        A key must determine its partition. Only partitions that receive rows are rewritten, and
        their other rows keep their audit column values. `exact` is as in `replace_partitions`.
        """
        last_commit = self.completion()
        if last_commit is None:
            return self.replace(rows, run)
        with Scratch(self.spark, "upsert") as scratch:
            updates_df = scratch.store(self._prepare(rows, run))
            self._merge(updates_df, keys)
        last_commit.followed_by(run, updates_df.schema, exact).save(self._folder)

    def rewrite(
        self, df: DataFrame, folders: Sequence[str], arranged: bool = False
    ) -> None:
        """Overwrite partition `folders` with `df`, which includes their rows and audit columns.

        No later run could recover those rows, so the folders are recorded first to detect a loss.
        """
        last_commit = self.completion()
        existing_folders = tuple(
            name for name in folders if (self._folder / name).exists()
        )
        replace(last_commit, swapping=existing_folders).save(self._folder)
        self._overwrite_partitions(df if arranged else self.layout.arrange(df))
        last_commit.rewritten().save(self._folder)

    def _merge(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Merge `updates_df`, using one shuffle to colocate rows by both key and output file."""
        partition_col = self.layout.partition_by[0]
        if affected_partitions := [
            value for (value,) in updates_df.select(partition_col).distinct().collect()
        ]:
            completion = self.completion()
            folders = self._folders_of(affected_partitions, completion)
            existing_df = self._scan_folders(completion, folders).withColumn(
                "_is_fresh", lit(False)
            )
            union_df = updates_df.withColumn("_is_fresh", lit(True)).unionByName(
                existing_df
            )
            union_df = repartition_into_splits(
                union_df,
                partition_col,
                dict(union_df.groupBy(partition_col).count().collect()),
                keys,
            )
            key_window = Window.partitionBy(
                *dict.fromkeys([partition_col, *keys, SPLIT_COLUMN])
            )
            should_keep = col("_is_fresh") == F.max("_is_fresh").over(key_window)
            for key in keys:
                should_keep |= isnull(key)
            merged_df = (
                union_df.withColumn("_is_kept", should_keep)
                .filter("_is_kept")
                .select(updates_df.columns)
            )
            merged_df = merged_df.sortWithinPartitions(
                *self.layout.partition_by, *self.layout.sort_by
            )
            self.rewrite(merged_df, folders, arranged=True)

    def _list_partitions(self, completion: Completion) -> list[Partition]:
        column = self.layout.partition_by[0]
        parse = (
            date.fromisoformat
            if completion.schema[column].dataType == DateType()
            else int
        )
        folders = (name.partition("=") for name in self._folder.children())
        return sorted(parse(value) for name, _, value in folders if name == column)

    def _folders_of(
        self, values: Collection[Partition], completion: Completion
    ) -> tuple[str, ...]:
        """Return the folder names of the partitions in `values` that exist."""
        existing = (
            set(values).intersection(self._listed_partitions(completion))
            if values
            else ()
        )
        return tuple(
            f"{self.layout.partition_by[0]}={value}" for value in sorted(existing)
        )

    def _scan_folders(
        self, completion: Completion, folders: Sequence[str]
    ) -> DataFrame:
        return self._scan(completion, *(f"{self.path}/{folder}" for folder in folders))

    def _scan(self, completion: Completion, *paths: str) -> DataFrame:
        schema = completion.schema
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _prepare(self, rows: DataFrame, run: Run) -> DataFrame:
        if self.layout.derive:
            rows = rows.withColumn(
                self.layout.partition_by[0], expr(self.layout.derive)
            )
        return run.stamp(rows)

    def _overwrite_partitions(self, arranged: DataFrame) -> None:
        writer = self.layout.writer(arranged, True).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
