"""Intermediate results that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import PARQUET_OPTIONS, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    return TemporaryFolder(spark, get_shared_folder(spark), label).path


class Scratch:
    """Temporary tables, deleted at the end of a `with` block or on application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark), label)
        self._tables: dict[DataFrame, TemporaryFolder] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and read them back.

        This avoids recomputing them for each downstream branch, truncates the lineage, and lets
        Spark plan joins from the actual size.
        """
        folder = TemporaryFolder(self._spark, self._folder.path, "table")
        rows.write.options(**PARQUET_OPTIONS).mode("append").parquet(folder.path)
        materialized_df = self._spark.read.schema(rows.schema).parquet(folder.path)
        self._tables[materialized_df] = folder
        return materialized_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's `rows`, then delete their input, `previous_df`."""
        next_df = self.store(rows)
        self._tables.pop(previous_df).remove()
        return next_df

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in (*self._tables.values(), self._folder):
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Store `rows` until application exit, so that lazily evaluated results can depend on them."""
    return Scratch(rows.sparkSession, label).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
