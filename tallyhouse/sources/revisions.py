"""Merge-on-read tables, for small updates that span all partitions, as in the dimensions."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.sources.completion import Completion
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Partition, Table

# Number of revisions that triggers compaction. It bounds the files that a read has to merge.
MOST_REVISIONS = 16


class MergeOnReadTable(Table):
    """A table that writes each upsert as a numbered revision and reads the latest one per key.

    Revisions are stored in `_revisions`, which other readers of the folder skip. They see the table
    as of its last compaction (`fold`). All upserts must use the same keys.
    """

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        base_df = super().read(partitions)
        completion = self.completion()
        if not completion.revisions:
            return base_df
        latest_df = self._newest(completion)
        if partitions is not None:
            latest_df = latest_df.filter(
                col(self.layout.partition_by[0]).isin(list(partitions))
            )
        keys = list(completion.revised_by)
        return latest_df.unionByName(
            base_df.join(latest_df.select(keys), keys, "left_anti")
        )

    def upsert(
        self, rows: DataFrame, run: Run, keys: Sequence[str], exact: bool = True
    ) -> None:
        last_commit = self.completion()
        if last_commit is None:
            return self.replace(rows, run)
        revision = last_commit.revisions + 1
        rows = self._prepare(rows, run)
        revision_df = rows.withColumn("_revision", lit(revision))
        revision_df.write.mode("overwrite").parquet(self._revision_path(revision))
        new_commit = last_commit.followed_by(run, rows.schema, exact)
        replace(new_commit, revisions=revision, revised_by=tuple(keys)).save(
            self._folder
        )
        if revision >= MOST_REVISIONS:
            self.fold()

    def fold(self) -> None:
        """Compact the revisions into the affected partitions, preserving audit columns."""
        completion = self.completion()
        if completion and completion.revisions:
            self._merge(self._newest(completion), completion.revised_by)
            replace(self.completion(), revisions=0).save(self._folder)

    def _newest(self, completion: Completion) -> DataFrame:
        paths = map(self._revision_path, range(1, completion.revisions + 1))
        df = self.spark.read.schema(
            f"{completion.schema.toDDL()}, _revision int"
        ).parquet(*paths)
        if completion.revisions > 1:
            latest_revision = F.max("_revision").over(
                Window.partitionBy(*completion.revised_by)
            )
            df = df.withColumn("_last", latest_revision).filter("_revision = _last")
        return df.select(completion.schema.names)

    def _revision_path(self, revision: int) -> str:
        return f"{self.path}/_revisions/{revision}"
