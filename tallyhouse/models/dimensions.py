"""SCD Type 2 user and firm dimensions, built from raw snapshots."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    lead,
    lit,
    row_number,
)

from tallyhouse.functions.dates import range_end
from tallyhouse.operators.ranking import first_row_per_group
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.feeds import FIRMS, USERS, Feed

START_DATE_COLUMN = "effective_start_date"
END = "effective_end_date"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A slowly changing dimension for `entity`, built from the snapshots in `feed`.

    `attributes` maps dimension columns to feed columns. Snapshots have no update timestamp, so ties
    on id and day are broken by the attributes in the order listed, descending with nulls last.
    """

    entity: str
    feed: Feed
    attributes: Mapping[str, str]

    @property
    def name(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def version_key(self) -> str:
        return f"{self.entity}_dim_key"

    @property
    def snapshot_columns(self) -> list[str]:
        return [self.key, START_DATE_COLUMN, *self.attributes]

    def snapshots(self, feed_df: DataFrame, run_date: date | None) -> DataFrame:
        """Return feed rows with an id and a date up to `run_date`, using dimension column names."""
        valid_df = feed_df.dropna(subset=["id", "created"])
        if run_date:
            valid_df = valid_df.filter(col("created") <= run_date)
        return valid_df.select("id", "created", *self.attributes.values()).toDF(
            *self.snapshot_columns
        )

    def build(self, feed_df: DataFrame, run_date: date) -> DataFrame:
        """Build the full history: one version per id and snapshot day, even if nothing changed."""
        return self.versions(self.snapshots(feed_df, run_date))

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Convert each id's snapshots into contiguous, non-overlapping effective date ranges.

        Snapshots are first deduplicated to one per day, which bounds the size of each id's window.
        """
        return self._chain(
            first_row_per_group(
                snapshots, [self.key, START_DATE_COLUMN], self._precedence()
            )
        )

    def latest(self, snapshots: DataFrame) -> DataFrame:
        """Build the dimension without history, keeping only the latest snapshot for each id."""
        latest_snapshots = first_row_per_group(
            snapshots, [self.key], [desc(START_DATE_COLUMN), *self._precedence()]
        )
        return self._describe(latest_snapshots, lit(1), lit(None).cast("date"))

    def revised_histories(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Rebuild all versions of ids whose `existing` history the `incoming` snapshots change."""
        is_revised = F.max("_is_new").over(Window.partitionBy(self.key))
        daily_snapshots = self._contest(existing, incoming).withColumn(
            "_is_revised", is_revised
        )
        return self._chain(daily_snapshots.filter("_is_revised"))

    def effective(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the `incoming` snapshots that no `existing` snapshot duplicates or outranks."""
        return self._contest(existing, incoming).filter("_is_new").drop("_is_new")

    def _contest(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Keep the top-ranked snapshot per day for each `incoming` id, with an `_is_new` flag."""
        incoming_ids = incoming.select(self.key).distinct()
        matched = join_skewed_aggregate(
            existing.select(*self.snapshot_columns),
            incoming_ids,
            [self.key],
            "left_semi",
        )
        candidates = matched.withColumn("_is_new", lit(False)).unionByName(
            incoming.withColumn("_is_new", lit(True))
        )
        return first_row_per_group(
            candidates,
            [self.key, START_DATE_COLUMN],
            [*self._precedence(), asc("_is_new")],
        )

    def _precedence(self) -> list[Column]:
        return [desc_nulls_last(attribute) for attribute in self.attributes]

    def _chain(self, daily_snapshots: DataFrame) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(START_DATE_COLUMN)
        return self._describe(
            daily_snapshots,
            row_number().over(window),
            lead(START_DATE_COLUMN).over(window),
        )

    def _describe(
        self, snapshots: DataFrame, version_number: Column, next_start: Column
    ) -> DataFrame:
        return snapshots.select(
            self.key,
            *self.attributes,
            col(START_DATE_COLUMN).alias(f"{self.entity}_created_date"),
            START_DATE_COLUMN,
            range_end(next_start).alias(END),
            next_start.isNull().alias("is_current"),
            concat_ws("_", self.key, version_number).alias(self.version_key),
        )


USER = Dimension("user", USERS, {"user_role": "title"})
FIRM = Dimension(
    "firm", FIRMS, {"firm_size": "firm_size", "arr_in_thousands": "arr_in_thousands"}
)


def signups(user_feed: DataFrame, run_date: date) -> DataFrame:
    """Return each known user's `signup_date`, the date of their earliest snapshot."""
    snapshots = USER.snapshots(user_feed, run_date)
    return snapshots.groupBy("user_id").agg(
        F.min(START_DATE_COLUMN).alias("signup_date")
    )
