"""A single table of typed feed and CSV events, partitioned by date for partition pruning."""

from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when, year

from tallyhouse.functions.dates import timestamp_ntz_literal, on_or_before
from tallyhouse.ingest.csv_format import EVENT_FILES
from tallyhouse.ingest.deliveries import DeliveryStore
from tallyhouse.sources.feeds import DATE_PARTITION, EVENTS
from tallyhouse.sources.files import Location, list_files, escape_glob_paths
from tallyhouse.sources.pieces import repartition_into_compressed_splits
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Layout, WriteDistribution

# `_available_at` is when the row first became visible to runs. A stored null means `received_at`.
SCHEMA = (
    f"{EVENTS.schema}, _from_feed boolean, _available_at timestamp_ntz, _loaded_at timestamp_ntz,"
    f" _run_id string, _run_date date, {DATE_PARTITION} date, _load int"
)

LAYOUT = Layout((DATE_PARTITION, "_load"), spread=WriteDistribution.AS_IS)


@dataclass
class _StoreState:
    """Event store metadata. A load is committed by saving this state."""

    loads: int = 0
    unfinished: list[int] = field(default_factory=list)
    # Size and modification time of each loaded typed feed file, and the last CSV load id copied.
    files: dict[str, str] = field(default_factory=dict)
    delivery: int = 0
    # High-water marks per event date: latest availability timestamp and latest received date.
    days: dict[str, list[str]] = field(default_factory=dict)
    synced_by: str | None = None


class EventStore:
    """The raw `events` table, partitioned by `created` date. No rows are cleaned or dropped.

    Each load appends its own subdirectories, only to the date partitions it has rows for. Readers
    skip uncommitted loads, and load ids are never reused. For CSV rows, `received_at` is the start
    of the delivery date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deliveries = DeliveryStore(spark, root, EVENT_FILES)
        self._root = Location(spark, root)
        self._folder = self._root / "events"

    @property
    def path(self) -> str:
        return self._folder.path

    def sync(self, input_dir: str, run: Run) -> None:
        """Ingest incrementally, reading only new typed feed files and new CSV loads.

        The feed should be append-only. If a file was modified or deleted, the store is archived
        under `_replaced` and fully reloaded. A restarted run keeps its original snapshot of events.
        """
        state = self._state()
        if state.synced_by == run.run_id:
            return
        files_df = list_files(self.spark.read, EVENTS.path(input_dir))
        files = dict(
            files_df.select("path", concat_ws("@", "size", "modified")).collect()
        )
        if state.files.items() - files.items():
            self._folder.move_to(
                self._root / f"_replaced/events/{run.run_id}-{run.attempt}"
            )
            state = _StoreState()
        if new_files := sorted(files.keys() - state.files.keys()):
            df = self.spark.read.schema(EVENTS.schema).parquet(
                *escape_glob_paths(new_files)
            )
            available_at = (
                timestamp_ntz_literal(run.started_at)
                if state.files
                else lit(None).cast("timestamp_ntz")
            )
            self._load(
                df.withColumn("_available_at", available_at),
                True,
                run,
                state,
                files=files,
            )
        if new_load_ids := [
            n for n in self.deliveries.ledger.partitions() if n > state.delivery
        ]:
            timestamp_cols = {
                "received_at": col("file_date").cast("timestamp_ntz"),
                "_available_at": col("_loaded_at"),
            }
            df = self.deliveries.typed.read(new_load_ids).withColumns(timestamp_cols)
            self._load(df, False, run, state, delivery=max(new_load_ids))
        self._save(state, synced_by=run.run_id)

    def dates(self) -> list[date]:
        """Return the sorted event dates from metadata, without reading data files."""
        return sorted(map(date.fromisoformat, self._state().days))

    def loads(self) -> dict[int, dict]:
        """Return each committed load's `run` and per-date `events` counts, keyed by load id."""
        state = self._state()
        committed_ids = sorted(
            set(range(1, state.loads + 1)).difference(state.unfinished)
        )
        return {load_id: self._record(load_id).read_json() for load_id in committed_ids}

    def read(
        self, days: Collection[date] | None = None, received_through: date | None = None
    ) -> DataFrame:
        """Read the events for `days` without listing other partitions.

        If `days` is None, read all events, including undated ones. `received_through` excludes
        typed feed rows received after that date.
        """
        state = self._state()
        if days is None:
            paths = [self.path] if state.loads else []
        else:
            stored_days = sorted(
                day for day in set(days) if day.isoformat() in state.days
            )
            paths = [f"{self.path}/{DATE_PARTITION}={day}" for day in stored_days]
        if not paths:
            return self.spark.createDataFrame([], SCHEMA).limit(0)
        df = (
            self.spark.read.schema(SCHEMA).option("basePath", self.path).parquet(*paths)
        )
        df = df.withColumn("_available_at", _available_at())
        if received_through:
            df = df.filter(
                ~col("_from_feed") | on_or_before("received_at", received_through)
            )
        return df.filter(~col("_load").isin(state.unfinished))

    def unused_by(
        self, run: Run, end_date: date, received_through: date | None = None
    ) -> DataFrame:
        """Return events dated on or before `end_date` that `run` may not have processed.

        Only the affected date partitions are read.
        """
        started_at = run.started_at.isoformat()
        run_date = run.run_date.isoformat()
        days = [
            date.fromisoformat(day)
            for day, (available_at, received_date) in self._state().days.items()
            if day <= end_date.isoformat()
            and (available_at > started_at or max(day, received_date) > run_date)
        ]
        return self.read(days, received_through).filter(
            (col("_available_at") > timestamp_ntz_literal(run.started_at))
            | (col(DATE_PARTITION) > run.run_date)
            | (col("_from_feed") & ~on_or_before("received_at", run.run_date))
        )

    def _load(
        self,
        df: DataFrame,
        from_feed: bool,
        run: Run,
        state: _StoreState,
        **state_updates: object,
    ) -> None:
        load_id = state.loads + 1
        uncommitted_ids = state.unfinished
        self._save(state, loads=load_id, unfinished=[*uncommitted_ids, load_id])
        created_date = col("created").cast("date")
        # Events with null or out-of-range dates are also stored, but no run requests them.
        day = when(year(created_date).between(1, 9999), created_date)
        df = df.select(*EVENTS.columns, "_available_at", day.alias("day"))
        daily_stats_df = df.groupBy("day").agg(
            count("*").alias("events"),
            F.max(_available_at()).alias("available"),
            when(lit(from_feed), F.max("received_at").cast("date")).alias("received"),
        )
        daily_stats = daily_stats_df.collect()
        row_counts = {row.day: row.events for row in daily_stats}
        df = repartition_into_compressed_splits(
            df, "day", row_counts, ["user_id"]
        ).drop("day")
        df = df.withColumns({DATE_PARTITION: created_date, "_load": lit(load_id)})
        df = df.sortWithinPartitions(*LAYOUT.partition_by)
        output_df = run.stamp(df.withColumn("_from_feed", lit(from_feed)))
        LAYOUT.writer(output_df).mode("append").parquet(self.path)
        watermarks = dict(state.days)
        for row in daily_stats:
            if row.day:
                latest = (
                    ts.isoformat() if ts else "" for ts in (row.available, row.received)
                )
                watermarks[str(row.day)] = list(
                    map(max, watermarks.get(str(row.day), ["", ""]), latest)
                )
        event_counts = {str(row.day or "undated"): row.events for row in daily_stats}
        self._record(load_id).write_json({"run": run.to_json(), "events": event_counts})
        self._save(state, unfinished=uncommitted_ids, days=watermarks, **state_updates)

    def _record(self, load_id: int) -> Location:
        return self._folder / f"_loads/{load_id}.json"

    def _state(self) -> _StoreState:
        return _StoreState(**((self._folder / "_state.json").read_json() or {}))

    def _save(self, state: _StoreState, **state_updates: object) -> None:
        vars(state).update(state_updates)
        (self._folder / "_state.json").write_json(asdict(state))


def _available_at() -> Column:
    return coalesce("_available_at", "received_at")
