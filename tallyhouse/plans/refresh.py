"""Entry points for refreshing a warehouse: dimensions, then facts, then the dashboard.

Keyword `options` are passed through as the optional fields of `Request`.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import date_range, expand_to_full_months
from tallyhouse.ingest import landing
from tallyhouse.ingest.csv_format import FORMATS
from tallyhouse.ingest.deliveries import DeliveryStore
from tallyhouse.ingest.event_store import EventStore
from tallyhouse.ingest.intake import FileIngestor
from tallyhouse.models.dimensions import FIRM, USER
from tallyhouse.models.usage import Usage
from tallyhouse.plans.dimensions import HistoryPlan
from tallyhouse.plans.facts import (
    DashboardPlan,
    FirmUsagePlan,
    UserEngagementPlan,
    get_incremental_start_date,
)
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.table_plan import Mode, validate_run_order, get_last_completion
from tallyhouse.quality import warehouse_report
from tallyhouse.sources.feeds import DATE_PARTITION, EVENTS, TYPED_FEEDS
from tallyhouse.sources.files import Location
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

REQUEST_FILE = "_last_request.json"


@dataclass(frozen=True)
class Request:
    """Refresh parameters, persisted in the warehouse so that a failed run can be resumed.

    Attributes:
        as_received: Read only the feed rows received by the end of the run date.
        lookback_days: Days before the watermark that a daily run also recomputes. If nonzero,
            user engagement is recomputed from the month of the earliest recomputed date.
        test: Run the declared data quality tests after the refresh and write their report.
        tested_days: Test only the fact partitions from this many days before the run date onward.
        store_events: Copy events to a date-partitioned store in the warehouse and read from it.
            A feed that is already partitioned by date is read in place.
        span: The inclusive start and end dates of a backfill.
    """

    mode: Mode
    input_dir: str
    run: Run
    as_received: bool = False
    lookback_days: int = 0
    test: bool = True
    tested_days: int | None = None
    store_events: bool = True
    span: tuple[date, ...] = ()

    @property
    def days(self) -> list[date]:
        return date_range(*self.span) if self.span else []

    def save(self, warehouse_dir: Location) -> None:
        payload = {**asdict(self), "mode": self.mode.value, "run": self.run.to_json()}
        payload["span"] = [day.isoformat() for day in self.span]
        (warehouse_dir / REQUEST_FILE).write_json(payload)

    @classmethod
    def load(cls, warehouse_dir: Location) -> "Request | None":
        payload = (warehouse_dir / REQUEST_FILE).read_json()
        if payload is None:
            return None
        parsed_fields = {
            "mode": Mode(payload["mode"]),
            "run": Run.from_json(payload["run"]),
        }
        parsed_fields["span"] = tuple(map(date.fromisoformat, payload.get("span", ())))
        return cls(**{**payload, **parsed_fields})


def full_refresh(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date, **options
) -> Warehouse:
    """Rebuild and test all five tables, overwriting any existing data."""
    return execute(
        spark, output_dir, Request(Mode.FULL, input_dir, Run(run_date), **options)
    )


def daily_run(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date, **options
) -> Warehouse:
    """Run the scheduled incremental refresh, building a table in full only if it is missing.

    Merges new snapshots into the dimensions, overwrites the current month of user engagement,
    and recomputes firm usage and the dashboard from their watermarks onward.
    """
    return execute(
        spark, output_dir, Request(Mode.DAILY, input_dir, Run(run_date), **options)
    )


def repair(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date, **options
) -> Warehouse:
    """Recompute only rows affected by new or late-arriving data, matching a full rebuild."""
    return execute(
        spark, output_dir, Request(Mode.REPAIR, input_dir, Run(run_date), **options)
    )


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    first: date,
    last: date,
    **options,
) -> Warehouse:
    """Merge new snapshots, then recompute a past date range, leaving other facts unchanged.

    User engagement is recomputed for every month that overlaps the range.
    """
    if not first <= last <= run_date:
        raise ValueError(f"cannot backfill from {first} through {last} on {run_date}")
    request = Request(
        Mode.BACKFILL, input_dir, Run(run_date), span=(first, last), **options
    )
    return execute(spark, output_dir, request)


def catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    files: str | DataFrame,
    **options,
) -> Warehouse:
    """Ingest pending CSV files, then repair the tables.

    `files` is a landing directory or a DataFrame of archived lines with the `feed_lines` schema.
    Loaded rows are persisted in the warehouse and included in the feeds of every later run.
    """
    load_run = Run(run_date)
    if isinstance(files, str):
        FileIngestor(spark, output_dir).take(
            landing.scan_files(spark, spark.read, files), load_run
        )
    else:
        tasks = (
            partial(store.load, files, load_run)
            for store in _deliveries(spark, output_dir)
        )
        run_concurrently(spark, *tasks)
    return repair(spark, input_dir, output_dir, run_date, **options)


def resume(spark: SparkSession, output_dir: str) -> Warehouse:
    """Resume the last warehouse refresh, skipping the tables it already completed."""
    request = Request.load(Location(spark, output_dir))
    if request is None:
        raise FileNotFoundError(f"no refresh has been started in {output_dir}")
    next_attempt = replace(request.run, attempt=request.run.attempt + 1)
    return execute(spark, output_dir, replace(request, run=next_attempt))


def execute(
    spark: SparkSession,
    output_dir: str,
    request: Request,
    before_publish: Callable[[str], None] | None = None,
) -> Warehouse:
    """Execute `request`. `before_publish` can raise to abort publishing a rebuilt table."""
    _validate_and_record_request(spark, output_dir, request)
    warehouse = Warehouse(spark, output_dir, before_publish)
    run = request.run
    received_through = run.run_date if request.as_received else None
    inputs = Inputs(
        spark, request.input_dir, received_through, _deliveries(spark, output_dir)
    )
    lookback_start = _get_lookback_start_date(warehouse, request)
    with Scratch(spark, "usage") as scratch:
        prepared_inputs, *_ = run_concurrently(
            spark,
            partial(
                _prepare_events, warehouse, inputs, request, lookback_start, scratch
            ),
            partial(
                HistoryPlan(warehouse.dim_user, inputs, run, USER).execute, request.mode
            ),
            partial(
                HistoryPlan(warehouse.dim_firm, inputs, run, FIRM).execute, request.mode
            ),
        )
        _refresh_facts(warehouse, prepared_inputs, request, lookback_start, scratch)
    if request.test:
        _store_test_report(warehouse, run, request.tested_days)
    return warehouse


def _validate_and_record_request(
    spark: SparkSession, output_dir: str, request: Request
) -> None:
    """Validate the request before saving it, so that an invalid one cannot break `resume`."""
    warehouse_dir = Location(spark, output_dir)
    previous_request = (
        Request.load(warehouse_dir) if request.mode is not Mode.FULL else None
    )
    if previous_request:
        validate_run_order(previous_request.run, request.run)
    run_concurrently(
        spark, *(partial(feed.verify, spark, request.input_dir) for feed in TYPED_FEEDS)
    )
    request.save(warehouse_dir)


def _get_reprocess_start_date(table: Table, request: Request) -> date:
    """Return a daily table's incremental start date; `date.max` if already refreshed or missing."""
    completion = get_last_completion(table)
    if completion is None or completion.is_by(request.run):
        return date.max
    return (
        get_incremental_start_date(table, completion.reached, request.lookback_days)
        or date.min
    )


def _get_lookback_start_date(house: Warehouse, request: Request) -> date:
    """Return the daily tables' lookback start, so user engagement includes the same late events."""
    daily_tables = (
        (house.firm_usage, house.platform_dashboard) if request.lookback_days else ()
    )
    return min(
        (_get_reprocess_start_date(table, request) for table in daily_tables),
        default=date.max,
    )


def _prepare_events(
    house: Warehouse,
    inputs: Inputs,
    request: Request,
    redo_from: date,
    scratch: Scratch,
) -> Inputs:
    """Store new events and materialize one aggregate for the dates the three tables recompute."""
    is_partitioned = (
        DATE_PARTITION in EVENTS.read(house.spark, request.input_dir).columns
    )
    if request.store_events and not is_partitioned:
        inputs = replace(inputs, store=EventStore(house.spark, house.root))
        inputs.store.sync(request.input_dir, request.run)
    usage = _get_required_usage(house, inputs, request, redo_from)
    return replace(inputs, shared_usage=usage and usage.stored(scratch))


def _get_required_usage(
    house: Warehouse, inputs: Inputs, request: Request, redo_from: date
) -> Usage | None:
    """Return the usage aggregate that this refresh needs.

    Returns None if no work remains, or for a repair, whose dates depend on the updated dimensions.
    """
    run_date = request.run.run_date
    daily_tables = (house.firm_usage, house.platform_dashboard)
    user_completion, *_ = completions = [
        get_last_completion(t) for t in (house.user_engagement, *daily_tables)
    ]
    if all(completion and completion.is_by(request.run) for completion in completions):
        return None
    if request.mode is Mode.FULL or not all(completions):
        return inputs.usage(run_date)
    if request.mode is Mode.BACKFILL:
        return inputs.usage_on(expand_to_full_months(request.days), run_date)
    if request.mode is Mode.DAILY:
        start_dates = (
            _get_reprocess_start_date(table, request) for table in daily_tables
        )
        return inputs.usage(
            run_date,
            min(min(user_completion.reached, redo_from).replace(day=1), *start_dates),
        )
    return None


def _refresh_facts(
    house: Warehouse,
    inputs: Inputs,
    request: Request,
    redo_from: date,
    scratch: Scratch,
) -> None:
    spark = house.spark
    run = request.run
    lookback_days = request.lookback_days
    plans = (
        UserEngagementPlan(
            house.user_engagement, inputs, run, house.dim_user.read(), redo_from
        ),
        FirmUsagePlan(
            house.firm_usage, inputs, run, house.dim_firm.read(), lookback_days
        ),
    )
    if request.mode is Mode.REPAIR and inputs.shared_usage is None:
        days = run_concurrently(
            spark, *(partial(plan.days_to_repair, scratch) for plan in plans)
        )
        usage = inputs.usage_on(set().union(*days), run.run_date)
        inputs = replace(inputs, shared_usage=usage.stored(scratch))
        for plan in plans:
            plan.inputs = inputs
    run_concurrently(
        spark, *(partial(plan.execute, request.mode, request.days) for plan in plans)
    )
    fact_tables = house.user_engagement, house.firm_usage
    dashboard_plan = DashboardPlan(
        house.platform_dashboard, inputs, run, *fact_tables, lookback_days
    )
    dashboard_plan.execute(request.mode, request.days)


def _store_test_report(house: Warehouse, run: Run, tested_days: int | None) -> None:
    start_date = (
        None if tested_days is None else run.run_date - timedelta(days=tested_days)
    )
    house.test_reports.replace_partitions(
        warehouse_report.build(house, run.run_date, start_date), run
    )


def _deliveries(spark: SparkSession, output_dir: str) -> list[DeliveryStore]:
    return [DeliveryStore(spark, output_dir, csv_format) for csv_format in FORMATS]
