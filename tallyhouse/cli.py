"""Command-line interface to refresh a warehouse, run a streaming query or run a single job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse import catalog
from tallyhouse.ingest import landing
from tallyhouse.ingest.intake import FileIngestor
from tallyhouse.models.dimensions import FIRM, USER
from tallyhouse.plans import refresh
from tallyhouse.session import build_session
from tallyhouse.sources.feeds import EVENTS
from tallyhouse.sources.runs import drop_audit_columns
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import loaders, rollups
from tallyhouse.streaming.sink import Sink
from tallyhouse.streaming.warehouse import WarehouseRefreshSink

REFRESHES = {
    "full-refresh": refresh.full_refresh,
    "daily-run": refresh.daily_run,
    "repair": refresh.repair,
    "backfill": refresh.backfill,
    "catch-up": refresh.catch_up,
}

EVENT_STREAMS = {
    "daily-usage": rollups.DailyUsageSink,
    "power-scores": rollups.PowerScoresSink,
    "firm-usage": rollups.FirmUsageSink,
    "hourly-quality": rollups.HourlyQualitySink,
    "distinct-events": loaders.DedupEventLoader,
}
SNAPSHOT_STREAMS = {"dim-user": USER, "dim-firm": FIRM}
FILE_STREAMS = ("csv-files", "warehouse")

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    return options.handle(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_get_doc_summary(doc_source),
            description=_get_doc_summary(doc_source),
        )
        sub.set_defaults(handle=handler)
        return sub

    strict_kwargs = {
        "action": "store_true",
        "help": "exit with 1 if a test of severity error fails",
    }
    for name, entry_point in REFRESHES.items():
        sub = add_command(name, _run_refresh, entry_point)
        sub.add_argument("--input", required=True, help="folder of the typed feeds")
        sub.add_argument("--output", required=True, help="folder of the warehouse")
        sub.add_argument("--run-date", required=True, type=date.fromisoformat)
        sub.add_argument(
            "--as-received", action="store_true", help="hide rows received later"
        )
        sub.add_argument(
            "--tested-days", type=int, help="test only this many recent days"
        )
        sub.add_argument(
            "--no-event-store", action="store_true", help="read the feed in place"
        )
        sub.add_argument("--strict", **strict_kwargs)
    for flag in ("--first", "--last"):
        subparsers.choices["backfill"].add_argument(
            flag, required=True, type=date.fromisoformat
        )
    subparsers.choices["daily-run"].add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="days before the watermark to redo as well",
    )
    subparsers.choices["catch-up"].add_argument(
        "--landing", required=True, help="CSV folder"
    )

    sub = add_command("resume", _run_resume, refresh.resume)
    sub.add_argument("--output", required=True, help="folder of the warehouse")
    sub.add_argument("--strict", **strict_kwargs)

    sub = add_command("fold", _run_compaction, _run_compaction)
    sub.add_argument("--output", required=True, help="folder of the warehouse")

    sub = add_command("stream", _run_stream, _run_stream)
    sub.add_argument("name", choices=[*EVENT_STREAMS, *SNAPSHOT_STREAMS, *FILE_STREAMS])
    sub.add_argument(
        "--landing", required=True, help="folder in which new files appear"
    )
    sub.add_argument("--output", required=True, help="folder of the warehouse")
    sub.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    sub.add_argument(
        "--input", help="folder of the typed feeds, for the stream `warehouse`"
    )
    sub.add_argument(
        "--run-date", type=date.fromisoformat, help="business day, if not today"
    )

    sub = add_command("job", _run_job, _run_job)
    sub.add_argument("name", choices=catalog.jobs(), metavar="name")
    sub.add_argument("--input", required=True, help="folder of the feeds")
    sub.add_argument("--run-date", type=date.fromisoformat)
    sub.add_argument(
        "--first-run-date", type=date.fromisoformat, help="for jobs of two runs"
    )
    sub.add_argument("--save", help="new folder for the result as Parquet")

    add_command("list", _list_jobs, _list_jobs)
    return parser


def _run_refresh(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    kwargs = {"as_received": options.as_received, "tested_days": options.tested_days}
    kwargs["store_events"] = not options.no_event_store
    if options.command == "daily-run":
        kwargs["lookback_days"] = options.lookback_days
    if options.command == "backfill":
        kwargs |= {"first": options.first, "last": options.last}
    if options.command == "catch-up":
        kwargs["files"] = options.landing
    entry_point = REFRESHES[options.command]
    warehouse = entry_point(
        spark, options.input, options.output, options.run_date, **kwargs
    )
    return _report_run(warehouse, options.strict)


def _run_resume(options: argparse.Namespace) -> int:
    return _report_run(
        refresh.resume(build_session(options.master), options.output), options.strict
    )


def _run_compaction(options: argparse.Namespace) -> None:
    """Compact pending revisions into their tables so that other engines see the latest rows."""
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.output)
    sinks = [
        loaders.DimensionHistoryLoader(spark, options.output, dim)
        for dim in (USER, FIRM)
    ]
    sinks.append(rollups.PowerScoresSink(spark, options.output))
    for table in (
        warehouse.dim_user,
        warehouse.dim_firm,
        *(sink.table for sink in sinks),
    ):
        table.fold()


def _report_run(warehouse: Warehouse, strict: bool) -> int:
    """Show the tables, rejected files and latest run's failed tests, and return the exit status."""
    warehouse.inventory().show(truncate=False)
    _show_rejected_files(warehouse.spark, warehouse.root)
    if not warehouse.test_reports.exists():
        return 0
    report_df = warehouse.test_reports.read(
        [warehouse.platform_dashboard.completion().run.run_date]
    )
    failed_df = drop_audit_columns(report_df).filter("NOT passed")
    failed_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(strict and not failed_df.filter("severity = 'error'").isEmpty())


def _show_rejected_files(spark: SparkSession, output_dir: str) -> None:
    ingestor = FileIngestor(spark, output_dir)
    if ingestor.record.exists():
        rejected_df = ingestor.refused().orderBy(desc("_load"), "file_name")
        rejected_df.select("file_name", "status").show(MAX_DISPLAY_ROWS, truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    """Stream files from a landing directory into a single table or the whole warehouse."""
    sink, stream_df = _build_sink_and_source(build_session(options.master), options)
    sink.run(stream_df, options.interval)
    if options.name in FILE_STREAMS:
        _show_rejected_files(sink.spark, options.output)


def _build_sink_and_source(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Sink, DataFrame]:
    name = options.name
    output_dir = options.output
    run_date = options.run_date
    if name in EVENT_STREAMS:
        return EVENT_STREAMS[name](spark, output_dir, run_date), EVENTS.stream(
            spark, options.landing
        )
    if name in SNAPSHOT_STREAMS:
        sink = loaders.DimensionHistoryLoader(
            spark, output_dir, SNAPSHOT_STREAMS[name], run_date
        )
        return sink, sink.dimension.feed.stream(spark, options.landing)
    files_df = landing.scan_files(spark, spark.readStream, options.landing)
    if name == "csv-files":
        return loaders.CsvFileLoader(spark, output_dir, run_date), files_df
    if not options.input:
        raise SystemExit("the stream `warehouse` needs --input")
    return WarehouseRefreshSink(spark, options.input, output_dir, run_date), files_df


def _run_job(options: argparse.Namespace) -> None:
    """Run one job and either preview its result or write it to Parquet."""
    job = catalog.jobs()[options.name]
    date_args = {"run_date": options.run_date, "first_run_date": options.first_run_date}
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: value for name, value in date_args.items() if value and name in job_params
    }
    result_df = job(build_session(options.master), options.input, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name}: {_get_doc_summary(job)}")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
