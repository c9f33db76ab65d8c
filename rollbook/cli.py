"""Run the warehouse's jobs and reports. The exit status is 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalog import QUERIES
from rollbook.models import scoring
from rollbook.plans import run
from rollbook.plans.backfill import backfill
from rollbook.plans.corrections import insert_class_days, roll_back_load
from rollbook.plans.erasure import erase_students
from rollbook.plans.ingest import summarize_daily_ingestion, ingest_files
from rollbook.plans.maintenance import compact, find_unreferenced_folders
from rollbook.plans.merging import merge_student_ids
from rollbook.plans.refresh import refresh
from rollbook.plans.transform import transform
from rollbook.reports import overview
from rollbook.reports import queries as reports
from rollbook.reports.free_sql import run_sql
from rollbook.schemas import CLASS_DAYS, FEEDS, MERGED_IDS, Columns, to_ddl
from rollbook.session import build_session
from rollbook.sources.history import read_history
from rollbook.sources.landing import read_landed_files
from rollbook.storage.warehouse import Warehouse
from rollbook.streaming import ingestion
from rollbook.streaming.absence_alerts import absence_alerts
from rollbook.streaming.hourly_quality import hourly_quality
from rollbook.streaming.runner import Inbox
from rollbook.streaming.unattended_results import unattended_results

log = logging.getLogger(__name__)

_FEEDS = {feed.name: feed for feed in FEEDS}
_STREAMS = {
    job.__name__: job
    for job in (
        ingestion.attendance_to_bronze,
        ingestion.roster_to_silver,
        ingestion.documents_to_silver,
        ingestion.facts_to_class_days,
        absence_alerts,
        hourly_quality,
        unattended_results,
    )
}
_DATED_SCORES = {
    "risks": scoring.student_risks,
    "forecasts": scoring.class_forecasts,
    "results": scoring.expected_scores,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        delay = timedelta(seconds=options.retry_delay)
        run.with_retries(lambda: options.command(options), options.retries, delay)
    except Exception as error:
        log.error("%s: %s", type(error).__name__, error, exc_info=options.traceback)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    """Load the landed files, then rebuild silver and gold."""
    warehouse = _warehouse(options)
    _write_or_show(
        run.run_warehouse(warehouse, options.landing).summary(warehouse.spark), options
    )


def _ingest(options: argparse.Namespace) -> None:
    """Load the landed files of all three feeds into bronze."""
    warehouse = _warehouse(options)
    run.run_ingestion(warehouse, options.landing)
    account = summarize_daily_ingestion(warehouse.snapshot())
    _write_or_show(account.orderBy(account.run_date.desc(), "feed"), options)


def _load(options: argparse.Namespace) -> None:
    """Load one feed from a file or folder into bronze."""
    warehouse = _warehouse(options)
    feed = _FEEDS[options.feed]
    files = read_landed_files(warehouse.spark, options.path, feed)
    ingest_files(warehouse, feed, files, options.source_name, options.strict)


def _backfill(options: argparse.Namespace) -> None:
    """Load the history of past loads into bronze."""
    backfill(_warehouse(options), options.history)


def _transform(options: argparse.Namespace) -> None:
    """Rebuild and check silver, then gold."""
    warehouse = _existing_warehouse(options)
    if options.if_due and not run.transformation_is_due(warehouse):
        log.info("no ingestion has finished since gold was built")
        return
    for check in transform(warehouse, options.allow_empty):
        log.info("%s: %d rows", check.table.full_name, check.row_count)


def _refresh(options: argparse.Namespace) -> None:
    """Update silver and gold where bronze has changed."""
    refresh(_existing_warehouse(options))


def _rollback(options: argparse.Namespace) -> None:
    """Take one load out of bronze, and refill its keys from the history."""
    warehouse = _existing_warehouse(options)
    feed = _FEEDS[options.feed]
    history = read_history(warehouse.spark, options.history, feed)
    _write_or_show(roll_back_load(warehouse, feed, history, options.load), options)


def _insert(options: argparse.Namespace) -> None:
    """Add hand-entered class-days from a CSV file with the columns of the gold table, in order."""
    warehouse = _existing_warehouse(options)
    rows = _read_csv(warehouse, options.path, CLASS_DAYS.columns)
    _write_or_show(insert_class_days(warehouse, rows), options)


def _erase(options: argparse.Namespace) -> None:
    """Erase the students in a CSV file with the column student_id, and list the old copies."""
    warehouse = _existing_warehouse(options)
    students = _read_csv(warehouse, options.path, {"student_id": "string"})
    erasure = erase_students(warehouse, students)
    _write_or_show(erasure.account, options)
    for folder in erasure.old_copies:
        print(folder)


def _merge(options: argparse.Namespace) -> None:
    """Merge student ids by a CSV file with the columns student_id and surviving_id."""
    warehouse = _existing_warehouse(options)
    merge_student_ids(warehouse, _read_csv(warehouse, options.path, MERGED_IDS.columns))


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on an inbox folder."""
    job = _STREAMS[options.job](
        _warehouse(options), Inbox(options.inbox, options.batch_bytes)
    )
    job.start(options.every).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Merge the small parts that frequent loads leave."""
    compact(_existing_warehouse(options))


def _unused(options: argparse.Namespace) -> None:
    """List the data folders that no recent version needs."""
    for folder in find_unreferenced_folders(
        _existing_warehouse(options), options.keep_versions
    ):
        print(folder)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement on tables such as gold.class_daily_performance."""
    _write_or_show(run_sql(_existing_warehouse(options), options.statement), options)


def _overview(options: argparse.Namespace) -> None:
    """Show the size and the first rows of each table."""
    snapshot = _existing_warehouse(options).snapshot()
    for name in [options.table] if options.table else overview.TABLES_BY_NAME:
        table = overview.get_table_by_name(name)
        print(f"{table.full_name}: {snapshot.row_count(table)} rows")
        overview.get_preview_rows(snapshot.read(table), table).show(truncate=40)


def _classes(options: argparse.Namespace) -> None:
    """Show the daily figures of all classes, or of one."""
    spark = _existing_warehouse(options).spark
    _write_or_show(
        reports.class_performance_lookup(spark, options.warehouse, options.class_id),
        options,
    )


def _dashboard(options: argparse.Namespace) -> None:
    """Show the first class-days, the first student summaries and the class statistics."""
    spark = _existing_warehouse(options).spark
    panels = {
        "Class-days": reports.class_daily_dashboard(
            spark, options.warehouse, options.rows
        ),
        "Students": reports.student_summary_preview(
            spark, options.warehouse, options.rows
        ),
        "Classes": reports.class_statistics(spark, options.warehouse),
    }
    for title, rows in panels.items():
        print(title)
        rows.show(options.rows, truncate=40)


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a warehouse, a load history or a landing folder."""
    _write_or_show(
        QUERIES[options.name](_session(options), options.location, **dict(options.set)),
        options,
    )


def _score(options: argparse.Namespace) -> None:
    """Apply a stored model to a warehouse or a load history."""
    inputs = (_session(options), options.location, options.model)
    if options.what == "segments":
        _write_or_show(scoring.assign_current_segments(*inputs), options)
    else:
        _write_or_show(_DATED_SCORES[options.what](*inputs, options.day), options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_session(options), options.warehouse)


def _existing_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = _warehouse(options)
    if not warehouse.exists():
        raise FileNotFoundError(f"there is no warehouse at {options.warehouse}")
    return warehouse


def _read_csv(warehouse: Warehouse, path: str, columns: Columns) -> DataFrame:
    reader = warehouse.spark.read.schema(to_ddl(columns))
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    elif rows.columns:
        rows.show(options.rows, truncate=False)


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--master", help="Spark master, if not started by spark-submit")
    shared.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    shared.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shared.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    shared.add_argument(
        "--retry-delay", type=float, default=run.RETRY_DELAY.total_seconds()
    )

    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *folders: str, retries: int = 0
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=[shared]
        )
        added.set_defaults(command=command)
        added.add_argument("--retries", type=int, default=retries)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return added

    add(_run, "landing", "warehouse")
    add(_ingest, "landing", "warehouse", retries=run.MAX_RETRIES)
    add(_backfill, "history", "warehouse")
    add(_refresh, "warehouse", retries=run.MAX_RETRIES)

    command = add(_transform, "warehouse", retries=run.MAX_RETRIES)
    command.add_argument(
        "--if-due", action="store_true", help="only after a finished ingestion"
    )
    command.add_argument(
        "--allow-empty", action="store_true", help="accept empty tables"
    )

    command = add(_load, "warehouse")
    command.add_argument("feed", choices=_FEEDS)
    command.add_argument("path")
    command.add_argument(
        "--source-name", help="stored as lineage instead of the file name"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail if a file is rejected"
    )

    command = add(_rollback, "history", "warehouse")
    command.add_argument(
        "feed", choices=[feed.name for feed in FEEDS if not feed.is_full_load]
    )
    command.add_argument("load", help="the load's time, such as 2025-01-10T06:00:00")

    command = add(_stream, "inbox", "warehouse")
    command.add_argument("job", choices=_STREAMS)
    command.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    command.add_argument("--batch-bytes", type=int, default=Inbox.batch_bytes)

    command = add(_score, "model")
    command.add_argument("what", choices=[*_DATED_SCORES, "segments"])
    command.add_argument("location")
    command.add_argument("--day", type=date.fromisoformat, default=date.today())

    for correction in (_insert, _erase, _merge):
        add(correction, "warehouse").add_argument("path")
    add(_compact, "warehouse")
    add(_unused, "warehouse").add_argument("--keep-versions", type=int, default=1)
    add(_dashboard, "warehouse")
    add(_classes, "warehouse").add_argument("--class-id")
    add(_sql, "warehouse").add_argument("statement")
    add(_overview, "warehouse").add_argument("--table", choices=overview.TABLES_BY_NAME)

    command = add(_query)
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("location")
    command.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    add(_list)
    return parser
