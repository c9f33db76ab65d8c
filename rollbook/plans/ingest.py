"""Ingest landed CSV and JSON files into bronze.

A feed's bronze rows, quarantine and file ledger are committed atomically. Files already in the
ledger are skipped, so a retry never loads or quarantines anything twice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, struct

from rollbook.functions.text import file_name, timestamp_literal
from rollbook.layers.bronze import get_new_records, deduplicate_records
from rollbook.operators.frames import union_all
from rollbook.operators.keyed import upsert
from rollbook.operators.skew import lookup_join
from rollbook.plans.backfill import exclude_erased_records
from rollbook.quality import rules
from rollbook.quality.gates import QualityError
from rollbook.schemas import FEEDS, FILE_IDENTITY_COLUMNS, Feed
from rollbook.session import run_in_parallel
from rollbook.sources.landing import read_raw_contents, read_landed_files, parse_files
from rollbook.sources.pieces import may_require_file_access
from rollbook.sources.records import filter_file_rows, filter_record_rows
from rollbook.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

_ARRIVAL_ORDER = ("received_at", "file_id")
# Maximum rejected files or invalid statuses per log message. The tables retain all of them.
_MAX_EXAMPLES = 20


@dataclass(frozen=True)
class IngestReport:
    """Metrics from one ingestion run for a feed.

    Attributes:
        records_read: Number of records in accepted files, including duplicates.
        rows_added: Number of new keys in bronze. Updated students are not counted.
        warnings: Number of records violating each warning rule.
    """

    feed: str
    table_rows: int
    rows_added: int = 0
    files_received: int = 0
    files_rejected: int = 0
    records_read: int = 0
    records_quarantined: int = 0
    warnings: dict[str, int] = field(default_factory=dict)


def ingest_landing(warehouse: Warehouse, landing_dir: str) -> list[IngestReport]:
    """Ingest all three feeds from a landing folder, skipping feeds without files with a warning.

    Each feed is committed independently, so a failure in one does not roll back the others.
    """

    def ingest_feed(feed: Feed) -> IngestReport:
        try:
            files = read_landed_files(warehouse.spark, landing_dir, feed)
        except FileNotFoundError as error:
            log.warning("skipping %s: %s", feed.name, error)
            return IngestReport(feed.name, warehouse.snapshot().row_count(feed.bronze))
        return ingest_files(warehouse, feed, files)

    return run_in_parallel(
        warehouse.spark, [partial(ingest_feed, feed) for feed in FEEDS]
    )


def ingest_files(
    warehouse: Warehouse,
    feed: Feed,
    files: DataFrame,
    source_name: str | None = None,
    strict: bool = False,
) -> IngestReport:
    """Ingest one feed's files, with the same result as loading them sequentially in arrival order.

    Roster records are upserted by student. Facts are inserted only if their id is new.

    Args:
        files: Landed files, as returned by `read_landed_files`.
        source_name: Stored as `_source_file` instead of each file's name.
        strict: If a file is rejected, raise `QualityError` and load nothing instead of
            quarantining that file and loading the rest.
    """
    with warehouse.transaction() as transaction:
        pending_files = _find_pending_files(transaction, feed, files)
        parsed = transaction.stage(parse_files(pending_files, feed))
        jobs = [
            partial(_collect_ingest_metrics, parsed, feed, strict),
            partial(transaction.base.row_count, feed.bronze),
        ]
        metrics, rows_before = run_in_parallel(warehouse.spark, jobs)
        table_rows = rows_before
        if metrics["files_received"]:
            jobs = [partial(_write_batch, transaction, feed, parsed, source_name)]
            if metrics["files_rejected"]:
                jobs.append(
                    partial(_quarantine_files, transaction, feed, pending_files, parsed)
                )
            table_rows += run_in_parallel(warehouse.spark, jobs)[0]

    report = IngestReport(feed.name, table_rows, table_rows - rows_before, **metrics)
    log.info(
        "%s: %d records read, %d rows added, %d rows in all",
        feed.bronze.full_name,
        report.records_read,
        report.rows_added,
        report.table_rows,
    )
    return report


def summarize_daily_ingestion(snapshot: Snapshot) -> DataFrame:
    """Aggregate file and record counts from the ledgers by feed and arrival date."""
    ledgers = union_all(
        snapshot.read(feed.ledger).selectExpr(
            "*",
            f"'{feed.name}' AS feed",
            f"{snapshot.row_count(feed.bronze)}L AS rows_now",
        )
        for feed in FEEDS
    )
    daily_df = ledgers.groupBy("feed", expr("date(received_at) AS run_date")).agg(
        expr("count(*) AS files_received"),
        expr("count_if(NOT accepted) AS files_rejected"),
        expr("sum(records_read) AS records_read"),
        expr("sum(records_quarantined) AS records_quarantined"),
        expr("sum(rows_added) AS rows_added"),
        expr("max(rows_now) AS rows_now"),
    )
    date_desc_window = Window.partitionBy("feed").orderBy(desc("run_date"))
    rows_added_later = F.sum("rows_added").over(date_desc_window) - col("rows_added")
    return daily_df.withColumn("table_rows", col("rows_now") - rows_added_later).drop(
        "rows_now"
    )


def summarize_quarantine(snapshot: Snapshot) -> DataFrame:
    """Count bronze's quarantined files and records by feed and problem, with arrival time ranges."""
    quarantine_dfs = []
    for feed in FEEDS:
        files = snapshot.read(feed.refused_files).filter("coalesce(piece_no, 0) = 0")
        files = files.select(
            lit("file"), "problem", "received_at", file_name("file_path")
        )
        records = snapshot.read(feed.refused_records).select(
            lit("record"), "problem", "_ingested_at", "_source_file"
        )
        combined_df = files.union(records).toDF(
            "unit", "problem", "received_at", "source_file"
        )
        quarantine_dfs.append(combined_df.withColumn("feed", lit(feed.name)))
    return (
        union_all(quarantine_dfs)
        .groupBy("feed", "unit", "problem")
        .agg(
            expr("count(*) AS refused"),
            expr("count(DISTINCT source_file) AS source_files"),
            expr("min(received_at) AS first_received"),
            expr("max(received_at) AS last_received"),
        )
    )


def _find_pending_files(snapshot: Snapshot, feed: Feed, files: DataFrame) -> DataFrame:
    """Return the files not yet recorded in the ledger.

    Physical files have only been listed at this point. For a landing table, identity columns are
    compared first so that contents are only read from the earliest new file's timestamp onwards.
    """
    if not snapshot.parts(feed.ledger):
        return files
    ledger = snapshot.read(feed.ledger)
    key = list(feed.ledger.key)
    if not may_require_file_access(files):
        new_files = files.select(key).join(ledger, key, "left_anti")
        (cutoff,) = new_files.agg(F.min("received_at")).first()
        is_recent = (
            col("received_at") >= timestamp_literal(cutoff) if cutoff else lit(False)
        )
        files = files.filter(is_recent)
    return files.join(ledger, key, "left_anti")


def _write_batch(
    transaction: Transaction, feed: Feed, parsed: DataFrame, source_name: str | None
) -> int:
    """Write bronze rows, quarantined records and ledger entries. Return the number of new keys."""
    source_file = lit(source_name) if source_name else file_name("file_path")
    records = exclude_erased_records(
        transaction, feed, filter_record_rows(parsed)
    ).withColumns({"_ingested_at": col("received_at"), "_source_file": source_file})
    valid_records = records.filter("problem IS NULL").selectExpr(
        *feed.bronze.columns, *FILE_IDENTITY_COLUMNS
    )
    new_records = transaction.stage(
        get_new_records(
            transaction.read(feed.bronze), valid_records, feed, _ARRIVAL_ORDER
        )
    )
    appends = {
        feed.refused_records: records.filter("problem IS NOT NULL"),
        feed.ledger: _build_ledger_entries(parsed, new_records),
    }

    def write_bronze() -> int:
        if not feed.is_full_load:
            return transaction.append(feed.bronze, new_records).row_count
        parts = transaction.parts_of_students(feed.bronze, valid_records)
        latest_records = deduplicate_records(valid_records, feed, _ARRIVAL_ORDER)
        merged_df = upsert(
            transaction.read(feed.bronze, parts), latest_records, [feed.key]
        )
        transaction.replace(feed.bronze, merged_df, parts)
        return new_records.count()

    if not feed.is_full_load:
        join_key = [feed.key, "file_id"]
        # Avoid a broadcast: nearly every record adds a key, and Spark only sees the compressed size.
        inserted_keys = new_records.select(join_key).hint("merge")
        appends[feed.repeats] = lookup_join(
            valid_records, inserted_keys, join_key, "left_anti"
        )
    append_jobs = [
        partial(transaction.append, table, df) for table, df in appends.items()
    ]
    return run_in_parallel(transaction.spark, [write_bronze, *append_jobs])[0]


def _quarantine_files(
    transaction: Transaction, feed: Feed, files: DataFrame, parsed: DataFrame
) -> None:
    join_key = list(FILE_IDENTITY_COLUMNS)
    rejections = _get_rejected_files(parsed).select(
        *join_key, "problem", "missing_columns"
    )
    contents = read_raw_contents(files.join(rejections, join_key, "left_semi"))
    transaction.append(feed.refused_files, lookup_join(contents, rejections, join_key))


def _build_ledger_entries(parsed: DataFrame, new_records: DataFrame) -> DataFrame:
    """Build one ledger row per file, attributing each new key to the first file containing it."""
    events = [
        parsed.selectExpr(*FILE_IDENTITY_COLUMNS, "record_no", "problem"),
        new_records.selectExpr(*FILE_IDENTITY_COLUMNS, "true AS is_added"),
    ]
    return (
        union_all(events)
        .groupBy(*FILE_IDENTITY_COLUMNS)
        .agg(
            expr("bool_or(record_no = 0 AND problem IS NULL) AS accepted"),
            expr("count_if(record_no > 0) AS records_read"),
            expr(
                "count_if(record_no > 0 AND problem IS NOT NULL) AS records_quarantined"
            ),
            expr("count(is_added) AS rows_added"),
        )
    )


def _collect_ingest_metrics(parsed: DataFrame, feed: Feed, strict: bool) -> dict:
    """Log data quality warnings and return the file and record counts for `IngestReport`."""
    is_record = expr("record_no > 0")
    violation_counts = [
        count_if(is_record & rule).alias(name)
        for name, rule in rules.get_warning_rules(feed).items()
    ]
    (metrics,) = parsed.agg(
        expr("count_if(record_no = 0) AS files_received"),
        expr("count_if(record_no = 0 AND problem IS NOT NULL) AS files_rejected"),
        expr("count_if(record_no > 0) AS records_read"),
        expr("count_if(record_no > 0 AND problem IS NOT NULL) AS records_quarantined"),
        struct(*violation_counts).alias("warnings"),
    ).collect()

    if metrics.files_rejected:
        message = _describe_rejections(parsed, feed, metrics.files_rejected)
        if strict:
            raise QualityError(message)
        log.warning(message)
    _log_warnings(parsed, feed, metrics.warnings.asDict())
    return metrics.asDict(recursive=True)


def _get_rejected_files(parsed: DataFrame) -> DataFrame:
    return filter_file_rows(parsed).filter("problem IS NOT NULL")


def _describe_rejections(parsed: DataFrame, feed: Feed, rejected_count: int) -> str:
    reason_expr = (
        "trim(concat_ws(' ', file_path || ':', problem, missing_columns)) AS verdict"
    )
    examples = (
        _get_rejected_files(parsed)
        .selectExpr(reason_expr)
        .orderBy("verdict")
        .take(_MAX_EXAMPLES)
    )
    details = "; ".join(row.verdict for row in examples)
    return f"{rejected_count} {feed.name} files rejected, such as {details}"


def _log_warnings(parsed: DataFrame, feed: Feed, warnings: dict[str, int]) -> None:
    for rule, count in warnings.items():
        if count:
            log.warning("%s: %d records break the rule %s", feed.name, count, rule)
    if warnings.get("bad_status"):
        status_counts = (
            filter_record_rows(parsed)
            .filter(rules.is_invalid_status())
            .groupBy("status")
            .count()
        )
        top_statuses = status_counts.orderBy(desc("count"), "status").take(
            _MAX_EXAMPLES + 1
        )
        count = (
            status_counts.count()
            if len(top_statuses) > _MAX_EXAMPLES
            else len(top_statuses)
        )
        examples = [row.status for row in top_statuses[:_MAX_EXAMPLES]]
        log.warning(
            "%s: unexpected statuses %s (%d of %d)",
            feed.name,
            examples,
            len(examples),
            count,
        )
