"""Scheduler entry points: the full pipeline run, daily ingestion, and retries."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import create_literal_df
from rollbook.plans.ingest import IngestReport, ingest_landing
from rollbook.plans.transform import get_gold_version, transform
from rollbook.quality.gates import TableCheck
from rollbook.schemas import BRONZE_TABLES
from rollbook.storage.paths import SharedPath
from rollbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

_INGESTION_BOOKMARK = "ingestion"
_SUMMARY_COLUMNS = {
    "layer": "string",
    "table_name": "string",
    "row_count": "bigint",
    "rows_added": "bigint",
    "layer_rows": "bigint",
}


@dataclass(frozen=True)
class RunReport:
    """Timing, ingestion reports and validation results for a full pipeline run."""

    started_at: datetime
    finished_at: datetime
    loads: list[IngestReport]
    checks: list[TableCheck]

    @property
    def duration(self) -> timedelta:
        return self.finished_at - self.started_at

    @property
    def layer_rows(self) -> dict[str, int]:
        """Total row count per layer."""
        totals = Counter()
        for layer, _, row_count, _ in self._tables():
            totals[layer] += row_count
        return dict(totals)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per table with its row count, layer total and, for bronze, rows added."""
        rows = [
            (layer, *rest, self.layer_rows[layer]) for layer, *rest in self._tables()
        ]
        return create_literal_df(spark, rows, _SUMMARY_COLUMNS)

    def _tables(self) -> list[tuple[str, str, int, int | None]]:
        bronze_stats = [
            ("bronze", load.feed, load.table_rows, load.rows_added)
            for load in self.loads
        ]
        derived_stats = [
            (check.table.layer, check.table.name, check.row_count, None)
            for check in self.checks
        ]
        return bronze_stats + derived_stats


def run_warehouse(warehouse: Warehouse, landing_dir: str) -> RunReport:
    """Ingest the landed files into bronze, then rebuild silver and gold.

    The run is idempotent: rerunning with the same files adds no rows and yields the same tables.
    """
    started_at = datetime.now(timezone.utc)
    log.info("run started at %s", started_at)
    _require_landing(warehouse, landing_dir)
    warehouse.create_tables()
    loads = ingest_landing(warehouse, landing_dir)
    checks = transform(warehouse, allow_empty=True, resume=True)
    report = RunReport(started_at, datetime.now(timezone.utc), loads, checks)
    log.info(
        "run finished at %s after %s; rows per layer: %s",
        report.finished_at,
        report.duration,
        report.layer_rows,
    )
    return report


def run_ingestion(warehouse: Warehouse, landing_dir: str) -> list[IngestReport]:
    """Run the scheduled bronze-only ingestion job.

    `transformation_is_due` becomes true only after all three feeds are loaded.
    """
    _require_landing(warehouse, landing_dir)
    warehouse.create_tables(BRONZE_TABLES)
    loads = ingest_landing(warehouse, landing_dir)
    with warehouse.transaction() as transaction:
        transaction.set_bookmark(_INGESTION_BOOKMARK)
    return loads


def transformation_is_due(warehouse: Warehouse) -> bool:
    """Return whether an ingestion finished after the last gold build. A scheduler can poll this."""
    snapshot = warehouse.snapshot()
    return snapshot.bookmarks.get(_INGESTION_BOOKMARK, 0) > get_gold_version(snapshot)


def with_retries(
    job: Callable[[], T], retries: int = MAX_RETRIES, delay: timedelta = RETRY_DELAY
) -> T:
    """Run a job, retrying on failure. If the last retry fails, its exception propagates."""
    for attempt in range(1, retries + 1):
        try:
            return job()
        except Exception as error:
            log.warning("attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(delay.total_seconds())
    return job()


def _require_landing(warehouse: Warehouse, landing_dir: str) -> None:
    """Raise if the landing folder is missing, so a mistyped path is not treated as empty input."""
    folder = SharedPath(warehouse.spark, landing_dir)
    if not folder.exists() or folder.is_file():
        raise FileNotFoundError(f"there is no landing folder {landing_dir}")
