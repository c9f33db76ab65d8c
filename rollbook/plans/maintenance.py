"""Warehouse maintenance: small-file compaction and detection of unreferenced data."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from rollbook.plans.transform import SILVER_BOOKMARK, SILVER_OUTPUTS
from rollbook.schemas import BRONZE_TABLES, FEEDS, Table
from rollbook.storage.warehouse import Snapshot, Warehouse, folder_of

log = logging.getLogger(__name__)

SMALL_PART_BYTES = 128 * 2**20
APPENDED_TABLES = (
    *BRONZE_TABLES,
    *SILVER_OUTPUTS,
    *(
        table
        for feed in FEEDS
        for table in (feed.ledger, feed.refused_files, feed.refused_records)
    ),
)


def compact(
    warehouse: Warehouse,
    tables: Iterable[Table] = APPENDED_TABLES,
    small_bytes: int = SMALL_PART_BYTES,
) -> None:
    """Compact the small parts left by frequent appends, preserving rows and their timestamps.

    Run this after a refresh. Tables that are up to date with bronze continue to refresh
    incrementally, but stale tables can no longer identify new rows and will be fully rebuilt.
    """
    with warehouse.transaction() as transaction:
        current_bookmarks = [
            name for name in transaction.bookmarks if _has_caught_up(transaction, name)
        ]
        for table in tables:
            parts = transaction.parts(table)
            small_parts = [
                part for part in parts if (warehouse.root / part).size() < small_bytes
            ]
            if len(set(map(folder_of, small_parts))) > 1:
                transaction.replace(
                    table,
                    transaction.read(table, small_parts).hint("rebalance"),
                    small_parts,
                )
                log.info("%s: merged %d parts", table.full_name, len(small_parts))
        if transaction.changes():
            for name in current_bookmarks:
                transaction.set_bookmark(name)


def find_unreferenced_folders(
    warehouse: Warehouse, keep_versions: int = 1, keep_bookmarked: bool = True
) -> list[str]:
    """List the data folders not referenced by the latest versions or by any job's bookmark.

    Use the result to apply a retention policy. It is only valid while no job is writing, because
    a running job's folders do not belong to a committed version yet.
    """
    latest = warehouse.snapshot()
    versions = {
        latest.version,
        *range(max(latest.version - keep_versions, 0) + 1, latest.version),
    }
    for bookmarked_version in set(latest.bookmarks.values()) if keep_bookmarked else ():
        # Refreshing a gold table incrementally requires the silver version it was built from.
        versions |= {
            bookmarked_version,
            *warehouse.snapshot(bookmarked_version).bookmarks.values(),
        }
    referenced_folders = {
        folder_of(part)
        for version in versions
        for parts in warehouse.snapshot(version).tables.values()
        for part in parts
    }
    table_folders = sorted(name.replace(".", "/") for name in latest.tables)
    return [
        str(warehouse.root / folder / name)
        for folder in table_folders
        for name in (warehouse.root / folder).names()
        if f"{folder}/{name}" not in referenced_folders
    ]


def _has_caught_up(snapshot: Snapshot, bookmark: str) -> bool:
    """Return whether bronze and silver are unchanged since the silver build that the job used."""
    job_snapshot = snapshot.at_bookmark(bookmark)
    baseline = job_snapshot.at_bookmark(SILVER_BOOKMARK) or job_snapshot
    return not snapshot.changed_since(baseline, *BRONZE_TABLES, *SILVER_OUTPUTS)
