"""Tests for atomic writes, scratch directories and table maintenance."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.operators.frames import create_literal_df
from rollbook.plans.maintenance import compact, find_unreferenced_folders
from rollbook.schemas import CORE_TABLES, Table
from rollbook.storage.scratch import materialize
from rollbook.storage.warehouse import WriteConflict
from tests.support import collect_rows, collect_table_rows

COLUMNS = {"id": "int", "date": "date"}
UNPARTITIONED_TABLE = Table("test", "plain", COLUMNS, stamp="_written_at")
MONTHLY_TABLE = Table(
    "test", "monthly", COLUMNS, stamp="_written_at", month_column="date"
)


def rows(warehouse, *ids):
    """Create a DataFrame with one row per ID, using the ID as the month of the row's date."""
    return create_literal_df(
        warehouse.spark, [(row_id, f"2025-{row_id:02}-15") for row_id in ids], COLUMNS
    )


def append(warehouse, table, *ids):
    with warehouse.transaction() as transaction:
        transaction.append(table, rows(warehouse, *ids))


def collect_ids(df):
    return [row_id for (row_id,) in collect_rows(df, "id")]


def test_create_tables_is_idempotent(school):
    before = school.snapshot()
    school.create_tables()
    assert school.snapshot().version == before.version
    assert all(collect_table_rows(school).values())


def test_new_tables_have_declared_schemas(warehouse):
    warehouse.create_tables()
    assert sorted(warehouse.snapshot().tables) == sorted(
        table.full_name for table in CORE_TABLES
    )
    for table in CORE_TABLES:
        assert dict(warehouse.read(table).dtypes) == table.stored_columns


def test_failed_transaction_commits_no_writes(warehouse):
    append(warehouse, UNPARTITIONED_TABLE, 1)
    with pytest.raises(
        Exception, match="disk on fire"
    ), warehouse.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, rows(warehouse, 2))
        assert (
            collect_ids(transaction.read(UNPARTITIONED_TABLE)),
            collect_ids(warehouse.read(UNPARTITIONED_TABLE)),
        ) == ([2], [1])
        failing_df = rows(warehouse, 3, 4).filter(
            "assert_true(id = 3, 'disk on fire') IS NULL"
        )
        transaction.append(MONTHLY_TABLE, failing_df)
    assert (
        collect_ids(warehouse.read(UNPARTITIONED_TABLE)),
        collect_ids(warehouse.read(MONTHLY_TABLE)),
    ) == ([1], [])


def test_reader_has_snapshot_isolation_during_overwrite(warehouse):
    append(warehouse, UNPARTITIONED_TABLE, 1)
    snapshot_df = warehouse.read(UNPARTITIONED_TABLE)
    with warehouse.transaction() as transaction:
        transaction.replace(
            UNPARTITIONED_TABLE, snapshot_df.selectExpr("id + 1 AS id", "date")
        )
    assert (
        collect_ids(snapshot_df),
        collect_ids(warehouse.read(UNPARTITIONED_TABLE)),
    ) == ([1], [2])


def test_concurrent_transactions_conflict_only_on_shared_tables(warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, rows(warehouse, 1))
        append(warehouse, MONTHLY_TABLE, 2)
    with pytest.raises(
        WriteConflict, match="test.plain"
    ), warehouse.transaction() as transaction:
        transaction.append(MONTHLY_TABLE, transaction.read(UNPARTITIONED_TABLE))
        append(warehouse, UNPARTITIONED_TABLE, 3)
    assert (
        collect_ids(warehouse.read(UNPARTITIONED_TABLE)),
        collect_ids(warehouse.read(MONTHLY_TABLE)),
    ) == ([1, 3], [2])


def test_read_months_prunes_other_partitions(warehouse):
    append(warehouse, MONTHLY_TABLE, 1, 2, 3)
    february_df = warehouse.snapshot().read_months(MONTHLY_TABLE, [202502])
    assert collect_ids(february_df) == [2]
    assert all("month=202502" in file for file in february_df.inputFiles())


def test_transaction_cleans_up_only_its_own_scratch_data(spark, warehouse):
    def list_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("rollbook/*"))

    materialized_df = materialize(rows(warehouse, 1))
    before = list_scratch_dirs()
    with warehouse.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, transaction.stage(rows(warehouse, 2)))
        assert len(list_scratch_dirs() - before) == 1
    assert list_scratch_dirs() == before
    assert (
        collect_ids(materialized_df),
        collect_ids(warehouse.read(UNPARTITIONED_TABLE)),
    ) == ([1], [2])


@pytest.mark.parametrize(
    ("table", "parts"), [(UNPARTITIONED_TABLE, 1), (MONTHLY_TABLE, 2)]
)
def test_compaction_merges_parts_and_preserves_rows(warehouse, table, parts):
    for ids in [(1,), (1, 2), (2,)]:
        append(warehouse, table, *ids)
    before = collect_rows(warehouse.read(table))

    compact(warehouse, [table])
    compacted = warehouse.snapshot()
    assert (len(compacted.parts(table)), collect_rows(compacted.read(table))) == (
        parts,
        before,
    )
    compact(warehouse, [table])
    assert warehouse.snapshot().version == compacted.version


def test_unreferenced_folders_exclude_recent_and_bookmarked_versions(warehouse):
    folders = []
    for row_id in (1, 2, 3, 4):
        with warehouse.transaction() as transaction:
            (part,) = transaction.replace(
                UNPARTITIONED_TABLE, rows(warehouse, row_id)
            ).parts
            folders.append(str(warehouse.root / part))
            if row_id == 1:
                transaction.set_bookmark("a job")

    assert set(find_unreferenced_folders(warehouse)) == {folders[1], folders[2]}
    assert find_unreferenced_folders(warehouse, keep_versions=2) == [folders[1]]
    assert all(Path(urlparse(folder).path).exists() for folder in folders)
