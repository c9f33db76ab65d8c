"""A warehouse is a directory of Parquet tables with a small manifest file for each version.

Plain Parquet cannot replace a table that is being read, nor update two tables atomically. So Spark
writes every change to a new directory, called a part, and a manifest lists the parts that make up
each table. Creating the manifest commits the change. Until then readers cannot see it, and a
failed job leaves only orphaned directories. Nothing is overwritten.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from os import PathLike
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from rollbook.operators.frames import create_empty_df
from rollbook.operators.sizing import tune_partitions, fitted_tasks
from rollbook.schemas import CORE_TABLES, Table, to_ddl
from rollbook.storage.paths import SharedPath
from rollbook.storage.scratch import new_scratch_path, staged, write_and_count

STUDENT_BUCKETS = 8
_STUDENT_GROUPS = 64


class WriteConflict(RuntimeError):
    """A concurrent job changed a table that this one used. The job is safe to retry."""


def month_number(date_column: str) -> Column:
    """Return the month partition value for a date column, such as 202501."""
    return expr(f"year({date_column}) * 100 + month({date_column})")


def collect_distinct_months(df: DataFrame, date_column: str) -> set[int]:
    """Collect the distinct months. The result is bounded by the date range, not the data volume."""
    return {
        month for (month,) in df.select(month_number(date_column)).distinct().collect()
    }


def student_bucket() -> Column:
    """Return the hash bucket of `student_id`, the partition value of tables bucketed by student."""
    return pmod(xxhash64("student_id"), STUDENT_BUCKETS).cast("int")


def section_of(part: str) -> int:
    """Return a part's partition value: its month or student bucket."""
    return int(part.rpartition("=")[2])


def folder_of(part: str) -> str:
    """Return the output directory of a part's write. A write can produce one part per partition."""
    return part.rpartition("/")[0] if "=" in part else part


@dataclass(frozen=True)
class WriteResult:
    """The parts produced by one write, and their total row count."""

    parts: Sequence[str]
    row_count: int | None = None


class Snapshot:
    """All tables as of one version. Its DataFrames remain valid after later commits."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        tables: Mapping[str, Sequence[str]],
        bookmarks: Mapping[str, int],
        batches: Mapping[str, int] | None = None,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.tables = dict(tables)
        self.bookmarks = dict(bookmarks)
        self.batches = dict(batches or {})

    def parts(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's parts, optionally limited to the given months or student buckets."""
        parts = self.tables.get(table.full_name, [])
        return [
            part
            for part in parts
            if partitions is None or section_of(part) in partitions
        ]

    def parts_of_students(self, table: Table, students_df: DataFrame) -> list[str]:
        """Return the parts that may contain rows for any `student_id` in `students_df`."""
        parts = self.parts(table)
        if not parts or not all("=" in part for part in parts):
            return parts
        buckets = students_df.select(student_bucket()).distinct().collect()
        return self.parts(table, {bucket for (bucket,) in buckets})

    def parts_holding(self, table: Table, condition: Column) -> list[str]:
        """Return the parts with at least one row that matches `condition`."""
        if not self.parts(table):
            return []
        part = regexp_extract(
            "_metadata.file_path", f".*/({table.layer}/{table.name}/.*)/", 1
        )
        matching_parts_df = self.read(table).filter(condition).select(part).distinct()
        return [name for (name,) in matching_parts_df.collect()]

    def read(self, table: Table, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given parts. A table that was never written is empty."""
        parts = self.parts(table) if parts is None else parts
        if not parts:
            return create_empty_df(self.spark, table.stored_columns)
        paths = [str(self.warehouse.root / part) for part in parts]
        return tune_partitions(
            self.spark.read.schema(to_ddl(table.stored_columns)).parquet(*paths)
        )

    def read_months(self, table: Table, months: Collection[int]) -> DataFrame:
        """Read the given months of a month-partitioned table, pruning all other partitions."""
        return self.read(table, self.parts(table, months))

    def row_count(self, table: Table) -> int:
        return self.read(table).count() if self.parts(table) else 0

    def changed_since(self, previous: Snapshot, *tables: Table) -> bool:
        """Return whether any of the tables has been written to since `previous`."""
        return any(self.parts(table) != previous.parts(table) for table in tables)

    def only_grew_since(self, previous: Snapshot, table: Table) -> bool:
        """Return whether a table has been append-only since `previous`."""
        return set(previous.parts(table)) <= set(self.parts(table))

    def written_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Read the parts added to a table since `previous`."""
        previous_parts = set(previous.parts(table))
        return self.read(
            table, [part for part in self.parts(table) if part not in previous_parts]
        )

    def at_bookmark(self, name: str) -> Snapshot | None:
        """Return the snapshot in which a bookmark was last set, or None if it was never set."""
        return (
            self.warehouse.snapshot(self.bookmarks[name])
            if name in self.bookmarks
            else None
        )


class Transaction(Snapshot):
    """A set of changes that are committed atomically. A transaction reads its own writes.

    Several threads may share one transaction, as long as they write to different tables.
    """

    def __init__(self, base: Snapshot, cleanup: ExitStack):
        super().__init__(
            base.warehouse, base.version, base.tables, base.bookmarks, base.batches
        )
        self.base = base
        self.used: set[Table] = set()
        self.new_bookmarks: set[str] = set()
        self.new_batches: dict[str, int] = {}
        self._cleanup = cleanup

    def parts(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        self.used.add(table)
        return super().parts(table, partitions)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.tables[table.full_name] = self.parts(table)

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        return self.replace(table, df, parts=[])

    def replace(
        self, table: Table, df: DataFrame, parts: Sequence[str] | None = None
    ) -> WriteResult:
        """Replace a whole table, or only the given parts, with `df`."""
        part = self.warehouse.new_part(table)
        output_dir = self.warehouse.root / part
        df = _conform_to_schema(df, table)
        if table.month_column:
            # Rebalancing clusters each date into few files, and splits skewed dates across tasks.
            df = df.hint("rebalance", table.month_column)
            partition_columns = {"month": month_number(table.month_column)}
        elif table.by_student:
            df = df.withColumn("share", student_bucket()).hint("rebalance", "share")
            partition_columns = {"share": col("share")}
        else:
            row_count = write_and_count(df, str(output_dir))
            return self._swap(
                table, parts, WriteResult([part] if row_count else [], row_count)
            )
        row_count = write_and_count(
            df.withColumns(partition_columns), str(output_dir), *partition_columns
        )
        return self._swap(table, parts, WriteResult(self._sections(part), row_count))

    def rewrite(
        self, table: Table, df: DataFrame, parts: Sequence[str] | None = None
    ) -> WriteResult:
        """Like `replace`, for rows read from the replaced parts, which need no rebalance by month."""
        if not table.month_column:
            return self.replace(table, df, parts)
        part = self.warehouse.new_part(table)
        df = _conform_to_schema(df, table).withColumn(
            "month", month_number(table.month_column)
        )
        row_count = write_and_count(df, str(self.warehouse.root / part), "month")
        return self._swap(table, parts, WriteResult(self._sections(part), row_count))

    def replace_judged(
        self,
        table: Table,
        quarantine: Table,
        df: DataFrame,
        parts: Sequence[str] | None = None,
    ) -> None:
        """Like `replace` for a month-partitioned table, but quarantine rows that have a `reason`.

        `df` has the columns of both tables, and one write produces the parts of both. A student's
        facts for a month are clustered in one file, so partial aggregation reduces later shuffles.
        """
        part, quarantine_part = map(self.warehouse.new_part, (table, quarantine))
        output_dir = self.warehouse.root / part
        quarantine_only_columns = [
            name for name in quarantine.columns if name not in table.columns
        ]
        quarantine_exprs = [
            f"IF(reason IS NULL, NULL, {name}) AS {name}"
            for name in quarantine_only_columns
        ]
        month = when(isnull("reason"), month_number(table.month_column)).otherwise(0)
        rebalance_columns = {
            "month": month,
            "_group": pmod(xxhash64("student_id"), _STUDENT_GROUPS),
        }
        df = _conform_to_schema(df, table, *quarantine_exprs).withColumns(
            rebalance_columns
        )
        df = df.hint("rebalance", *rebalance_columns).drop("_group")
        df.write.parquet(str(output_dir), partitionBy="month")
        if has_rejected_rows := (output_dir / "month=0").exists():
            (self.warehouse.root / quarantine.layer / quarantine.name).make_folder()
            (output_dir / "month=0").rename(self.warehouse.root / quarantine_part)
        self._swap(table, parts, WriteResult(self._sections(part)))
        self._swap(
            quarantine,
            parts,
            WriteResult([quarantine_part] if has_rejected_rows else []),
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result, and keep it until the transaction ends."""
        return tune_partitions(self._cleanup.enter_context(staged(df)))

    def set_bookmark(self, name: str) -> None:
        """Bookmark the version that this transaction commits, so a job can resume from it."""
        self.new_bookmarks.add(name)

    def claim_batch(self, stream_id: str, batch_number: int) -> bool:
        """Record a stream's micro-batch in this commit. Return False if it was already committed."""
        is_new = batch_number > self.batches.get(stream_id, -1)
        if is_new:
            self.new_batches[stream_id] = batch_number
        return is_new

    def changes(self) -> dict[str, Sequence[str]]:
        """Return the new list of parts for every table that differs from the base version."""
        base_tables = self.base.tables
        return {
            name: parts
            for name, parts in self.tables.items()
            if parts != base_tables.get(name)
        }

    def _sections(self, part: str) -> list[str]:
        return [
            f"{part}/{name}"
            for name in (self.warehouse.root / part).names()
            if "=" in name
        ]

    def _swap(
        self, table: Table, replaced_parts: Sequence[str] | None, result: WriteResult
    ) -> WriteResult:
        removed_parts = set(
            self.parts(table) if replaced_parts is None else replaced_parts
        )
        retained_parts = [
            part for part in self.parts(table) if part not in removed_parts
        ]
        self.tables[table.full_name] = [*retained_parts, *result.parts]
        return result


class Warehouse:
    """The tables under one root directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        self.spark = spark
        self.root = SharedPath(spark, location).qualified()
        self._versions = self.root / "_versions"
        self._publishing = threading.Lock()
        self._own_folders: dict[str, SharedPath] = {}

    def new_part(self, table: Table) -> str:
        """Allocate a unique relative directory path for a write to a table."""
        part = f"{table.layer}/{table.name}/{uuid4().hex}"
        self._own_folders[str(self.root / part)] = self.root / part
        return part

    def remove_own(self, directories: Iterable[str]) -> list[str]:
        """Delete the given directories that this instance wrote, and return the rest."""
        directories = set(directories)
        for directory in directories & self._own_folders.keys():
            filesystem, path = self._own_folders[directory].resolve()
            filesystem.delete(path, True)
        return sorted(directories - self._own_folders.keys())

    def exists(self) -> bool:
        return self._versions.exists()

    def create_tables(self, tables: Iterable[Table] = CORE_TABLES) -> None:
        """Create any missing tables. Existing tables keep their rows."""
        with self.transaction() as transaction:
            for table in tables:
                (self.root / table.layer / table.name).make_folder()
                transaction.create(table)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, by default the latest."""
        if version is None:
            stems = [name.removesuffix(".json") for name in self._versions.names()]
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self._version_file(version).read_text())
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or commits nothing if it raises.

        While it is open, the session's tasks are sized for the tables that are read.
        """
        with fitted_tasks(self.spark), ExitStack() as cleanup:
            transaction = Transaction(self.snapshot(), cleanup)
            yield transaction
            if (
                transaction.changes()
                or transaction.new_bookmarks
                or transaction.new_batches
            ):
                self.publish(transaction)

    def publish(self, transaction: Transaction) -> None:
        """Commit a transaction as the next version, unless a table it used changed concurrently."""
        with self._publishing:
            latest = self.snapshot()
            for table in transaction.used:
                if latest.changed_since(transaction.base, table):
                    raise WriteConflict(f"{table.full_name} was changed by another job")
            version = latest.version + 1
            manifest = {
                "tables": latest.tables | transaction.changes(),
                "bookmarks": latest.bookmarks
                | dict.fromkeys(transaction.new_bookmarks, version),
                "batches": latest.batches | transaction.new_batches,
            }
            try:
                self._version_file(version).create_text(json.dumps(manifest, indent=1))
            except FileExistsError as error:
                raise WriteConflict(
                    f"another job published version {version}"
                ) from error

    def _version_file(self, version: int) -> SharedPath:
        return self._versions / f"{version:010d}.json"


def open_warehouse(spark: SparkSession, location: str | PathLike | None) -> Warehouse:
    """Open the warehouse at `location`, or a new one in the shared scratch directory if unset."""
    return Warehouse(spark, location or new_scratch_path(spark, "warehouse"))


def _conform_to_schema(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Select and cast the table's columns. A missing audit timestamp is set to the current time."""
    columns = [
        f"CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    if table.stamp:
        timestamp_expr = table.stamp if table.stamp in df.columns else "NULL"
        columns.append(f"coalesce({timestamp_expr}, localtimestamp()) AS {table.stamp}")
    return df.selectExpr(*columns, *extra_exprs)
