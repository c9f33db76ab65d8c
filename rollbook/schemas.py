"""Schema definitions for the three source feeds and their warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to Spark SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Attributes:
        key: Primary key columns.
        required: Non-key columns that must not be null.
        stamp: An additional audit timestamp column that defaults to the write time.
        month_column: Date column used to partition the table by month, so that a job can
            read or overwrite individual months.
        by_student: Whether to partition by a hash of `student_id` instead, so that updating
            a few students rewrites only the affected partitions.
    """

    layer: str
    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    stamp: str | None = None
    month_column: str | None = None
    by_student: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def stored_columns(self) -> Columns:
        return (
            {**self.columns, self.stamp: "timestamp_ntz"}
            if self.stamp
            else self.columns
        )


LINEAGE_COLUMNS = {"_ingested_at": "timestamp_ntz", "_source_file": "string"}
FILE_IDENTITY_COLUMNS = {
    "file_id": "bigint",
    "file_path": "string",
    "received_at": "timestamp_ntz",
}
LANDED_FILE_COLUMNS = {**FILE_IDENTITY_COLUMNS, "file_text": "string"}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed: one type of record delivered by the schools.

    Attributes:
        history_table: Name of the Parquet table with the typed records of all historical loads.
        landing_table: Name of the Parquet table with one row per file pending ingestion.
        columns: The record schema. The first column is the primary key.
        recency: Source timestamp column used to deduplicate records by key within a load.
        is_full_load: Whether later deliveries are upserted. Otherwise the feed is insert-only
            and the first delivery of each key is kept.
    """

    name: str
    history_table: str
    landing_table: str
    file_format: str
    columns: Columns
    recency: str
    is_full_load: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @cached_property
    def bronze(self) -> Table:
        """Bronze table with one row per key, as delivered, plus load and file lineage columns."""
        columns = {**self.columns, **LINEAGE_COLUMNS}
        return Table(
            "bronze", self.name, columns, key=(self.key,), by_student=self.is_full_load
        )

    @cached_property
    def repeats(self) -> Table:
        """Audit table of duplicate facts from landed files, used to restore keys after a rollback."""
        return Table(
            "audit",
            f"{self.name}_repeats",
            {**self.bronze.columns, "file_id": "bigint"},
        )

    @cached_property
    def refused_records(self) -> Table:
        """Quarantine table of records rejected from bronze, with their raw text if available."""
        columns = {**self.bronze.columns, "problem": "string", "raw_text": "string"}
        return Table("quarantine", f"{self.name}_records", columns)

    @cached_property
    def refused_files(self) -> Table:
        """Quarantine table of unreadable files, stored in full as numbered splits for repair."""
        error_columns = {"problem": "string", "missing_columns": "string"}
        content_columns = {
            "piece_no": "int",
            "raw_text": "string",
            "raw_bytes": "binary",
        }
        return Table(
            "quarantine",
            f"{self.name}_files",
            {**FILE_IDENTITY_COLUMNS, **error_columns, **content_columns},
        )

    @cached_property
    def ledger(self) -> Table:
        """Audit table with one row per processed file and its load outcome."""
        outcome_columns = {
            "accepted": "boolean",
            "records_read": "bigint",
            "records_quarantined": "bigint",
            "rows_added": "bigint",
        }
        columns = {**FILE_IDENTITY_COLUMNS, **outcome_columns}
        key = tuple(FILE_IDENTITY_COLUMNS)
        return Table(
            "audit", f"{self.name}_files", columns, key=key, stamp="_loaded_at"
        )


STUDENTS = Feed(
    name="students",
    history_table="student_feed",
    landing_table="student_files",
    file_format="csv",
    columns={
        "student_id": "string",
        "student_name": "string",
        "class_id": "string",
        "grade_level": "int",
        "enrollment_status": "string",
        "updated_at": "timestamp_ntz",
    },
    recency="updated_at",
    is_full_load=True,
)

ATTENDANCE = Feed(
    name="attendance",
    history_table="attendance_feed",
    landing_table="attendance_files",
    file_format="csv",
    columns={
        "attendance_id": "string",
        "student_id": "string",
        "attendance_date": "date",
        "status": "string",
        "created_at": "timestamp_ntz",
    },
    recency="created_at",
)

ASSESSMENTS = Feed(
    name="assessments",
    history_table="assessment_feed",
    landing_table="assessment_files",
    file_format="json",
    columns={
        "assessment_id": "string",
        "student_id": "string",
        "subject": "string",
        "score": "int",
        "max_score": "int",
        "assessment_date": "date",
        "created_at": "timestamp_ntz",
    },
    recency="created_at",
)

FEEDS = (STUDENTS, ATTENDANCE, ASSESSMENTS)

DIM_STUDENTS = Table(
    "silver",
    "dim_students",
    {
        "student_id": "string",
        "student_name": "string",
        "class_id": "string",
        "grade_level": "int",
        "enrollment_status": "string",
        "is_active": "boolean",
        "updated_at": "timestamp_ntz",
    },
    key=("student_id",),
    required=(
        "student_name",
        "class_id",
        "grade_level",
        "enrollment_status",
        "is_active",
    ),
    stamp="_processed_at",
    by_student=True,
)

FACT_ATTENDANCE = Table(
    "silver",
    "fact_attendance",
    {
        "attendance_id": "string",
        "student_id": "string",
        "class_id": "string",
        "attendance_date": "date",
        "status": "string",
        "is_present": "boolean",
    },
    key=("attendance_id",),
    required=("student_id", "class_id", "attendance_date", "status", "is_present"),
    stamp="_processed_at",
    month_column="attendance_date",
)

FACT_ASSESSMENTS = Table(
    "silver",
    "fact_assessments",
    {
        "assessment_id": "string",
        "student_id": "string",
        "class_id": "string",
        "subject": "string",
        "score": "int",
        "max_score": "int",
        "score_percentage": "decimal(5,2)",
        "assessment_date": "date",
    },
    key=("assessment_id",),
    required=(
        "student_id",
        "class_id",
        "subject",
        "score",
        "max_score",
        "assessment_date",
    ),
    stamp="_processed_at",
    month_column="assessment_date",
)

_CLASS_DAY_METRICS = {
    "total_students": "int",
    "students_with_attendance": "int",
    "present_count": "int",
    "absent_count": "int",
    "attendance_rate": "decimal(5,2)",
    "students_with_assessment": "int",
    "assessment_count": "int",
    "avg_score": "decimal(5,2)",
}

CLASS_DAYS = Table(
    "gold",
    "class_daily_performance",
    {"class_id": "string", "date": "date", **_CLASS_DAY_METRICS},
    key=("class_id", "date"),
    required=tuple(_CLASS_DAY_METRICS),
    stamp="_created_at",
    month_column="date",
)

STUDENT_SUMMARY = Table(
    "gold",
    "student_performance_summary",
    {
        "student_id": "string",
        "class_id": "string",
        "student_name": "string",
        "total_attendance_days": "int",
        "present_days": "int",
        "absent_days": "int",
        "attendance_rate": "decimal(5,2)",
        "total_assessments": "int",
        "avg_score": "decimal(5,2)",
        "min_score": "int",
        "max_score": "int",
    },
    key=("student_id",),
    required=(
        "class_id",
        "student_name",
        "total_attendance_days",
        "present_days",
        "absent_days",
        "attendance_rate",
        "total_assessments",
        "avg_score",
    ),
    stamp="_created_at",
    by_student=True,
)

ROLLED_BACK_LOADS = Table(
    "audit",
    "undone_loads",
    {"feed": "string", "_ingested_at": "timestamp_ntz"},
    key=("feed", "_ingested_at"),
    stamp="_undone_at",
)

BACKFILLED_ROSTERS = Table(
    "audit",
    "backfilled_rosters",
    {"ingested_at": "timestamp_ntz", "fingerprint": "bigint"},
    stamp="_loaded_at",
)

# An erased student is keyed by student ID. No other data about them is retained.
ERASED_KEYS = Table(
    "audit",
    "erased_keys",
    {"feed": "string", "record_key": "string"},
    key=("feed", "record_key"),
    stamp="_erased_at",
)

MERGED_IDS = Table(
    "audit",
    "merged_ids",
    {"student_id": "string", "surviving_id": "string"},
    key=("student_id",),
    required=("surviving_id",),
)

BRONZE_TABLES = tuple(feed.bronze for feed in FEEDS)
SILVER_TABLES = (DIM_STUDENTS, FACT_ATTENDANCE, FACT_ASSESSMENTS)
GOLD_TABLES = (CLASS_DAYS, STUDENT_SUMMARY)
CORE_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES
