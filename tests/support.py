"""Helpers for building synthetic test data and comparing results."""

import csv
import io
import json
import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.schemas import CORE_TABLES, FEEDS, LANDED_FILE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}
SOURCE_TABLES = [
    table for feed in FEEDS for table in (feed.history_table, feed.landing_table)
]
LOAD_COLUMNS = {"ingested_at": "timestamp_ntz", "source_file": "string"}
DEFAULT_LOAD_METADATA = {
    "ingested_at": "2025-01-11T06:00:00",
    "source_file": "site.csv",
}


def student(student_id, class_id="CLASS-01", **changes):
    return {
        "student_id": student_id,
        "student_name": f"Pupil {student_id}",
        "class_id": class_id,
        "grade_level": 10,
        "enrollment_status": "ACTIVE",
        "updated_at": "2025-01-01T00:00:00",
    } | changes


def mark(attendance_id, student_id, day="2025-01-10", status="PRESENT", **changes):
    return {
        "attendance_id": attendance_id,
        "student_id": student_id,
        "attendance_date": day,
        "status": status,
        "created_at": "2025-01-10T08:00:00",
    } | changes


def result(assessment_id, student_id, score, day="2025-01-10", **changes):
    return {
        "assessment_id": assessment_id,
        "student_id": student_id,
        "subject": "Math",
        "score": score,
        "max_score": 100,
        "assessment_date": day,
        "created_at": "2025-01-10T12:00:00",
    } | changes


def write_parquet(path, rows, columns):
    """Write dicts to a Parquet file. Dates and timestamps may be given as ISO 8601 strings."""
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

    def build_column(name, sql_type):
        parse = parsers.get(sql_type, str)
        values = [
            parse(row[name]) if isinstance(row[name], str) else row[name]
            for row in rows
        ]
        return pa.array(values, ARROW_TYPES[sql_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: build_column(name, dtype) for name, dtype in columns.items()}),
        path,
    )


def write_loads(path, feed, records):
    write_parquet(
        path,
        [DEFAULT_LOAD_METADATA | record for record in records],
        feed.columns | LOAD_COLUMNS,
    )


def write_landing_table(path, files):
    """Write a landing table. Each file is given as its text or as a dict of column overrides."""
    rows = [
        {
            "file_id": file_id,
            "file_path": f"landing/file_{file_id}",
            "received_at": "2025-02-01",
        }
        | ({"file_text": file} if isinstance(file, str) else file)
        for file_id, file in enumerate(files, start=1)
    ]
    write_parquet(path, rows, LANDED_FILE_COLUMNS)


def write_source_tables(data_dir, **tables):
    """Write the six source tables. Omitted tables are written with no rows."""
    for feed in FEEDS:
        history = feed.history_table
        landing = feed.landing_table
        write_loads(Path(data_dir, f"{history}.parquet"), feed, tables.pop(history, []))
        write_landing_table(
            Path(data_dir, f"{landing}.parquet"), tables.pop(landing, [])
        )
    assert not tables
    return str(data_dir)


def to_csv_text(records, columns=None, **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns or list(records[0]), extrasaction="ignore", **dialect
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_landing_files(landing_dir, **files):
    """Write CSV or JSON files to a landing directory: `students_2=[...]` becomes students_2.csv."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, records in files.items():
        if name.startswith("assessments"):
            (landing_dir / f"{name}.json").write_text(
                json.dumps(records), encoding="utf-8"
            )
        else:
            (landing_dir / f"{name}.csv").write_bytes(to_csv_text(records).encode())
    return str(landing_dir)


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_rows_as_text(df, *columns):
    """Like `collect_rows`, but format each row as a space-separated string."""
    return [" ".join(map(str, row)) for row in collect_rows(df, *columns)]


def collect_table_rows(warehouse, tables=CORE_TABLES):
    """Collect warehouse rows keyed by table name, excluding processing timestamps."""
    snapshot = warehouse.snapshot()
    return {
        table.full_name: collect_rows(snapshot.read(table), *table.columns)
        for table in tables
    }


def sort_rows(rows):
    def non_float_sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def run_duckdb(query, data_dir, tables=SOURCE_TABLES):
    """Run a query in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        relation = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def assert_matches_sql(df, query, data_dir, tables=SOURCE_TABLES):
    expected_dtypes, expected = run_duckdb(query, data_dir, tables)
    actual = collect_rows(df)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
