"""Inspect landed files without loading them. `landing` is any location `read_landed_files` accepts."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.functions.text import file_name
from rollbook.operators.frames import union_all
from rollbook.schemas import ASSESSMENTS, ATTENDANCE, FEEDS, STUDENTS, Feed
from rollbook.sources import json_structure
from rollbook.sources.json_documents import explode_documents
from rollbook.sources.landing import (
    check_csv_files,
    check_file_encoding,
    read_landed_files,
    parse_files,
)
from rollbook.sources.records import filter_record_rows


def landing_csv_check(spark: SparkSession, landing: str) -> DataFrame:
    """Check every landed CSV file for its required columns, and count its records."""
    return union_all(
        check_csv_files(read_landed_files(spark, landing, feed), feed).select(
            lit(feed.name).alias("feed"),
            "file_id",
            file_name("file_path").alias("source_file"),
            "accepted",
            "missing_columns",
            "record_count",
        )
        for feed in (STUDENTS, ATTENDANCE)
    )


def landing_json_check(spark: SparkSession, landing: str) -> DataFrame:
    """Detect the envelope of every landed JSON document, and check its required keys."""
    return explode_documents(
        read_landed_files(spark, landing, ASSESSMENTS), ASSESSMENTS, views=()
    ).selectExpr(
        "file_id",
        "envelope",
        "accepted",
        "problem",
        "missing_columns",
        "record_count",
    )


def landing_encoding_check(spark: SparkSession, landing: str) -> DataFrame:
    """Check that every landed file is valid UTF-8, and report the lines with encoding errors."""
    check_dfs = []
    for feed in FEEDS:
        with suppress(FileNotFoundError):
            check_df = check_file_encoding(read_landed_files(spark, landing, feed))
            check_dfs.append(check_df.select(lit(feed.name).alias("feed"), "*"))
    if not check_dfs:
        raise FileNotFoundError(f"{landing} holds no landed files")
    return union_all(check_dfs).drop("received_at")


def read_student_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Read landed roster files into typed records, flagging those that cannot be loaded."""
    return _read_typed_records(spark, landing, STUDENTS)


def read_attendance_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Read landed attendance files into typed records, flagging those that cannot be loaded."""
    return _read_typed_records(spark, landing, ATTENDANCE)


def read_assessment_json(spark: SparkSession, landing: str) -> DataFrame:
    """Read landed assessment documents into typed records, flagging those that cannot be loaded."""
    return _read_typed_records(spark, landing, ASSESSMENTS)


def assessment_schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the keys and value types in the assessment documents to detect schema drift."""
    return json_structure.profile_key_types(
        read_landed_files(spark, landing, ASSESSMENTS), ASSESSMENTS
    )


def flatten_nested_assessments(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten each assessment record into one row, with nested and additional fields as columns."""
    return json_structure.flatten(
        read_landed_files(spark, landing, ASSESSMENTS), ASSESSMENTS
    )


def _read_typed_records(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    parsed_df = parse_files(read_landed_files(spark, landing, feed), feed)
    return filter_record_rows(parsed_df).selectExpr("file_id", *feed.columns, "problem")
