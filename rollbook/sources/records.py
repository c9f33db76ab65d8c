"""The output schema shared by the CSV and JSON readers.

A reader turns landed files into *parsed rows*. Each file produces one file-level row with
`record_no` 0 and, if it is accepted, one row with a higher number for each record. A single pass
over the text therefore accounts for every file and record. The columns are:

- the file's `file_id`, `file_path` and `received_at`, and `record_no`;
- the feed's columns, typed, and null where a value cannot be parsed;
- `problem`: why the file or record cannot be loaded, or null;
- `missing_columns`: a comma-separated list of the required columns missing from the file;
- `raw_text`: the source text of an invalid record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.schemas import FILE_IDENTITY_COLUMNS, Feed

_PROBLEM_BY_TYPE = {
    "int": "bad_number",
    "date": "bad_date",
    "timestamp_ntz": "bad_timestamp",
}


def filter_file_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("record_no = 0")


def filter_record_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("record_no > 0")


def judged(
    typed_df: DataFrame, feed: Feed, needs_value: Callable[[str], str], record_text: str
) -> DataFrame:
    """Validate typed rows and return parsed rows with the first error of each in `problem`.

    Args:
        typed_df: Rows with the typed feed columns, `file_problem` and `missing_columns`.
        needs_value: Maps a column name to the SQL condition under which a null in it is invalid.
        record_text: SQL expression for the source text of a record.
    """
    type_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {needs_value(name)} THEN '{_PROBLEM_BY_TYPE[sql_type]}'"
        for name, sql_type in feed.columns.items()
        if sql_type in _PROBLEM_BY_TYPE
    )
    problem_expr = (
        f"CASE WHEN record_no = 0 THEN file_problem WHEN {feed.key} IS NULL THEN 'null_key'"
        f" {type_error_cases} END AS problem"
    )
    return typed_df.selectExpr("*", problem_expr).selectExpr(
        *FILE_IDENTITY_COLUMNS,
        "record_no",
        *feed.columns,
        "problem",
        "missing_columns",
        f"IF(problem IS NULL OR record_no = 0, NULL, {record_text}) AS raw_text",
    )
