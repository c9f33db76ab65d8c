"""Parse CSV files whose contents are held in DataFrame rows, each file with its own header.

Spark's CSV reader applies a single header to all files in a read by position, but column order
varies between these files. Records and fields are therefore split with Spark's string functions,
and columns are resolved by name for each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from rollbook.functions.text import strict_cast
from rollbook.schemas import FILE_IDENTITY_COLUMNS, Feed
from rollbook.sources.records import judged

# Field values treated as null. These match the defaults of the pandas CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# RFC 4180. Every repetition is possessive, so matching takes linear time and constant stack space.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
BYTE_ORDER_MARK = "\ufeff"
_LINE = rf"(?:\A{BYTE_ORDER_MARK})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

LINES_PER_BLOCK = 1000


def check_csv(splits: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's identity columns, `accepted`, `missing_columns` and `record_count`."""
    return (
        _inspect_splits(splits, feed)
        .groupBy(*FILE_IDENTITY_COLUMNS, "accepted", "missing_columns")
        .agg(expr("sum(IF(accepted, size(lines) - 1, 0)) AS record_count"))
    )


def parse_csv(splits: DataFrame, feed: Feed) -> DataFrame:
    """Parse CSV file splits into the row format described in `rollbook.sources.records`.

    Only line splitting runs per file split. Field parsing dominates the cost, so lines are first
    repartitioned in blocks, which spreads even a single very large file across all tasks.
    """
    lines = (
        _inspect_splits(splits, feed)
        .selectExpr(
            *FILE_IDENTITY_COLUMNS,
            "piece_no",
            "missing_columns",
            "file_problem",
            "IF(accepted, lines, array('')) AS lines",
            *[
                f"int(array_position(header, '{name}')) - 1 AS {name}_at"
                for name in feed.columns
            ],
        )
        # posexplode_outer stops Spark from splitting the text again to filter out empty arrays.
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (record_no, line)")
        .where("record_no > 0 OR piece_no = 0")
        .repartition("file_id", "piece_no", expr(f"record_no DIV {LINES_PER_BLOCK}"))
        .withColumn("fields", _split_fields(col("line")))
    )
    text_columns = {
        f"{name}_text": _unquote(expr(f"get(fields, {name}_at)"))
        for name in feed.columns
    }
    typed_columns = {
        name: strict_cast(expr(f"IF({_has_value(name)}, {name}_text, NULL)"), sql_type)
        for name, sql_type in feed.columns.items()
    }
    typed_rows = lines.withColumns(text_columns).withColumns(typed_columns)
    return judged(typed_rows, feed, needs_value=_has_value, record_text="line")


def _inspect_splits(splits: DataFrame, feed: Feed) -> DataFrame:
    """Add `lines`, `header` (from the first line) and the file validation columns to each split."""
    header = transform(_split_fields(expr("coalesce(get(lines, 0), '')")), _unquote)
    missing_columns = array_join(array_except(lit(sorted(feed.columns)), "header"), ",")
    return (
        splits.withColumn("file_text", expr("IF(is_utf8, string(content), '')"))
        .withColumn("lines", _split_lines(col("file_text")))
        .withColumn("header", header)
        .withColumn(
            "missing_columns", when(col("is_utf8"), missing_columns).otherwise("")
        )
        .selectExpr(
            "*",
            "is_utf8 AND missing_columns = '' AS accepted",
            """CASE WHEN NOT is_utf8 THEN 'not_utf8'
                WHEN missing_columns <> '' THEN 'missing_columns' END AS file_problem""",
        )
    )


def _has_value(name: str) -> str:
    return f"{name}_text NOT IN ({', '.join(map(repr, NULL_TOKENS))})"


def _split_lines(text: Column) -> Column:
    """Split text into records. Unquoted text has no embedded newlines, so a plain split suffices."""
    simple_split = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    quote_aware_split = regexp_extract_all(text, lit(_LINE))
    has_quotes_or_bom = text.contains('"') | text.startswith(BYTE_ORDER_MARK)
    return array_remove(
        when(has_quotes_or_bom, quote_aware_split).otherwise(simple_split), ""
    )


def _split_fields(line: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
