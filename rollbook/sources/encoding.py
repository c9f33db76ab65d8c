"""Validate that files are well-formed UTF-8 and locate any invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Latin-1 has one character per byte, so bytes pass through string functions unchanged.
_BAD_LINES_EXPR = """array_compact(transform(
    split(decode(content, 'ISO-8859-1'), '\\n'),
    (line, position) -> IF(is_valid_utf8(string(encode(line, 'ISO-8859-1'))), NULL, position + 1L)
))"""


def check_encoding(splits: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return `size_bytes`, `accepted`, `bad_lines` and the 1-based `first_bad_line` for each file.

    Args:
        splits: `piece_no` and binary `content` of files, either whole or split after line feeds.
        key_columns: The columns that identify a file.
    """
    split_stats = splits.selectExpr(
        *key_columns,
        "piece_no",
        "length(content) AS size_bytes",
        "regexp_count(decode(content, 'ISO-8859-1'), '\\n') AS line_feeds",
        f"IF(is_valid_utf8(string(content)), array(), {_BAD_LINES_EXPR}) AS bad",
    )
    cumulative_lines = F.sum("line_feeds").over(
        Window.partitionBy(*key_columns).orderBy("piece_no")
    )
    return (
        split_stats.withColumn("earlier_lines", cumulative_lines - col("line_feeds"))
        .groupBy(*key_columns)
        .agg(
            expr("sum(size_bytes) AS size_bytes"),
            expr("every(size(bad) = 0) AS accepted"),
            expr("sum(size(bad)) AS bad_lines"),
            expr("min(earlier_lines + array_min(bad)) AS first_bad_line"),
        )
    )
