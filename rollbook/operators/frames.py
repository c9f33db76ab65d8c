"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from rollbook.schemas import Columns


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(build_empty_query(columns))


def build_empty_query(columns: Columns) -> str:
    """Build a SQL query that returns the given columns and no rows."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return f"SELECT {null_exprs} LIMIT 0"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, avoiding a Python worker."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    if any(len(row) != len(columns) for row in string_rows):
        raise ValueError(
            f"each row needs these {len(columns)} values: {', '.join(columns)}"
        )
    cast_exprs = [
        f"CAST(texts[{index}] AS {sql_type}) AS {name}"
        for index, (name, sql_type) in enumerate(columns.items())
    ]
    exploded_rows = explode(lit(string_rows).cast("array<array<string>>")).alias(
        "texts"
    )
    return (
        spark.range(0, 1, numPartitions=1).select(exploded_rows).selectExpr(*cast_exprs)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
