"""Row counts and previews for the eight core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, lit, struct

from rollbook.layers.access import Layers
from rollbook.operators.frames import union_all
from rollbook.schemas import CORE_TABLES, STUDENT_SUMMARY, Table

TABLES_BY_NAME = {
    f"bronze_{table.name}" if table.layer == "bronze" else table.name: table
    for table in CORE_TABLES
}

_PREVIEW_ROW_LIMITS = {"bronze": 3, "silver": 3, "gold": 10}


def get_preview_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return a table's first rows in display order, with all columns."""
    return df.orderBy(*_display_order(table)).limit(_PREVIEW_ROW_LIMITS[table.layer])


def build_overview(layers: Layers, table_name: str | None = None) -> DataFrame:
    """Return each preview row's key and its table's row count, for one table or all tables.

    An empty table produces one row with `row_no` 0 and a null key.
    """
    names = [table_name] if table_name else TABLES_BY_NAME
    return (
        union_all(_get_count_and_preview_keys(layers, name) for name in names)
        .groupBy("table_name")
        .agg(
            expr("max(row_count) AS row_count"),
            expr("sort_array(collect_list(shown)) AS shown"),
        )
        .selectExpr("*", "posexplode_outer(shown.row_key) AS (position, row_key)")
        .selectExpr(
            "table_name", "coalesce(position + 1, 0) AS row_no", "row_key", "row_count"
        )
    )


def get_table_by_name(name: str) -> Table:
    if name not in TABLES_BY_NAME:
        raise ValueError(
            f"there is no table {name}; choose from {', '.join(TABLES_BY_NAME)}"
        )
    return TABLES_BY_NAME[name]


def _get_count_and_preview_keys(layers: Layers, name: str) -> DataFrame:
    """Return one row with the table's `row_count`, plus a `shown` struct for each preview row."""
    table = get_table_by_name(name)
    df = layers.table(table)
    sort_key = array([col(column).cast("string") for column in _display_order(table)])
    key_struct = struct(
        sort_key.alias("place"), concat_ws("|", *table.key).alias("row_key")
    )
    # Repartitioning the few preview rows gives each table its own stage, so they run in parallel.
    preview = (
        get_preview_rows(df, table)
        .select(key_struct.alias("shown"))
        .repartition("shown")
    )
    count_df = df.selectExpr("count(*) AS row_count")
    return union_all([count_df, preview]).withColumn("table_name", lit(name))


def _display_order(table: Table) -> tuple[str, ...]:
    return ("class_id", "student_id") if table is STUDENT_SUMMARY else table.key
