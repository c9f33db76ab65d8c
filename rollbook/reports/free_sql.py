"""A user's own SQL over the warehouse, with tables named like `gold.class_daily_performance`."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from rollbook.operators.frames import build_empty_query
from rollbook.schemas import CORE_TABLES, Table
from rollbook.storage.warehouse import Snapshot, Warehouse

# Serialize access because all warehouses share the same view names in Spark's catalog.
_views_lock = threading.Lock()


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run one Spark SQL statement against the latest warehouse snapshot.

    Queries return a lazy DataFrame. Other statements execute eagerly and return no rows. Invalid
    statements raise Spark's `AnalysisException`. `parameters` are bound as values to the
    statement's `:name` markers.
    """
    with _views_lock:
        register_views(warehouse.snapshot())
        return warehouse.spark.sql(statement, args=dict(parameters or {}))


def register_views(snapshot: Snapshot, tables: Iterable[Table] = CORE_TABLES) -> None:
    """Register a snapshot's tables as views in Spark's catalog, with one schema per layer.

    Registers `tables`, even if empty, and every other non-empty table, such as the quarantine.
    Views are read-only, so SQL statements cannot modify the data files that jobs rely on.
    """
    spark = snapshot.spark
    root = snapshot.warehouse.root
    views = {
        table.full_name: build_empty_query(table.stored_columns) for table in tables
    }
    for name, parts in snapshot.tables.items():
        if parts:
            path_glob = str(root / f"{{{','.join(parts)}}}").replace("`", "``")
            views[name] = f"SELECT * FROM parquet.`{path_glob}`"
    for layer in sorted({name.partition(".")[0] for name in views}):
        sql_args = {"location": str(root / "_user_tables" / layer)}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION :location", args=sql_args
        )
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
