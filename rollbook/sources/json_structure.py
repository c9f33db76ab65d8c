"""Inspect schema drift in JSON documents: new keys, type changes and nested values.

Documents with missing required keys are included, since that is where renamed or nested keys appear.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline_outer

from rollbook.schemas import Feed
from rollbook.sources.json_documents import explode_documents, with_typed_fields
from rollbook.sources.records import filter_record_rows
from rollbook.storage.scratch import materialize

# An integer that overflows bigint makes its column a string to avoid losing precision.
_NARROWEST_TYPE_EXPR = """CASE
    WHEN kind = 'number' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN kind = 'number' AND text RLIKE '[.eE]' THEN 'double'
    WHEN kind = 'boolean' THEN 'boolean'
    WHEN kind <> 'null' THEN 'string'
END"""
_COMMON_TYPE_EXPR = """CASE
    WHEN min(sql_type) = max(sql_type) THEN min(sql_type)
    WHEN every(sql_type IN ('bigint', 'double')) THEN 'double'
    ELSE 'string'
END"""


def profile_key_types(files: DataFrame, feed: Feed) -> DataFrame:
    """Return occurrence counts and first and last seen times per top-level key and JSON type."""
    members = filter_record_rows(explode_documents(files, feed)).selectExpr(
        "file_id", "received_at", "explode(record) AS (field_name, value)"
    )
    is_required = col("field_name").isin(*feed.columns).alias("is_required")
    return members.groupBy(
        "field_name", expr("value.kind AS json_type"), is_required
    ).agg(
        expr("count(*) AS records"),
        expr("count(DISTINCT file_id) AS files"),
        expr("min(received_at) AS first_seen"),
        expr("max(received_at) AS last_seen"),
    )


def flatten(files: DataFrame, feed: Feed) -> DataFrame:
    """Flatten each record into a row with the declared columns and a column per undeclared field.

    Objects are flattened at any depth: `{"detail": {"room": 2}}` produces `detail_room`. Arrays
    become array columns: `{"parts": [{"points": 2}, {}]}` produces `parts_points` with `[2, null]`.
    A column is inferred as bigint, double or boolean if all its values fit that type, and as string
    otherwise. Unparseable values of declared columns are kept in a column such as `score_unread`.
    """
    records = with_typed_fields(
        filter_record_rows(explode_documents(files, feed, ("record", "leaves"))), feed
    )
    is_declared = " OR ".join(
        f"(path = '/{name}' AND ({name} IS NOT NULL OR found[0].kind = 'null'))"
        for name in feed.columns
    )
    extra_fields_expr = (
        f"map_filter(leaves, (path, found) -> NOT ({is_declared})) AS leaves"
    )
    rows = materialize(
        records.selectExpr("file_id", "record_no", *feed.columns, extra_fields_expr)
    )

    columns = {name: col(name) for name in ("file_id", "record_no", *feed.columns)}
    for path, sql_type in _infer_field_types(rows):
        raw_values = col("leaves")[path].text
        value = (
            raw_values.cast(f"array<{sql_type}>")
            if "~*" in path
            else raw_values[0].cast(sql_type)
        )
        label = (
            f"{path} unread" if path[1:] in feed.columns else re.sub("~.", " ", path)
        )
        columns[_make_unique_column_name(label, taken=columns)] = value
    return rows.select([value.alias(name) for name, value in columns.items()])


def _infer_field_types(rows: DataFrame) -> list[tuple[str, str]]:
    """Return the path and inferred SQL type of each extra field, for use in the output schema."""
    fields = rows.selectExpr("explode(leaves) AS (path, found)")
    values = fields.select("path", inline_outer("found"))
    value_types = values.selectExpr("path", f"{_NARROWEST_TYPE_EXPR} AS sql_type")
    return sorted(value_types.groupBy("path").agg(expr(_COMMON_TYPE_EXPR)).collect())


def _make_unique_column_name(label: str, taken: Collection[str]) -> str:
    base_name = re.sub(r"[\W_]+", "_", label.lower()).strip("_") or "field"
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in taken)
