"""Parse JSON documents that store their records in one of four envelope formats.

A document is an array of records, an object with such an array under `data` (falling back to the
feed name), or a single record. Large documents are split at record boundaries and validated in
parallel. The per-split results are combined before any record is emitted, so a document that is
malformed anywhere is rejected in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from rollbook.functions.text import matches_fully, strict_cast
from rollbook.operators.python_tasks import flat_map_rows
from rollbook.schemas import FILE_IDENTITY_COLUMNS, Feed, to_ddl
from rollbook.sources import json_values
from rollbook.sources.boundaries import cut_json
from rollbook.sources.pieces import (
    SPLIT_BYTES,
    SPLIT_KEY_COLUMNS,
    read_file_splits,
    may_require_file_access,
)
from rollbook.sources.records import judged

_VALUE_TYPE = "struct<kind: string, text: string>"
_VALIDATION_COLUMNS = {
    "envelope": "string",
    "fault": "string",
    "required_keys": "array<string>",
    "record_count": "bigint",
}
_RECORD_COLUMNS = {
    "record_no": "bigint",
    "record": f"map<string, {_VALUE_TYPE}>",
    "leaves": f"map<string, array<{_VALUE_TYPE}>>",
}
_VIEWS = {"record": json_values.members, "leaves": json_values.leaves}
_JSON_QUOTE_TEMPLATE = "trim(BOTH '[]' FROM to_json(array({})))"
_RECORD_TEXT_EXPR = f"""'{{' || array_join(transform(map_entries(record), member ->
    {_JSON_QUOTE_TEMPLATE.format("member.key")} || ':' || IF(member.value.kind = 'string',
        {_JSON_QUOTE_TEMPLATE.format("member.value.text")}, coalesce(member.value.text, 'null'))
), ',') || '}}'"""


def explode_documents(
    files: DataFrame,
    feed: Feed,
    views: tuple[str, ...] = ("record",),
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Explode each landed file into a file-level row (`record_no` 0) and a numbered row per record.

    Every row includes its document's validation result: `envelope`, `problem`, `missing_columns`,
    `accepted` and `record_count`. A required key is missing only if no record has it. Documents
    with missing keys still emit their records, while documents with any other error emit none.

    Args:
        views: Record representations to include: `record` for top-level members and `leaves` for
            fields at any depth. Each value has a JSON type (`kind`) and a `text`. If empty, no
            record rows are emitted.
    """
    splitter = partial(cut_json, envelopes=("data", feed.name))
    splits = read_file_splits(
        files, splitter, piece_bytes, partial(_validate_split_documents, feed=feed)
    )
    if not may_require_file_access(files):
        # JSON compresses so well that one input partition holds too much text for a single task.
        splits = splits.repartition("file_id")
    schema = to_ddl({**SPLIT_KEY_COLUMNS, **_VALIDATION_COLUMNS, **_RECORD_COLUMNS})
    rows = flat_map_rows(splits, partial(_extract_split_rows, feed, views), schema)
    missing_columns = array_join(
        array_except(lit(sorted(feed.columns)), "required_keys"), ","
    )
    rows = rows.withColumn(
        "missing_columns", when(isnull("fault"), missing_columns).otherwise("")
    )
    problem_expr = (
        "coalesce(fault, IF(missing_columns = '', NULL, 'missing_columns')) AS problem"
    )
    return rows.selectExpr(
        "* EXCEPT (fault, required_keys, piece_no)", problem_expr
    ).selectExpr(
        "* EXCEPT (record_count)",
        "problem IS NULL AS accepted",
        "IF(problem IS NULL, record_count, 0L) AS record_count",
    )


def parse_json(
    files: DataFrame, feed: Feed, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Parse landed JSON documents into the row format described in `rollbook.sources.records`."""

    def requires_value(name: str) -> str:
        return (
            "true"
            if feed.columns[name] == "int"
            else f"record['{name}'].text IS NOT NULL"
        )

    rows = explode_documents(files, feed, piece_bytes=piece_bytes).filter(
        "accepted OR record_no = 0"
    )
    typed_rows = with_typed_fields(
        rows.withColumnRenamed("problem", "file_problem"), feed
    )
    return judged(typed_rows, feed, requires_value, _RECORD_TEXT_EXPR)


def with_typed_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns from `record`. Missing or unparseable values become null."""
    column_types = feed.columns.items()
    text_columns = {
        name: _source_text(col("record")[name], sql_type)
        for name, sql_type in column_types
    }
    typed_columns = {
        name: strict_cast(col(name), sql_type) for name, sql_type in column_types
    }
    return records.withColumns(text_columns).withColumns(typed_columns)


def _source_text(value: Column, sql_type: str) -> Column:
    """Return the text of a JSON value to cast to `sql_type`, or null if it is incompatible.

    JSON strings are passed through for every target type. String columns also accept integers, as
    their digits, and int columns accept any number, truncated toward zero.
    """
    text = when(value.kind == "string", value.text)
    if sql_type == "string":
        return text.when(value.text == "-0", "0").when(
            matches_fully(value.text, "-?[0-9]+"), value.text
        )
    if sql_type == "int":
        from_scientific = value.text.try_cast("double").try_cast("int").cast("string")
        integer_part = substring_index(value.text, ".", 1)
        truncated = when(value.text.rlike("[eE]"), from_scientific).otherwise(
            integer_part
        )
        return text.when(value.kind == "number", truncated)
    return text


def _validate_split_documents(pieces: DataFrame, feed: Feed) -> DataFrame:
    """Validate documents that span multiple splits.

    Returns one row per split with the document-level result (`verdict`) and the number of records
    in the preceding splits (`earlier_records`).
    """
    split_results = flat_map_rows(
        pieces,
        partial(_validate_split, feed),
        to_ddl({**SPLIT_KEY_COLUMNS, **_VALIDATION_COLUMNS}),
    )
    file_window = Window.partitionBy(*FILE_IDENTITY_COLUMNS)
    parse_error = F.max(expr("IF(fault = 'not_records', NULL, fault)")).over(
        file_window
    )
    envelope = max_by("envelope", expr("envelope = 'data'")).over(file_window)
    selected_envelope = when(isnull(parse_error), envelope)
    split_results = split_results.withColumns(
        {"unreadable": parse_error, "chosen": selected_envelope}
    )

    def when_envelope_selected(name: str) -> Column:
        return when(col("envelope") == col("chosen"), col(name))

    record_count = F.sum(coalesce(when_envelope_selected("record_count"), lit(0)))
    document_result = struct(
        col("chosen").alias("envelope"),
        coalesce(
            "unreadable", F.max(when_envelope_selected("fault")).over(file_window)
        ).alias("fault"),
        flatten(
            collect_set(when_envelope_selected("required_keys")).over(file_window)
        ).alias("required_keys"),
        record_count.over(file_window).alias("record_count"),
    )
    record_offset = record_count.over(
        file_window.orderBy("piece_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    return split_results.select(
        *SPLIT_KEY_COLUMNS,
        document_result.alias("verdict"),
        record_offset.alias("earlier_records"),
    )


def _validate_split(
    feed: Feed, content: bytes, is_utf8: bool, **identity
) -> Iterator[dict]:
    yield identity | _parse_split(feed, content, is_utf8)[0]


def _extract_split_rows(
    feed: Feed,
    views: tuple[str, ...],
    content: bytes,
    is_utf8: bool,
    verdict: dict | None = None,
    earlier_records: int | None = None,
    **identity,
) -> Iterator[dict]:
    split_result, records = _parse_split(feed, content, is_utf8)
    base_row = identity | (verdict or split_result)
    if not identity["piece_no"]:
        yield base_row | {"record_no": 0}
    if (
        views
        and not base_row["fault"]
        and split_result["envelope"] == base_row["envelope"]
    ):
        for record_no, record in enumerate(records, (earlier_records or 0) + 1):
            yield base_row | {
                "record_no": record_no,
                **{view: _VIEWS[view](record) for view in views},
            }


def _parse_split(feed: Feed, content: bytes, is_utf8: bool) -> tuple[dict, list[dict]]:
    """Parse a split in isolation and return its validation result and records."""
    if not is_utf8:
        return {"envelope": None, "fault": "not_utf8"}, []
    try:
        records = document = json_values.parse(content.decode())
    except ValueError:
        return {"envelope": None, "fault": "not_json"}, []
    envelope = "array" if isinstance(document, list) else None
    if isinstance(document, dict):
        envelope = next(
            (key for key in ("data", feed.name) if key in document), "single"
        )
        records = [document] if envelope == "single" else document[envelope]
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return {"envelope": envelope, "fault": "not_records"}, []
    present_keys = [
        name for name in feed.columns if any(name in record for record in records)
    ]
    return (
        dict(zip(_VALIDATION_COLUMNS, (envelope, None, present_keys, len(records)))),
        records,
    )
