"""Read files by path, in splits that are distributed across tasks.

A file listing has no content, so it can be filtered against a ledger before any data is read.
One task then scans each remaining file for split boundaries, and only byte ranges are shuffled.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.operators.frames import union_all
from rollbook.operators.python_tasks import flat_map_rows
from rollbook.schemas import FILE_IDENTITY_COLUMNS, to_ddl
from rollbook.sources.boundaries import FileSplit
from rollbook.storage.paths import open_in_task
from rollbook.storage.scratch import materialize_and_count

SPLIT_BYTES = 8 * 2**20
_TEXT_BYTES_PER_TASK = 64 * 2**20

SPLIT_KEY_COLUMNS = {**FILE_IDENTITY_COLUMNS, "piece_no": "int"}
SPLIT_IDENTITY_COLUMNS = {
    **SPLIT_KEY_COLUMNS,
    "piece_count": "int",
    "is_utf8": "boolean",
}
_BYTE_RANGE_COLUMNS = {
    "start": "bigint",
    "end": "bigint",
    "opening": "binary",
    "closing": "binary",
}

Splitter = Callable[[pa.NativeFile, int], Iterator[FileSplit]]


def read_file_splits(
    files_df: DataFrame,
    splitter: Splitter,
    split_bytes: int = SPLIT_BYTES,
    first_pass: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per split, with `SPLIT_IDENTITY_COLUMNS` and the split's bytes as `content`.

    Every landed file has at least one split. A file stored inline in a landing table has exactly
    one. `is_utf8` applies to the whole file.

    Args:
        first_pass: Computes one small row per split, keyed by `SPLIT_KEY_COLUMNS`, for files with
            multiple splits. Its columns are joined to the byte ranges, which are then read again,
            so no content is shuffled or sorted. The columns are null for single-split files, and
            absent for a landing table.
    """
    inline_df = files_df.filter("file_text IS NOT NULL").selectExpr(
        *FILE_IDENTITY_COLUMNS,
        "0 AS piece_no",
        "1 AS piece_count",
        "is_valid_utf8(file_text) AS is_utf8",
        "binary(file_text) AS content",
    )
    if not may_require_file_access(files_df):
        return inline_df

    def plan_splits(**identity) -> Iterator[dict]:
        with open_in_task(identity["file_path"]) as file:
            splits = list(splitter(file, split_bytes))
            file_info = {
                **identity,
                "piece_count": len(splits),
                "is_utf8": _is_utf8(file),
            }
        return (
            {**file_info, "piece_no": i, **split._asdict()}
            for i, split in enumerate(splits)
        )

    external_df = files_df.filter("file_text IS NULL").select(*FILE_IDENTITY_COLUMNS)
    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_df = flat_map_rows(
        external_df.repartition(num_partitions),
        plan_splits,
        to_ddl({**SPLIT_IDENTITY_COLUMNS, **_BYTE_RANGE_COLUMNS}),
    )
    ranges_df, split_count = materialize_and_count(ranges_df)
    if split_count > num_partitions:
        (total_bytes,) = ranges_df.agg(F.sum(col("end") - col("start"))).first()
        num_partitions = max(
            num_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_TASK)
        )
    num_partitions = min(max(split_count, 1), num_partitions)
    if first_pass:
        first_pass_df = first_pass(
            _with_content(ranges_df.filter("piece_count > 1"), num_partitions)
        )
        ranges_df = ranges_df.join(first_pass_df, list(SPLIT_KEY_COLUMNS), "left")
    return union_all([inline_df, _with_content(ranges_df, num_partitions)])


def may_require_file_access(files_df: DataFrame) -> bool:
    """Return False for a landing table, whose non-null `file_text` makes file access unnecessary."""
    return files_df.schema["file_text"].nullable


def _with_content(ranges_df: DataFrame, num_partitions: int) -> DataFrame:
    columns = dict(ranges_df.drop(*_BYTE_RANGE_COLUMNS).dtypes)
    return flat_map_rows(
        ranges_df.repartition(num_partitions),
        _read_split,
        to_ddl({**columns, "content": "binary"}),
    )


def _read_split(
    start: int, end: int, opening: bytes, closing: bytes, **identity
) -> Iterator[dict]:
    with open_in_task(identity["file_path"]) as file:
        yield {
            **identity,
            "content": opening + file.read_at(end - start, start) + closing,
        }


def _is_utf8(file: pa.NativeFile) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for offset in range(0, file.size(), SPLIT_BYTES):
            decoder.decode(file.read_at(SPLIT_BYTES, offset))
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True
