"""Helpers for running NumPy and Arrow code on size-bounded batch slices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.python_tasks import ship_library

# Intermediate arrays can use up to 100x the memory of their input slice.
SLICE_BYTES = 1 << 19

Batches = Iterable[pa.RecordBatch]


def text_bytes() -> Column:
    """Encode the `text` column as UTF-8 bytes for Python tasks, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def get_unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    temp_col = get_unique_column_name(df, "result")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `inputs` as Arrow arrays.

    Only the input columns are sent to Python, where they are sliced by the size of the first
    input. No shuffle is required.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_size
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    udf = arrow_udf(compute_columns, result_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, udf(input_struct), result_type.names)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain sequences of columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Batches, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose first column has about `slice_size` bytes or list elements.

    Rows are never split, so a slice may exceed the target size by up to one row.
    """
    for batch in batches:
        first_col = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_col.type)
            else pc.binary_length
        )
        lengths = length_fn(first_col).fill_null(0).to_numpy().astype(np.int64) + 1
        for start, end in pairwise(
            run_bounds((np.cumsum(lengths) - lengths) // slice_size)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(batch, keys)[-2]
        if last_group_start or (
            buffer and _get_last_key(buffer[-1], keys) != _get_last_key(batch, keys)
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each group in a sorted batch, followed by the batch length."""
    return run_bounds(*(batch[name].to_numpy() for name in keys))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of numeric lists, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy()


def _get_last_key(batch: pa.RecordBatch, keys: Sequence[str]) -> list[pa.Scalar]:
    return [batch[name][-1] for name in keys]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
