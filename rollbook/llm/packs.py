"""Pack numeric values into fewer rows to reduce shuffle overhead.

A pack is a short sequence of values destined for one shard. Packs are stored as binary because
Spark copies binary values in bulk, whereas it converts arrays element by element.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.batches import Batches, group_bounds, run_bounds, slice_batches


def packed(shard_ids: np.ndarray, columns: Sequence[np.ndarray], size: int) -> list:
    """Return each column as packs of up to `size` values, followed by the shard ID of each pack.

    Shard IDs are zero-based. Value order is preserved within each shard.
    """
    # Downcast because NumPy sorts integers of up to 16 bits in linear time.
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    bounds = np.union1d(run_bounds(shard_ids), np.arange(0, len(shard_ids), size))
    return [
        *(pack_array(bounds, column.take(order)) for column in columns),
        shard_ids[bounds[:-1]],
    ]


def unpack_columns(
    packs: pa.RecordBatch, *col_names: str, dtype: type = np.int64
) -> list[np.ndarray]:
    """Unpack each named column into a flat array of values."""
    return [pack_parts(packs[name], dtype)[1] for name in col_names]


def group_by_shard(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Yield each shard ID with its packs in bounded chunks. Input must be sorted by `shard`."""
    chunks = (
        batch.slice(start, end - start)
        for batch in slice_batches(batches)
        for start, end in pairwise(group_bounds(batch, ["shard"]))
    )
    return groupby(chunks, lambda chunk: chunk["shard"][0].as_py())


def pack_parts(
    packs: pa.Array, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pack bounds and a zero-copy view of the values in the contiguous Arrow buffer."""
    packs = packs.cast(pa.large_binary())
    _, offsets, data = packs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packs.offset : packs.offset + len(packs) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def pack_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one pack per pair of consecutive bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
