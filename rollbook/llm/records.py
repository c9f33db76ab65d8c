"""Store a tokenized corpus as length-delimited binary records, with an index for shuffled reads.

A corpus directory contains `shard-N.records` and `shard-N.index` files (see `record_format`) and a
Parquet `manifest` with each shard's number, record count, token count and starting token offset.

Each task writes one shard to a unique temporary path and then renames it. The output depends only
on the task's rows, so retries are idempotent. The manifest is written last and is the source of
truth for readers. Tasks access files through Arrow, which supports local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, pairwise
from os import PathLike
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, substring, xxhash64

from rollbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    build_list_array,
    map_batches,
    run_bounds,
    slice_batches,
    text_bytes,
)
from rollbook.llm.record_format import (
    INDEX_ENTRY,
    CorruptRecordError,
    encode_frame,
    read_frame,
)
from rollbook.llm.token_ids import TextEncoder, encoder_for
from rollbook.storage.paths import SharedPath, resolve_arrow_path, open_in_task

_MANIFEST_SCHEMA = "shard int, n_records long, n_tokens long, start long"
_INDEX_SCHEMA = "shard int, offset long, size long, start long"


def write_records(
    docs: DataFrame,
    records_dir: str | PathLike,
    tokenizer_path: str | PathLike,
    end_id: int,
) -> None:
    """Tokenize each text, append `end_id`, and write one record per row, sorted by `doc_id`.

    Writes one shard per range partition. Null text is treated as empty, so its record contains only
    `end_id`. Null ids sort last, ties are broken by text, and duplicate rows are preserved. Other
    columns are ignored. Empty input produces a manifest with no shards.

    Raises:
        FileExistsError: if the directory already contains a completed corpus.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, records_dir).qualified()
    if (target / "manifest").exists():
        raise FileExistsError(f"{target} holds records already")
    target.make_folder()
    location = str(target)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_shard(batches: Batches) -> Iterator[list]:
        slices = slice_batches(batches, 4 * SLICE_BYTES)
        if (first_slice := next(slices, None)) is not None:
            shard = TaskContext.get().partitionId()
            encoder = encoder_for(tokenizer_json.value)
            counts = _write_shard(
                location, shard, chain([first_slice], slices), encoder, end_id
            )
            yield [[value] for value in (shard, *counts)]

    sorted_docs = _sort_documents(docs.select(text_bytes(), col("doc_id").cast("long")))
    shards = map_batches(
        sorted_docs, write_shard, "shard int, n_records long, n_tokens long"
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    temp_path = target / f"manifest-{uuid4().hex}"
    shards.withColumn("start", cumulative_tokens - col("n_tokens")).write.parquet(
        str(temp_path)
    )
    temp_path.rename(target / "manifest")


def read_records(
    spark: SparkSession,
    records_dir: str | PathLike,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read all records as `doc_id`, `start` (corpus token offset), `n_tokens` and `token_ids`.

    Args:
        shuffle_seed: if set, shuffle the records deterministically with this seed. Only the index
            entries are shuffled, and each record is then fetched by offset.
        packed: if true, return `token_ids` as binary (little-endian unsigned 32-bit integers)
            instead of an array.

    A checksum mismatch or a truncated index fails the job.
    """
    location = str(SharedPath(spark, records_dir).qualified())
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard")

    def read_index_entries(batches: Batches) -> Iterator[list]:
        return (
            _read_index(location, **shard)
            for batch in batches
            for shard in batch.to_pylist()
        )

    def read_sequential(batches: Batches) -> Iterator[list]:
        for columns in read_index_entries(batches):
            yield from _fetch_records(location, *columns, packed)

    def read_shuffled(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield from _fetch_records(
                location, *(column.to_numpy() for column in batch.columns), packed
            )

    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    if shuffle_seed is None:
        return map_batches(shards, read_sequential, schema)
    shuffle_key = xxhash64(lit(shuffle_seed), "start")
    shuffled_index = map_batches(shards, read_index_entries, _INDEX_SCHEMA).orderBy(
        shuffle_key, "start"
    )
    return map_batches(shuffled_index, read_shuffled, schema)


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort by id and text. Range partitioning uses a text prefix to avoid sampling full texts."""
    id_order = asc_nulls_last("doc_id")
    text_prefix = substring("text", 1, 64)
    return docs.repartitionByRange(id_order, text_prefix).sortWithinPartitions(
        id_order, "text"
    )


def _write_shard(
    location: str, shard: int, batches: Batches, encoder: TextEncoder, end_id: int
) -> tuple[int, int]:
    n_records = n_tokens = n_bytes = 0
    with _open_atomic_writer(location, shard, "index") as index, _open_atomic_writer(
        location, shard, "records"
    ) as data:
        for batch in batches:
            token_offsets, ids = encoder.encode(batch["text"].to_pylist())
            ids = np.insert(ids, token_offsets[1:], end_id)
            token_offsets = token_offsets + np.arange(len(token_offsets))
            frames = [
                encode_frame(doc_id, ids[start:end])
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(token_offsets)
                )
            ]
            byte_offsets = lengths_to_offsets([len(frame) for frame in frames])
            columns = [
                n_bytes + byte_offsets[:-1],
                np.diff(byte_offsets),
                n_tokens + token_offsets[:-1],
            ]
            index.write(np.rec.fromarrays(columns, dtype=INDEX_ENTRY).tobytes())
            data.write(b"".join(frames))
            n_records += len(frames)
            n_tokens += len(ids)
            n_bytes += byte_offsets[-1]
    return n_records, n_tokens


def _read_index(
    location: str, shard: int, n_records: int, n_tokens: int, start: int
) -> list:
    with open_in_task(_get_shard_path(location, shard, "index")) as file:
        content = file.read()
    if len(content) != n_records * INDEX_ENTRY.itemsize:
        raise CorruptRecordError(
            f"the index of shard {shard} does not list {n_records} records"
        )
    index = np.frombuffer(content, INDEX_ENTRY)
    if np.any(np.diff(index["tokens_before"], append=n_tokens) < 1):
        raise CorruptRecordError(
            f"the index of shard {shard} does not add up to {n_tokens} tokens"
        )
    shards = np.full(n_records, shard, np.int32)
    return [shards, index["offset"], index["size"], start + index["tokens_before"]]


def _fetch_records(
    location: str,
    shards: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    starts: np.ndarray,
    packed: bool,
) -> Iterator[list]:
    """Yield the records for the given index entries in order, in batches of a few megabytes."""
    for first, end in pairwise(
        run_bounds(lengths_to_offsets(sizes)[:-1] // (4 * SLICE_BYTES))
    ):
        records = {}
        for shard in np.unique(shards[first:end]):
            entry_indices = first + np.flatnonzero(shards[first:end] == shard)
            shard_records = _read_frames(
                location, shard, offsets[entry_indices], sizes[entry_indices]
            )
            records.update(zip(entry_indices, shard_records))
        doc_ids, sequences = zip(*(records[i] for i in range(first, end)))
        lengths = [len(sequence) for sequence in sequences]
        if packed:
            token_ids = [sequence.astype("<u4").tobytes() for sequence in sequences]
        else:
            token_ids = build_list_array(
                lengths_to_offsets(lengths), np.concatenate(sequences)
            )
        yield [doc_ids, starts[first:end], lengths, token_ids]


def _read_frames(
    location: str, shard: int, offsets: np.ndarray, sizes: np.ndarray
) -> list:
    """Read the frames at the given offsets, coalescing contiguous frames into a single read."""
    records = []
    with open_in_task(_get_shard_path(location, shard, "records")) as file:
        for first, end in pairwise(
            run_bounds(offsets - lengths_to_offsets(sizes)[:-1])
        ):
            buffer = io.BytesIO(file.read_at(sizes[first:end].sum(), offsets[first]))
            records += [read_frame(buffer) for _ in range(first, end)]
    return records


def _get_shard_path(location: str, shard: int, kind: str) -> str:
    return f"{location}/shard-{shard:06d}.{kind}"


@contextmanager
def _open_atomic_writer(
    location: str, shard: int, kind: str
) -> Iterator[pa.NativeFile]:
    """Open a temporary file and move it to its final path once the write succeeds."""
    filesystem, path = resolve_arrow_path(_get_shard_path(location, shard, kind))
    temp_path = f"{path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)
