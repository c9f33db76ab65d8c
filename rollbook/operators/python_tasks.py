"""Run this library's Python code on executors when no built-in Spark function is suitable."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rollbook.storage.paths import SharedPath
from rollbook.storage.scratch import new_scratch_path

_BATCH_BYTES = 4 * 2**20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call `func` with each row's columns as keyword arguments and flatten the results.

    `func` should return at most a few megabytes of rows per call, as dicts. Any `schema` column
    missing from a dict is null.
    """
    ship_library(df.sparkSession)
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            buffer.append(pa.array(list(func(**row)), row_type))
            buffer_bytes += buffer[-1].get_total_buffer_size()
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))

    return df.mapInArrow(map_batches, schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files("rollbook"), "rollbook")
        zip_path = SharedPath(
            spark, f"{new_scratch_path(spark, 'library')}.zip"
        ).qualified()
        zip_path.create_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
