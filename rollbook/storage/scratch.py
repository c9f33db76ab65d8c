"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rollbook.storage.paths import SharedPath

_checkpoint_root_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused folder name under `spark.checkpoint.dir`."""
    return f"{_checkpoint_root(spark).rstrip('/')}/rollbook/{prefix}-{uuid4().hex}"


def write_and_count(rows: DataFrame, output_dir: str, *partition_by: str) -> int:
    """Write rows to a new Parquet directory and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS row_count"))
    observed_df.write.parquet(output_dir, partitionBy=list(partition_by))
    return observation.get["row_count"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows for reuse. This truncates their lineage and gives Spark size statistics."""
    return materialize_and_count(rows)[0]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    scratch_dir = new_scratch_path(rows.sparkSession, "step")
    row_count = write_and_count(rows, scratch_dir)
    return _read_back(rows, scratch_dir), row_count


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the staging directory when the context exits."""
    staging_dir = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_dir)
    try:
        yield _read_back(rows, staging_dir)
    finally:
        filesystem, path = SharedPath(rows.sparkSession, staging_dir).resolve()
        filesystem.delete(path, True)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
        return sc.getCheckpointDir()
