"""Read inbox directories as streams and pass each micro-batch to a job."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rollbook.operators.frames import union_all
from rollbook.schemas import LANDED_FILE_COLUMNS, Feed, to_ddl
from rollbook.sources.history import get_staging_schema
from rollbook.sources.landing import to_landed_files, file_pattern, list_files
from rollbook.storage.paths import SharedPath
from rollbook.storage.warehouse import Warehouse

# By default Spark ignores files that are a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Inbox:
    """A source directory monitored for incoming files.

    Attributes:
        batch_bytes: Approximate maximum bytes per feed in one micro-batch, so that a backlog is
            processed in several transactions. None processes all available files at once.
    """

    folder: str
    batch_bytes: int | None = 8 * 2**30


class BatchId(NamedTuple):
    """A micro-batch's number and the streaming query ID that Spark stores in the checkpoint."""

    stream_id: str
    number: int


def load_stream(spark: SparkSession, inbox: Inbox, feed: Feed) -> DataFrame:
    """Stream staged records from Parquet files under `<inbox>/<history table>`.

    If the batch size is limited, adds a `load_folder` column with each record's source directory.
    """
    stream_df = _read_parquet_stream(
        spark, inbox, feed.history_table, get_staging_schema(feed)
    )
    if not inbox.batch_bytes:
        return stream_df
    return stream_df.selectExpr(
        "*", "regexp_extract(_metadata.file_path, '(.*)/') AS load_folder"
    )


def complete_partial_loads(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Complete any loads that the size limit may have split across micro-batches.

    Adds every record with a non-null key from the batch's load subdirectories. When those records
    arrive again in their own micro-batch, they are recognized as already stored.
    """
    source_dirs = [
        unquote(path) for (path,) in batch_df.select("load_folder").distinct().collect()
    ]
    load_dirs = [
        path for path in source_dirs if not path.endswith(f"/{feed.history_table}")
    ]
    if not load_dirs:
        return batch_df
    reader = batch_df.sparkSession.read.schema(get_staging_schema(feed))
    complete_loads_df = reader.parquet(
        *load_dirs, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return union_all([batch_df, complete_loads_df.dropna(subset=feed.key)])


def find_empty_files(spark: SparkSession, inbox: Inbox, feed: Feed) -> DataFrame:
    """Return zero-byte landed files, which Spark omits from micro-batches."""
    return list_files(spark, inbox.folder, feed).filter("length = 0").drop("length")


def file_stream(spark: SparkSession, inbox: Inbox, feed: Feed) -> DataFrame:
    """Stream whole landed files in both formats that `rollbook.sources.landing.read_landed_files` reads.

    These are rows of Parquet files under `<inbox>/<landing table>`, and raw files such as
    `assessments*.json` anywhere under the inbox.
    """
    parquet_df = _read_parquet_stream(
        spark, inbox, feed.landing_table, to_ddl(LANDED_FILE_COLUMNS)
    )
    reader = _create_stream_reader(spark, inbox, _BINARY_FILE_SCHEMA).format(
        "binaryFile"
    )
    raw_files_df = to_landed_files(
        reader.load(inbox.folder, pathGlobFilter=file_pattern(feed))
    )
    return parquet_df.unionByName(raw_files_df.drop("length"))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    The checkpoint is stored in the warehouse under the job's name, so a restarted job resumes.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, BatchId], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.warehouse.root / "_checkpoints" / self.name

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            stream_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
            self.apply_batch(batch_df, BatchId(stream_id, batch_number))

        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", str(checkpoint_dir))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()


def _read_parquet_stream(
    spark: SparkSession, inbox: Inbox, table_name: str, schema: str
) -> DataFrame:
    source_dir = SharedPath(spark, inbox.folder) / table_name
    source_dir.make_folder()
    return _create_stream_reader(spark, inbox, schema).parquet(
        str(source_dir), pathGlobFilter="*.parquet"
    )


def _create_stream_reader(
    spark: SparkSession, inbox: Inbox, schema: str
) -> DataStreamReader:
    rate_limit_options = (
        {"maxBytesPerTrigger": inbox.batch_bytes} if inbox.batch_bytes else {}
    )
    return spark.readStream.schema(schema).options(
        **_FILE_SOURCE_OPTIONS, **rate_limit_options
    )
