"""Read staged loads: typed, unvalidated records with their ingestion time and source file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import Feed, to_ddl


def get_staging_schema(feed: Feed) -> str:
    """Return the schema of a feed's staged records. Each `ingested_at` value identifies a load."""
    return to_ddl(
        {**feed.columns, "ingested_at": "timestamp_ntz", "source_file": "string"}
    )


def read_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all records from a feed's historical loads, including duplicates."""
    return spark.read.schema(get_staging_schema(feed)).parquet(
        f"{data_dir}/{feed.history_table}.parquet"
    )
