"""Read the landing zone: files delivered by the schools that are pending ingestion."""

from __future__ import annotations

from datetime import datetime, timedelta
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import FILE_IDENTITY_COLUMNS, LANDED_FILE_COLUMNS, Feed, to_ddl
from rollbook.sources.boundaries import cut_characters, cut_csv, cut_lines
from rollbook.sources.csv_files import check_csv, parse_csv
from rollbook.sources.encoding import check_encoding
from rollbook.sources.json_documents import parse_json
from rollbook.sources.pieces import SPLIT_BYTES, read_file_splits
from rollbook.storage.paths import SharedPath, resolve_arrow_path


def read_landed_files(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """Return `file_id`, `file_path`, `received_at` and `file_text` for each landed file of a feed.

    The location is one of:

    - a directory containing the feed's landing table, a Parquet table with those columns;
    - a directory containing files such as `students*.csv` or `assessments*.json` at any depth;
    - a single file with any name.

    Physical files, including empty ones, are only listed here. Their `file_text` is null, and their
    contents are read from their paths at parse time.

    Raises:
        FileNotFoundError: If the location contains no data for the feed.
    """
    path = SharedPath(spark, location)
    table_path = path / f"{feed.landing_table}.parquet"
    if table_path.exists():
        return (
            spark.read.schema(to_ddl(LANDED_FILE_COLUMNS))
            .parquet(str(table_path))
            .fillna({"file_text": ""})
        )
    if not path.exists():
        raise FileNotFoundError(f"{path} does not exist")
    files = list_files(spark, location, feed)
    if files.isEmpty():
        raise FileNotFoundError(f"{path} holds no {feed.name} files")
    return files.drop("length")


def file_pattern(feed: Feed) -> str:
    """Return the glob pattern that matches a feed's file names."""
    return f"{feed.name}*.{feed.file_format}"


def list_files(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """List a feed's physical files with their `length`, including empty files that Spark would skip.

    As in Spark, files and directories whose names start with a dot or an underscore are ignored.
    """
    root = str(SharedPath(spark, location).qualified())
    filesystem, path = resolve_arrow_path(root)
    entries = [filesystem.get_file_info(path)]
    if not entries[0].is_file:
        entries = [
            entry
            for entry in filesystem.get_file_info(FileSelector(path, recursive=True))
            if entry.is_file
            and fnmatchcase(entry.base_name, file_pattern(feed))
            and not fnmatchcase(entry.path.removeprefix(path), "*/[._]*")
        ]
    mtimes = [
        datetime(1970, 1, 1) + timedelta(milliseconds=e.mtime_ns // 10**6)
        for e in entries
    ]
    listing = {
        "path": pa.array(
            [root + entry.path.removeprefix(path) for entry in entries], pa.string()
        ),
        "modificationTime": pa.array(mtimes, pa.timestamp("us", "UTC")),
        "length": pa.array([entry.size for entry in entries], pa.int64()),
    }
    return to_landed_files(spark.createDataFrame(pa.table(listing)))


def to_landed_files(listing: DataFrame) -> DataFrame:
    """Convert a listing of `path`, `modificationTime` and `length` to landed file rows.

    `received_at` is the modification time in UTC.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    return listing.selectExpr(
        "xxhash64(path) AS file_id",
        "path AS file_path",
        f"timestampadd(MICROSECOND, unix_micros(modificationTime), {epoch}) AS received_at",
        "string(NULL) AS file_text",
        "length",
    )


def parse_files(
    files: DataFrame, feed: Feed, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Parse landed files into rows. `piece_bytes` affects only parallelism, not the result."""
    if feed.file_format == "json":
        return parse_json(files, feed, piece_bytes)
    return parse_csv(read_file_splits(files, cut_csv, piece_bytes), feed)


def check_csv_files(
    files: DataFrame, feed: Feed, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return each CSV file's identity columns, `accepted`, `missing_columns` and `record_count`."""
    return check_csv(read_file_splits(files, cut_csv, piece_bytes), feed)


def check_file_encoding(files: DataFrame, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return each landed file's identity columns and its `check_encoding` result."""
    return check_encoding(
        read_file_splits(files, cut_lines, piece_bytes), list(FILE_IDENTITY_COLUMNS)
    )


def read_raw_contents(files: DataFrame) -> DataFrame:
    """Read landed files unmodified as numbered splits: `raw_text` if UTF-8, otherwise `raw_bytes`."""
    return read_file_splits(files, cut_characters).selectExpr(
        *FILE_IDENTITY_COLUMNS,
        "piece_no",
        "IF(is_utf8, string(content), NULL) AS raw_text",
        "IF(is_utf8, NULL, content) AS raw_bytes",
    )
