"""Parquet archive of bronze snapshots: one ``bronze_<table>.parquet`` per source table, plus the API response log."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from dunlake.catalog import get_record_schema
from dunlake.functions.dates import utc_date
from dunlake.operators.frames import create_empty_df
from dunlake.session import clone_session
from dunlake.sources.fields import OTHER_FIELDS, OTHER_FIELDS_TYPE, unpacked
from dunlake.sources.tables import (
    write_folder_atomically,
    read_file_stream,
    require_table,
)
from dunlake.storage import Storage

# The archive job partitions its files by the UTC date of `landed_at`.
LANDING_DAY_COLUMN = "landed_on"
# Target input split size for archive scans. Spark's default 128 MB can give one task ten million keys to aggregate.
SPLIT_BYTES = 16 * 2**20
ARCHIVE_SPARK_CONF = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The archive is by far the largest store, and an erasure rewrites most of it.
    "spark.sql.parquet.compression.codec": "zstd",
    # Without a concurrent writer per landing date, each task sorts its entire output first and may spill.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Each open file buffers a row group, and readers cannot split row groups.
    "parquet.block.size": str(SPLIT_BYTES),
}

RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, table_name string, page int, attempt int, "
    "requested_at timestamp, http_status int, body string"
)


def bronze_schema(table: str) -> StructType:
    """Return a table's bronze schema: its business columns, snapshot date and landing timestamp."""
    return (
        get_record_schema(table)
        .add("eventdate", DateType())
        .add("landed_at", TimestampType())
    )


def archive_path(data_dir: str, table: str) -> str:
    """Return a table's archive path, which is either a single file or a directory of appended batches."""
    return f"{data_dir}/bronze_{table}.parquet"


def append_batch(
    raw_df: DataFrame, archive_dir: str, table: str, batch_id: int
) -> None:
    """Atomically append a batch of raw rows to the archive, unless a previous attempt already wrote it."""
    path = archive_path(archive_dir, table)
    batch_dir = f"batch={batch_id:010d}"
    if not Storage(raw_df.sparkSession, path).exists(f"{path}/{batch_dir}"):
        write_folder_atomically(
            raw_df.withColumn(LANDING_DAY_COLUMN, utc_date("landed_at")),
            path,
            batch_dir,
            LANDING_DAY_COLUMN,
        )


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with enough partitions to limit each to roughly ``SPLIT_BYTES``."""
    num_splits = ceil(
        Storage(spark, path).size(require_table(spark, path)) / SPLIT_BYTES
    )
    if num_splits <= spark.sparkContext.defaultParallelism:
        return spark.read.schema(schema).parquet(path)
    scan_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
    )
    df = scan_session.read.schema(schema).parquet(path)
    # The scan keeps its own session's split settings, while the union takes the session of its left input.
    return create_empty_df(spark, df.schema).union(df)


def read_archive(
    spark: SparkSession, data_dir: str, table: str, landed_from: date | None = None
) -> DataFrame:
    """Read the declared columns of a table's archived snapshots, optionally from a UTC landing date onward."""
    schema = bronze_schema(table)
    raw_df = _scan(spark, archive_path(data_dir, table), schema)
    if landed_from:
        raw_df = raw_df.filter(
            F.col("landed_at") >= datetime.combine(landed_from, time.min, UTC)
        )
        if LANDING_DAY_COLUMN in raw_df.columns:
            raw_df = raw_df.filter(F.col(LANDING_DAY_COLUMN) >= landed_from)
    return raw_df.selectExpr(*schema.names)


def read_packed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's archived snapshots, including undeclared fields packed in ``OTHER_FIELDS``."""
    schema = bronze_schema(table).add(OTHER_FIELDS, OTHER_FIELDS_TYPE)
    return _scan(spark, archive_path(data_dir, table), schema).select(*schema.names)


def read_all_fields(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's archived snapshots with a column per undeclared field, equivalent to rereading the JSON."""
    return unpacked(read_packed(spark, data_dir, table))


def read_archives(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the archived snapshots of several tables, keyed by table name."""
    return {table: read_archive(spark, data_dir, table) for table in tables}


def stream_archive(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's snapshots from its archive directory, starting with the earliest."""
    return read_file_stream(
        spark,
        archive_path(data_dir, table),
        "parquet",
        bronze_schema(table),
        batch_bytes,
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded responses of the paginated API, one row per request."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(
        require_table(spark, f"{data_dir}/api_pages.parquet")
    )
