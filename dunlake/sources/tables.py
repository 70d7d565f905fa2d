"""Directory-based table I/O. Silver tables and gold marts are Snappy Parquet, fully overwritten on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dunlake.storage import Storage


class MissingTableError(FileNotFoundError):
    """Raised when a job's input table has never been written."""


def require_table(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``MissingTableError`` if it does not exist."""
    if not Storage(spark, path).exists(path):
        raise MissingTableError(f"no table at {path}; run the job that writes it first")
    return path


def write_table(df: DataFrame, path: str, partition_column: str | None = None) -> int:
    """Overwrite the table at ``path``, including all existing partitions, and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("nb_rows")).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_column, compression="snappy"
    )
    row_count = observation.get["nb_rows"]
    if row_count == 0 and partition_column:
        # An empty partitioned write produces no files, so write an empty one to preserve the schema for readers.
        df.limit(0).write.parquet(path, mode="append", compression="snappy")
    return row_count


def write_folder_atomically(
    df: DataFrame, path: str, dir_name: str, partition_column: str | None = None
) -> None:
    """Write ``df`` to a staging directory, then atomically rename it to ``dir_name`` under ``path``."""
    storage = Storage(df.sparkSession, path)
    with storage.staging_folder(path) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=partition_column)
        storage.move(staging_dir, f"{path}/{dir_name}")


def read_table(
    spark: SparkSession,
    path: str,
    partition_column: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a stored table, keeping partition values as strings so that Spark does not infer ``007`` as 7.

    Passing ``schema`` skips the schema inference job and returns the columns in schema order.
    """
    require_table(spark, path)
    if schema is not None:
        return spark.read.schema(schema).parquet(path).to(schema.toNullable())
    inferred_schema = spark.read.parquet(path).schema
    fields = [
        (
            StructField(field.name, StringType())
            if field.name == partition_column
            else field
        )
        for field in inferred_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    file_format: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream files recursively from ``source_dir``, creating the directory if it does not exist."""
    Storage(spark, source_dir).make_folder(source_dir)
    # By default, Spark ignores files more than a week older than the newest one, such as restored snapshots.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if batch_bytes:
        options["maxBytesPerTrigger"] = batch_bytes
    return spark.readStream.load(source_dir, file_format, schema, **options)
