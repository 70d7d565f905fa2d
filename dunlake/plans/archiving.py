"""Landing zone to archive: parse each JSON snapshot once and write it as Parquet for reports and streams.

Bronze retains every snapshot, so a job that reads the JSON scans the full history on each run. The archive job
is incremental and reads only unprocessed files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlake.catalog import COLUMNS, TABLES
from dunlake.operators.frames import create_empty_df, union_by_name, union_tables
from dunlake.parallel import run_concurrently
from dunlake.plans.ingest import run_ingest
from dunlake.plans.suppression import read_suppression_list, drop_suppressed_clients
from dunlake.session import clone_session
from dunlake.sources.archive import (
    ARCHIVE_SPARK_CONF,
    append_batch,
    archive_path,
    bronze_schema,
    read_archives,
    read_responses,
)
from dunlake.sources.fields import OTHER_FIELDS
from dunlake.sources.landing import CORRUPT_RECORD_COLUMN, read_files, table_folder
from dunlake.sources.tables import read_file_stream
from dunlake.storage import Storage, create_scratch_folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def archive_report(archive_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and latest landing time per table and snapshot date."""
    df = union_tables(archive_tables, "eventdate", "landed_at")
    return df.groupBy("table_name", "eventdate").agg(
        F.count("*").alias("nb_records"), F.max("landed_at").alias("last_landed_at")
    )


def _archive_files(
    spark: SparkSession, archive_dir: str, table: str, files: DataFrame, batch_id: int
) -> None:
    if paths := [row.path for row in files.collect()]:
        raw_df = union_by_name(
            [
                create_empty_df(spark, bronze_schema(table)),
                read_files(spark, paths, table)[0],
            ]
        )
        raw_df = drop_suppressed_clients(
            raw_df, read_suppression_list(spark, archive_dir)
        )
        parsed_cols = {
            name: F.when(F.isnull(CORRUPT_RECORD_COLUMN), F.col(name))
            for name in (*COLUMNS[table], OTHER_FIELDS)
        }
        append_batch(raw_df.withColumns(parsed_cols), archive_dir, table, batch_id)


def run_archive(
    spark: SparkSession,
    bronze_dir: str,
    archive_dir: str,
    tables: Sequence[str] = TABLES,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Append the snapshots that landed since the last run to the archive and return the ``archive_report``.

    Each file is processed exactly once, even if a run is interrupted, and all of its fields are preserved. A malformed
    line becomes a corrupt record with its raw text and null fields, so it is counted but never reaches silver.
    Records of clients who were erased from the archive are dropped.
    """
    archive_session = clone_session(spark, ARCHIVE_SPARK_CONF)

    def archive_new_files(table: str) -> None:
        Storage(spark, archive_dir).make_folder(archive_path(archive_dir, table))
        schema = StructType.fromDDL(_FILE_SCHEMA)
        (
            read_file_stream(
                spark,
                table_folder(bronze_dir, table),
                "binaryFile",
                schema,
                batch_bytes,
            )
            .select("path")
            .writeStream.foreachBatch(
                partial(_archive_files, archive_session, archive_dir, table)
            )
            .option("checkpointLocation", f"{archive_dir}/_checkpoints/{table}")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    run_concurrently(spark, archive_new_files, tables)
    return archive_report(read_archives(spark, archive_dir, *tables))


def bronze_archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded runs, archive the landed files and return the archive report."""
    lake_dir = create_scratch_folder(spark, "lake")
    run_ingest(read_responses(spark, data_dir), lake_dir)
    return run_archive(spark, lake_dir, f"{lake_dir}/archive")
