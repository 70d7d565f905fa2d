"""Erase clients from the archive, silver and the marts, so that no rebuild restores their personal data.

The raw history is purged first, rewriting only the partitions that contain these clients. Silver and the marts are
then rebuilt, since totals change and a record's latest remaining version may belong to another client.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.catalog import REPORT_DATE, TABLES
from dunlake.functions.text import clean_text
from dunlake.operators.frames import create_local_df, union_tables
from dunlake.operators.joins import prepare_join_side
from dunlake.parallel import run_concurrently
from dunlake.plans.gold import PARTITION_COLUMNS, build_gold
from dunlake.plans.silver import build_silver, write_silver
from dunlake.plans.suppression import add_to_suppression_list
from dunlake.session import clone_session
from dunlake.sources.archive import (
    ARCHIVE_SPARK_CONF,
    append_batch,
    archive_path,
    read_all_fields,
    read_archive,
)
from dunlake.sources.lake import backup_folder, silver_path
from dunlake.storage import Storage, create_scratch_folder

TERMINATED_STATUS = "résilié"

# Backup tables keep Snappy compression, like all silver tables.
_BACKUP_SPARK_CONF = ARCHIVE_SPARK_CONF | {
    "spark.sql.parquet.compression.codec": "snappy"
}


def find_terminated_clients(client_mart: DataFrame) -> DataFrame:
    """Return the ``client_id`` of each terminated client in the client mart with no outstanding balance."""
    settled_df = client_mart.filter(
        "montant_impaye_total = 0 AND montant_dette_total = 0"
    )
    return settled_df.filter(
        F.col("statut_recouvrement") == TERMINATED_STATUS
    ).selectExpr("id_client AS client_id")


def _erase_rows(
    spark: SparkSession, erased: DataFrame, client_id: Column, path: str
) -> None:
    """Delete the rows that match an ``_erased_id`` by overwriting the affected partitions.

    Spark replaces each partition only after it is fully written.
    """
    subfolders = Storage(spark, path).children(path)
    if not subfolders or "client_id" not in (df := spark.read.parquet(path)).columns:
        return
    to_delete_df, retained_df = (
        df.join(erased, client_id == F.col("_erased_id"), how)
        for how in ("left_semi", "left_anti")
    )
    if "=" not in subfolders[0]:
        if to_delete_df.isEmpty():
            return
        raise ValueError(f"{path} has no partitions, and so cannot be rewritten safely")
    partition_col = subfolders[0].partition("=")[0]
    # Tables are partitioned by date, so the partition values are few enough to collect to the driver.
    affected_dates = [
        day for (day,) in to_delete_df.select(partition_col).distinct().collect()
    ]
    if not affected_dates:
        return
    retained_df = retained_df.filter(F.col(partition_col).isin(affected_dates))
    empty_dates = set(affected_dates) - {
        day for (day,) in retained_df.select(partition_col).distinct().collect()
    }
    retained_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )
    for day in empty_dates:
        create_local_df(spark, [], df.drop(partition_col).schema.toDDL()).write.parquet(
            f"{path}/{partition_col}={day}", "overwrite"
        )


def _count_stored_rows(spark: SparkSession, paths: dict[str, str]) -> dict[str, int]:
    reader = spark.read.schema("_any int")
    existing_tables = {
        name: reader.parquet(path)
        for name, path in paths.items()
        if Storage(spark, path).exists(path)
    }
    return dict.fromkeys(paths, 0) | dict(
        union_tables(existing_tables).groupBy("table_name").count().collect()
    )


def run_erasure(
    clients_df: DataFrame,
    archive_dir: str,
    lake_dir: str,
    gold_dir: str,
    run_date: date,
) -> DataFrame:
    """Delete every row whose cleaned ``client_id`` is in ``clients_df`` and return a per-table report.

    Silver backups from earlier runs are also purged. The job is idempotent, and an interrupted run is completed by
    rerunning it. The landing zone, rejected lines and the folders of ``update`` and streaming jobs are not rewritten
    and must be expired or rebuilt. Suppression lists in the lake and the archive exclude these clients from all later
    silver and archive runs, even if the source sends them again.
    """
    spark = clients_df.sparkSession
    for folder in sorted({lake_dir, archive_dir}):
        add_to_suppression_list(clients_df, folder)
    erased_ids_df = prepare_join_side(
        clients_df.selectExpr("string(client_id) AS _erased_id").dropna().distinct()
    )
    archive_paths = {
        f"bronze_{table}": archive_path(archive_dir, table) for table in TABLES
    }
    paths = archive_paths | {
        f"silver_{table}": silver_path(lake_dir, table) for table in TABLES
    }
    paths |= {mart: f"{gold_dir}/{mart}" for mart in PARTITION_COLUMNS}
    counts_before = _count_stored_rows(spark, paths)

    def list_subfolders(folder: str, prefix: str = "") -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Storage(spark, folder).children(folder)
            if name.startswith(prefix)
        ]

    def rebuild_silver_table(table: str) -> None:
        write_silver(
            read_all_fields(spark, archive_dir, table), lake_dir, table, run_date
        )

    batch_paths = [
        batch_path
        for path in archive_paths.values()
        for batch_path in list_subfolders(path, "batch=") or [path]
    ]
    backup_paths = [
        table_dir
        for run_dir in list_subfolders(backup_folder(lake_dir))
        for table_dir in list_subfolders(f"{run_dir}/silver")
    ]
    archive_session, backup_session = (
        clone_session(spark, conf) for conf in (ARCHIVE_SPARK_CONF, _BACKUP_SPARK_CONF)
    )
    run_concurrently(
        spark,
        partial(_erase_rows, archive_session, erased_ids_df, clean_text("client_id")),
        batch_paths,
    )
    run_concurrently(
        spark,
        partial(
            _erase_rows,
            backup_session,
            erased_ids_df,
            F.col("client_id").cast("string"),
        ),
        backup_paths,
    )
    run_concurrently(spark, rebuild_silver_table, TABLES)
    build_gold(spark, lake_dir, gold_dir, run_date)

    counts_after = _count_stored_rows(spark, paths)
    nb_clients = erased_ids_df.count()
    return create_local_df(
        spark,
        [(name, counts_before[name], counts_after[name], nb_clients) for name in paths],
        "table_name string, rows_before bigint, rows_after bigint, nb_clients_erased bigint",
    )


def client_erasure_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the archive, build its silver tables and marts, then erase the terminated, debt-free clients."""
    folder, session = folder or create_scratch_folder(spark, "lake"), clone_session(
        spark, ARCHIVE_SPARK_CONF
    )
    run_concurrently(
        spark,
        lambda table: append_batch(
            read_archive(session, data_dir, table), folder, table, 0
        ),
        TABLES,
    )
    build_silver(
        spark,
        partial(read_archive, spark, data_dir),
        folder,
        REPORT_DATE,
        create_empty=True,
    )
    client_mart = build_gold(spark, folder, f"{folder}/gold", REPORT_DATE)[
        "gold_recouvrement"
    ]
    return run_erasure(
        find_terminated_clients(client_mart),
        folder,
        folder,
        f"{folder}/gold",
        REPORT_DATE,
    )
