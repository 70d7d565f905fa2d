"""Helpers for a corpus stored as one Parquet table per record type: ``documents``, ``pages``, ``labels`` and so on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.llm.batches import column


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repartition_if_needed(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Repartition a stored table by id if it has too few partitions to use more than half of the cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if 2 * docs.rdd.getNumPartitions() > cores
        else docs.repartition(cores, column(id_column))
    )


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Match rows where the CRC-32 of the id string modulo ``n_folds`` is ``fold``. Reproducible in any engine."""
    return (F.crc32(column(id_column).cast("string")) % n_folds).eqNullSafe(fold)
