"""Suppression list that prevents later runs from reloading clients erased from a lake or an archive.

The list stores only the SHA-256 digest of each client id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.names import make_unique_name
from dunlake.functions.text import clean_text
from dunlake.operators.joins import prepare_join_side
from dunlake.sources.lake import suppression_list_path
from dunlake.sources.tables import write_folder_atomically
from dunlake.storage import Storage


def read_suppression_list(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return each suppressed client's ``digest``, passed through ``prepare_join_side``, or None if there is no list."""
    path = suppression_list_path(folder)
    if not Storage(spark, path).children(path):
        return None
    return prepare_join_side(
        spark.read.schema("digest string")
        .parquet(path, recursiveFileLookup=True)
        .distinct()
    )


def add_to_suppression_list(clients_df: DataFrame, folder: str) -> None:
    """Atomically add the digest of each non-null ``client_id`` in ``clients_df`` to the suppression list."""
    digests_df = (
        clients_df.select(
            F.sha2(F.col("client_id").cast("string"), 256).alias("digest")
        )
        .dropna()
        .distinct()
    )
    write_folder_atomically(digests_df, suppression_list_path(folder), uuid.uuid4().hex)


def drop_suppressed_clients(
    raw_df: DataFrame, suppressed_df: DataFrame | None
) -> DataFrame:
    """Drop raw rows whose cleaned ``client_id`` is on the suppression list. Rows without a client id are kept."""
    if suppressed_df is None or "client_id" not in raw_df.columns:
        return raw_df
    id_column, digest_column = (
        make_unique_name(name, raw_df.columns)
        for name in ("client_text", "client_digest")
    )
    df = raw_df.withColumn(id_column, F.col("client_id").cast("string"))
    return df.join(
        suppressed_df.toDF(digest_column),
        F.sha2(clean_text(id_column), 256) == F.col(digest_column),
        "anti",
    ).drop(id_column)
