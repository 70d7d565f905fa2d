"""Streaming jobs that incrementally update silver tables and the downstream aging mart as snapshots arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dunlake.catalog import COLUMNS, get_record_schema
from dunlake.functions.casts import TOTAL, as_amount
from dunlake.operators.frames import union_by_name
from dunlake.operators.joins import among, prepare_join_side
from dunlake.plans.cleaning import clean_versions
from dunlake.plans.incremental import IncrementalSilverTable
from dunlake.plans.marts import aged_items
from dunlake.sources.keyed import BatchLog
from dunlake.streaming.job import SnapshotJob


class SilverUpsert(SnapshotJob):
    """Upserts each micro-batch of a source table into its silver table."""

    def __init__(self, spark: SparkSession, folder: str, table: str = "paiements"):
        super().__init__(spark, folder, {table: COLUMNS[table]})
        self.silver = IncrementalSilverTable(spark, f"{folder}/silver/{table}", table)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams[self.silver.table]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.merge(batch_df)

    def read(self) -> DataFrame:
        return self.silver.read()


class LiveAging(SilverUpsert):
    """Upserts unpaid items into the silver table and publishes a new version of the aging mart after each micro-batch.

    Each version is the previous one plus the deltas from the batch's changed items. Deltas are stored per aging
    bucket and client to detect when a client's first item enters a bucket or their last item leaves it.
    """

    _PLACE = ("bucket_anciennete", "client_id")
    _SUMS = {
        "nb_rows": "bigint",
        "nb_impayes": "bigint",
        "nb_amounts": "bigint",
        "montant_total": TOTAL,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "impayes")
        ddl = ", ".join(
            ["bucket_anciennete string", *map(" ".join, self._SUMS.items())]
        )
        self._differences = BatchLog(
            spark,
            f"{folder}/differences",
            StructType.fromDDL(f"{ddl}, client_id string"),
        )
        mart_schema = StructType.fromDDL(f"{ddl}, nb_clients_concernes bigint")
        self._editions = BatchLog(spark, f"{folder}/gold/gold_aging", mart_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes, commit_merge = self.silver.rehearse(batch_df)
        amount = as_amount("montant_impaye")
        sign = F.col("sign")
        count_deltas = [
            sign,
            F.when(F.isnotnull("impaye_id"), sign).otherwise(0),
            F.when(amount.isNotNull(), sign),
        ]
        row_deltas = aged_items(changes).withColumns(
            dict(zip(self._SUMS, [*count_deltas, amount * sign.cast("byte")]))
        )
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in self._SUMS.items()
        ]
        # Write the deltas first, because a batch retried after the merge would produce no changes.
        deltas = self._differences.append(
            row_deltas.groupBy(*self._PLACE).agg(*sums), batch_id
        )
        commit_merge()

        prior_deltas = among(
            self._differences.read(before=batch_id),
            prepare_join_side(deltas.select(*self._PLACE)),
        )
        grouped = union_by_name(
            [deltas, prior_deltas.withColumn("nb_before", F.col("nb_rows"))]
        ).groupBy(*self._PLACE)
        client_delta = F.expr(
            "int(sum(nb_rows) > 0) - int(coalesce(sum(nb_before), 0) > 0) AS nb_clients_concernes"
        )
        totals = union_by_name(
            [self._editions.read_last(), deltas, grouped.agg(client_delta)]
        ).groupBy("bucket_anciennete")
        mart_df = totals.agg(
            *sums, F.sum("nb_clients_concernes").alias("nb_clients_concernes")
        ).filter("nb_rows > 0")
        total_or_null = F.expr("IF(nb_amounts > 0, coalesce(montant_total, 0), NULL)")
        self._editions.append(
            mart_df.withColumn("montant_total", total_or_null), batch_id
        )

    def read(self) -> DataFrame:
        return self._editions.read_last().drop("nb_rows", "nb_amounts")


class VersionFeed(SnapshotJob):
    """Appends each distinct cleaned version of a record to a feed the first time it is seen.

    Versions are deduplicated against the feed itself. A state store would keep a second copy of the feed
    indefinitely and shuffle all duplicates of a version to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str = "contrats"):
        super().__init__(spark, folder, {table: COLUMNS[table]})
        self._feed = BatchLog(
            spark,
            f"{folder}/versions",
            get_record_schema(table).add("record_id", StringType()),
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        [raw_df] = streams.values()
        return clean_versions(raw_df.drop("eventdate", "landed_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._feed.append_unseen(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._feed.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived snapshots and return the silver payments table."""
    return SilverUpsert.replay(spark, data_dir)


def stream_gold_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived snapshots and return the aging mart."""
    return LiveAging.replay(spark, data_dir)


def stream_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived snapshots and return the feed of distinct contract versions."""
    return VersionFeed.replay(spark, data_dir)
