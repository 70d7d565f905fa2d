"""Stateful streaming aggregations over snapshots. Spark manages the state; changed rows are upserted into a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlake.catalog import RISK_DAYS
from dunlake.functions.casts import as_int
from dunlake.functions.dates import utc_date
from dunlake.operators.frames import union_tables
from dunlake.plans.cleaning import clean_columns, is_test_client, filter_valid_clients
from dunlake.session import clone_session
from dunlake.sources.keyed import KeyedTable
from dunlake.streaming.job import SnapshotJob

MONITORED_TABLES = ("factures", "paiements", "mouvements_financiers")
ALERT_LEVELS = ("ELEVE", "CRITIQUE")
# A snapshot taken late in the evening may land after midnight, so next-day arrivals do not count as late.
GRACE_DAYS = 1
# Each state partition writes one file per micro-batch. The checkpoint fixes the partition count on the first run.
STATE_PARTITIONS = 8

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _StreamingAggregationJob(SnapshotJob):
    """Base class for jobs whose ``prepare`` aggregates by ``keys``. ``columns`` is the output schema as DDL."""

    output_mode = "update"
    columns: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: Mapping[str, Sequence[str]],
        conf: dict[str, str],
    ):
        super().__init__(clone_session(spark, conf), folder, inputs)
        self._result = KeyedTable(
            spark, f"{folder}/result", StructType.fromDDL(self.columns), self.keys
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._result.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._result.read()


class LandingMonitor(_StreamingAggregationJob):
    """Counts total, null-client, test-client and late-arriving rows per table and UTC landing hour."""

    columns = (
        "table_name string, window_start timestamp, "
        "nb_rows bigint, nb_null_client bigint, nb_test_client bigint, nb_late bigint"
    )
    keys = ("table_name", "window_start")

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[str] = MONITORED_TABLES
    ):
        # State grows by only one row per table and hour, so it can stay on the heap.
        conf = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        super().__init__(spark, folder, dict.fromkeys(tables, ("client_id",)), conf)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        arrivals = union_tables(streams, "client_id", "eventdate", "landed_at")
        window_start = F.expr(
            "timestamp_seconds(floor(unix_seconds(landed_at) / 3600) * 3600) AS window_start"
        )
        return (
            clean_columns(arrivals, only=["client_id"])
            .groupBy("table_name", window_start)
            .agg(
                F.count("*").alias("nb_rows"),
                F.count_if(F.col("client_id").isNull()).alias("nb_null_client"),
                F.count_if(is_test_client(F.col("client_id"))).alias("nb_test_client"),
                F.count_if(
                    F.datediff(utc_date("landed_at"), "eventdate") > GRACE_DAYS
                ).alias("nb_late"),
            )
        )


class RiskAlerts(_StreamingAggregationJob):
    """Maintains one alert per client and risk level: the first threshold breach date and that day's max days overdue.

    A late-arriving older snapshot updates the alert in place. Alerts are never removed, so state grows with the
    number of clients. It is stored in RocksDB across ``state_partitions`` partitions; allow one per 10 million clients.
    """

    columns = "client_id string, niveau string, first_eventdate date, jours_retard int"
    keys = ("client_id", "niveau")

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int = STATE_PARTITIONS
    ):
        conf = {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(state_partitions),
        }
        super().__init__(
            spark, folder, {"impayes": ("client_id", "jours_retard")}, conf
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        thresholds = F.create_map(
            *[
                F.lit(value)
                for level in ALERT_LEVELS
                for value in (level, RISK_DAYS[level])
            ]
        )
        return (
            filter_valid_clients(clean_columns(streams["impayes"]))
            .withColumn("days_late", as_int("jours_retard"))
            .select("*", F.explode(thresholds).alias("niveau", "threshold"))
            .filter("days_late > threshold")
            .groupBy("client_id", "niveau")
            .agg(F.expr("min(struct(eventdate, -days_late AS worst_first)) AS seen"))
            .selectExpr(
                "client_id",
                "niveau",
                "seen.eventdate AS first_eventdate",
                "-seen.worst_first AS jours_retard",
            )
        )


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived invoice, payment and ledger snapshots and return hourly ingestion metrics."""
    return LandingMonitor.replay(spark, data_dir)


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived snapshots and return the high and critical risk alerts."""
    return RiskAlerts.replay(spark, data_dir)
