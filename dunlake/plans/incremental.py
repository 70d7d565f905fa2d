"""Incrementally update the stored silver tables and client mart without rereading old snapshots."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampType

from dunlake.catalog import COLUMNS, KEYS, REPORT_DATE, get_record_schema
from dunlake.operators.frames import create_empty_df, union_by_name
from dunlake.operators.joins import among, prepare_join_side
from dunlake.parallel import run_concurrently
from dunlake.plans.cleaning import (
    has_valid_amount,
    latest_first_order,
    get_latest_versions,
)
from dunlake.plans.marts import CLIENT_MART_TABLES, build_client_mart
from dunlake.sources.archive import read_archive
from dunlake.sources.keyed import BatchLog, KeyedTable
from dunlake.storage import Storage, materialize, create_scratch_folder


class IncrementalSilverTable:
    """A silver table that merges snapshots incrementally and always matches a full rebuild.

    The latest version of every key is stored, even if its amount is invalid. Such a row acts as a tombstone: it is
    hidden from readers, but prevents a valid, late-arriving older version from becoming current.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self.table = table
        schema = (
            get_record_schema(table)
            .add("record_id", StringType())
            .add("snapshot_date", DateType())
        )
        schema = schema.add("landed_at", TimestampType())
        self._stored = KeyedTable(
            spark, path, schema, [KEYS[table]], latest_first_order()
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert raw rows. The operation is idempotent and independent of arrival order."""
        self._stored.upsert(get_latest_versions(raw_df, self.table))

    def rehearse(self, raw_df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
        """Dry-run ``merge``: return its changes and a callback that applies them, so a caller can log them first.

        The changes are current, valid rows with a ``sign``: -1 for a removed row and 1 for an added row. A record
        that is redelivered unchanged produces neither.
        """
        key_columns = [KEYS[self.table]]
        columns = COLUMNS[self.table]
        incoming_df = materialize(get_latest_versions(raw_df, self.table))
        existing_df = self._stored.rows_of(
            prepare_join_side(incoming_df.select(*key_columns))
        )
        versions_df = union_by_name(
            [
                existing_df.withColumn("sign", F.lit(-1)),
                incoming_df.withColumn("sign", F.lit(0)),
            ]
        )
        is_latest = (
            F.row_number().over(
                Window.partitionBy(*key_columns).orderBy(*latest_first_order(), "sign")
            )
            == 1
        )
        versions_df = versions_df.withColumn(
            "sign", F.col("sign") + is_latest.cast("int")
        ).filter(has_valid_amount(versions_df))
        changes_df = (
            versions_df.groupBy(*columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        return changes_df, partial(self._stored.upsert, incoming_df)

    def read(self, client_ids_df: DataFrame | None = None) -> DataFrame:
        """Read current, valid rows (business columns, ``record_id``, ``snapshot_date``), optionally filtered by client."""
        df = (
            self._stored.read()
            if client_ids_df is None
            else self._stored.search(partial(among, keys=client_ids_df))
        )
        return df.filter(has_valid_amount(df)).select(
            *COLUMNS[self.table], "record_id", "snapshot_date"
        )


class ClientMartStore:
    """The client mart and its five upstream silver tables, stored under ``folder`` and refreshed by upserts.

    Each stored mart row keeps its values from before its run date in ``old``, so a day's change log is committed
    atomically with the changes themselves.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._silver = {
            table: IncrementalSilverTable(spark, f"{folder}/silver/{table}", table)
            for table in CLIENT_MART_TABLES
        }
        mart_schema = build_client_mart(
            *[
                create_empty_df(spark, get_record_schema(table))
                for table in CLIENT_MART_TABLES
            ]
        ).schema
        stored_schema = (
            mart_schema.toNullable()
            .add("old", mart_schema.toNullable())
            .add("eventdate", StringType())
        )
        self._columns = mart_schema.names
        self._mart = KeyedTable(
            spark, f"{folder}/gold/gold_recouvrement", stored_schema, ["id_client"]
        )

    def refresh(self, raw_tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
        """Merge each table's new raw rows into silver, upsert the changed mart rows, and return ``changes``.

        Only clients with an added or removed record version are re-aggregated. Their ids are logged before silver
        is modified, so the next refresh completes an interrupted one.
        """
        client_ids_df = self._merge(raw_tables)
        rebuilt_df = build_client_mart(
            **run_concurrently(
                self._spark,
                lambda table: self._silver[table].read(client_ids_df),
                self._silver,
            )
        )
        stored_df = (
            self._mart.read()
            if client_ids_df is None
            else self._mart.rows_of(client_ids_df.toDF("id_client"))
        )
        mart_row = F.struct(*self._columns)
        event_date = F.lit(run_date.isoformat())
        old_row = F.when(F.col("eventdate") == event_date, F.col("old")).otherwise(
            mart_row
        )
        joined_df = rebuilt_df.join(
            stored_df.select(
                "id_client", mart_row.alias("stored"), old_row.alias("old")
            ),
            "id_client",
            "left",
        )
        self._mart.upsert(
            joined_df.filter(~mart_row.eqNullSafe(F.col("stored"))).withColumn(
                "eventdate", event_date
            )
        )
        return self.changes(run_date)

    def changes(self, run_date: date) -> DataFrame:
        """Return the rows changed on the latest run date, with their previous values in ``old`` (null for inserts)."""
        upserted_df = self._mart.search(
            lambda df: df.filter(F.col("eventdate") == run_date.isoformat())
        )
        return upserted_df.filter(
            ~F.struct(*self._columns).eqNullSafe(F.col("old"))
        ).drop("eventdate")

    def read(self) -> DataFrame:
        """Read the stored mart. A row's ``eventdate`` is the date of the run that last changed it."""
        return self._mart.read().drop("old")

    def _merge(self, raw_tables: Mapping[str, DataFrame]) -> DataFrame | None:
        """Merge into silver and return the ids of clients whose mart row may be stale, or None if all are."""
        if not (version := self._mart.version()):
            run_concurrently(
                self._spark,
                lambda table: self._silver[table].merge(raw_tables[table]),
                raw_tables,
            )
            return None
        path = f"{self._folder}/affected/version={version}"
        affected_log = BatchLog(
            self._spark, path, StructType().add("client_id", StringType())
        )
        if raw_tables:
            merge_plans = run_concurrently(
                self._spark,
                lambda table: self._silver[table].rehearse(raw_tables[table]),
                raw_tables,
            )
            change_dfs, merge_callbacks = zip(*merge_plans.values())
            batch_id = len(Storage(self._spark, path).children(path))
            affected_log.append(
                union_by_name(df.select("client_id") for df in change_dfs).distinct(),
                batch_id,
            )
            run_concurrently(self._spark, call, merge_callbacks)
        return prepare_join_side(affected_log.read())


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 5, 31),
    folder: str | None = None,
) -> DataFrame:
    """Store the client mart as of ``since``, refresh it with the later snapshots and return the changed clients."""
    store = ClientMartStore(spark, folder or create_scratch_folder(spark, "lake"))
    archive = {
        table: read_archive(spark, data_dir, table) for table in CLIENT_MART_TABLES
    }
    in_initial_load = F.col("eventdate") <= since
    store.refresh(
        {table: raw_df.filter(in_initial_load) for table, raw_df in archive.items()},
        since,
    )
    changes_df = store.refresh(
        {table: raw_df.filter(~in_initial_load) for table, raw_df in archive.items()},
        REPORT_DATE,
    )
    return changes_df.selectExpr(
        "id_client",
        "IF(old IS NULL, 'insert', 'update') AS change_type",
        "montant_du",
        "montant_recouvre",
        "montant_impaye_total",
        "niveau_risque_calcule",
        "old.montant_du AS old_montant_du",
        "old.niveau_risque_calcule AS old_niveau_risque",
    )
