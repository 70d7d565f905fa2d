"""Change feeds, SCD Type 2 history and risk migration derived from successive snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.catalog import KEYS
from dunlake.functions.measures import zero_if_null
from dunlake.plans.cleaning import get_current_rows, build_daily_states
from dunlake.plans.marts import build_client_mart
from dunlake.sources.archive import read_archive, read_archives


def track_record_states(
    raw: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return a ``state`` struct of ``columns`` for each non-null key and each ``snapshot_date`` it appears on.

    ``next_day`` is the table's next snapshot date, or null for the latest. ``next_state`` is the record's state on
    that date, or null if absent. ``is_new`` is true if the record was absent from the previous snapshot.
    """
    key = KEYS[table]
    # There is at most one snapshot date per calendar day, so the dates fit in one array and can be broadcast.
    snapshot_dates = raw.agg(
        F.sort_array(F.collect_set("eventdate")).alias("days")
    ).selectExpr(
        "inline(transform(days, (day, at) -> struct(day AS snapshot_date, get(days, at + 1) AS next_day)))"
    )
    states = (
        build_daily_states(raw, table)
        .filter(F.col(key).isNotNull())
        .join(F.broadcast(snapshot_dates), "snapshot_date")
    )
    key_window = Window.partitionBy(key).orderBy("snapshot_date")
    in_next_snapshot = F.lead("snapshot_date").over(key_window) == F.col("next_day")
    return states.select(
        key, "snapshot_date", "next_day", F.struct(*columns).alias("state")
    ).withColumns(
        {
            "next_state": F.when(in_next_snapshot, F.lead("state").over(key_window)),
            "is_new": ~F.lag("next_day")
            .over(key_window)
            .eqNullSafe(F.col("snapshot_date")),
        }
    )


def build_change_feed(raw: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Return inserts, updates and deletes between snapshots, with the old and new ``record_id`` and ``columns``."""
    state_cols = ["record_id", *columns]
    changes = track_record_states(raw, table, state_cols).selectExpr(
        KEYS[table],
        """inline(array(
            IF(is_new, struct(snapshot_date AS eventdate, NULL AS old, state AS new), NULL),
            IF(state.record_id <=> next_state.record_id, NULL,
               struct(next_day AS eventdate, state AS old, next_state AS new))))""",
    )
    return changes.filter("eventdate IS NOT NULL").selectExpr(
        "eventdate",
        KEYS[table],
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        *[
            f"{side}.{name} AS {side}_{name}"
            for name in state_cols
            for side in ("old", "new")
        ],
    )


def build_scd2_history(
    raw: DataFrame, table: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with a numbered version and validity period for each change in ``tracked_cols``."""
    key = KEYS[table]
    key_window = Window.partitionBy(key).orderBy("snapshot_date")
    tracked_values = F.struct(*tracked_cols)
    is_unchanged = F.lag(tracked_values).over(key_window).eqNullSafe(tracked_values)
    versions = (
        build_daily_states(raw, table)
        .withColumn("unchanged", is_unchanged)
        .filter("NOT unchanged")
    )
    return versions.select(
        key,
        F.row_number().over(key_window).alias("version_number"),
        *tracked_cols,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(key_window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def compute_migration_matrix(
    baseline_mart: DataFrame, current_mart: DataFrame
) -> DataFrame:
    """Aggregate client counts and unpaid amounts by risk level transition between two client marts."""
    baseline = baseline_mart.selectExpr(
        "id_client", "niveau_risque_calcule AS level", "montant_impaye_total AS unpaid"
    )
    return (
        current_mart.join(baseline, "id_client", "left")
        .groupBy(
            F.expr("coalesce(level, 'NOUVEAU') AS from_level"),
            F.expr("niveau_risque_calcule AS to_level"),
        )
        .agg(
            F.count("*").alias("nb_clients"),
            F.sum(zero_if_null("unpaid")).alias("montant_before"),
            F.sum("montant_impaye_total").alias("montant_after"),
        )
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoices inserted, updated and deleted between consecutive snapshots."""
    return build_change_feed(
        read_archive(spark, data_dir, "factures"), "factures", ["montant_total"]
    )


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each client's segment, status and risk score."""
    tracked_cols = ["segment", "statut_client", "score_risque"]
    return build_scd2_history(
        read_archive(spark, data_dir, "clients"), "clients", tracked_cols
    )


def risk_migration(
    spark: SparkSession, data_dir: str, since: date = date(2025, 3, 31)
) -> DataFrame:
    """Report client migration between risk levels since the given snapshot date."""
    bronze = read_archives(spark, data_dir, "clients", "impayes")

    def build_mart(tables: Mapping[str, DataFrame]) -> DataFrame:
        return build_client_mart(
            **{table: get_current_rows(raw, table) for table, raw in tables.items()}
        )

    baseline_bronze = {
        table: raw.filter(F.col("eventdate") <= since) for table, raw in bronze.items()
    }
    return compute_migration_matrix(build_mart(baseline_bronze), build_mart(bronze))
