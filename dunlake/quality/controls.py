"""Data-quality controls for the dashboard: snapshot completeness and reconciliation of the marts with silver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.catalog import TABLES
from dunlake.functions.casts import GRAND_TOTAL_TYPE, as_amount, as_int
from dunlake.functions.measures import aging_bucket, zero_if_null
from dunlake.operators.frames import (
    select_without_pushdown,
    union_by_name,
    union_tables,
)
from dunlake.plans.cleaning import load_current
from dunlake.plans.marts import CLIENT_MART_TABLES, aged_items
from dunlake.sources.archive import read_archives

# A snapshot with less than this fraction of the previous snapshot's row count is probably truncated.
MIN_SIZE_RATIO = 0.8

# The amount column that the client mart sums from each table.
MART_AMOUNT_COLUMNS = {
    "factures": "montant_total",
    "paiements": "montant_paye",
    "impayes": "montant_impaye",
    "dossiers_recouvrement": "montant_total_dette",
}


def delivery_calendar(
    bronze_tables: Mapping[str, DataFrame], min_size_ratio: float = MIN_SIZE_RATIO
) -> DataFrame:
    """Return each table's ``status`` (``missing``, ``shrunk`` or ``ok``) for every day on which any table has a snapshot.

    ``nb_rows`` is the row count of the day's last snapshot, and ``previous_rows`` is that of the most recent earlier
    day with a snapshot. Silver retains records missing from a snapshot, so neither problem is visible there.
    """
    combined_df = union_tables(bronze_tables, "eventdate", "landed_at")
    # Explode each snapshot over all table names so that a table with no snapshot that day still gets a row.
    snapshots_df = (
        combined_df.groupBy(
            F.col("table_name").alias("delivered"), "eventdate", "landed_at"
        )
        .count()
        .withColumn("table_name", F.explode(F.lit(list(bronze_tables))))
    )
    daily_df = snapshots_df.groupBy("table_name", "eventdate").agg(
        F.expr("count_if(delivered = table_name) AS nb_snapshots"),
        F.expr(
            "max_by(count, landed_at) FILTER (WHERE delivered = table_name) AS nb_rows"
        ),
    )
    prior_days_window = (
        Window.partitionBy("table_name")
        .orderBy("eventdate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_shrunk = F.col("nb_rows") < min_size_ratio * F.col("previous_rows")
    return daily_df.withColumn(
        "previous_rows", F.last("nb_rows", ignorenulls=True).over(prior_days_window)
    ).withColumn(
        "status",
        F.when(F.col("nb_snapshots") == 0, "missing")
        .when(has_shrunk, "shrunk")
        .otherwise("ok"),
    )


def amount_coverage(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row counts and amounts that the client mart includes and excludes, per fact table.

    ``fate`` is, in order of precedence, ``unknown_client``, ``unreadable_amount`` or ``counted``.
    """
    amounts_df = union_by_name(
        silver_tables[table].select(
            F.lit(table).alias("table_name"),
            "client_id",
            as_amount(column).alias("amount"),
        )
        for table, column in MART_AMOUNT_COLUMNS.items()
    )
    outcome_sql = "CASE WHEN known IS NULL THEN 'unknown_client' WHEN readable THEN 'counted' ELSE 'unreadable_amount' END"
    return (
        amounts_df.groupBy(
            "table_name", "client_id", F.col("amount").isNotNull().alias("readable")
        )
        .agg(F.count("*").alias("nb_rows"), F.sum("amount").alias("amount"))
        .join(
            silver_tables["clients"].selectExpr("client_id", "true AS known"),
            "client_id",
            "left",
        )
        .groupBy("table_name", F.expr(outcome_sql).alias("fate"))
        .agg(
            F.sum("nb_rows").alias("nb_rows"),
            zero_if_null(F.sum("amount")).cast(GRAND_TOTAL_TYPE).alias("montant"),
        )
    )


def find_mislabelled_items(impayes: DataFrame) -> DataFrame:
    """Aggregate ageing mart items whose label does not match their days overdue, by label and ``actual_bucket``."""
    columns = ["bucket_anciennete", "client_id", "montant_impaye"]
    return (
        select_without_pushdown(
            aged_items(impayes), *columns, as_int("jours_retard").alias("days_late")
        )
        .withColumn("actual_bucket", aging_bucket(F.col("days_late")))
        .filter("actual_bucket != bucket_anciennete")
        .groupBy("bucket_anciennete", "actual_bucket")
        .agg(
            F.count("*").alias("nb_rows"),
            F.count_distinct("client_id").alias("nb_clients"),
            zero_if_null(F.sum(as_amount("montant_impaye"))).alias("montant"),
        )
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a table's snapshot is missing or much smaller than the previous one."""
    return delivery_calendar(read_archives(spark, data_dir, *TABLES))


def client_mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile client mart totals with silver, reporting unknown clients and unparseable amounts."""
    return amount_coverage(load_current(spark, data_dir, *CLIENT_MART_TABLES))


def stale_aging_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between source labels (used by the ageing mart) and days overdue (used for risk levels)."""
    return find_mislabelled_items(**load_current(spark, data_dir, "impayes"))
