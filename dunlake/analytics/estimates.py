"""Approximate metrics that use mergeable sketches to avoid shuffling every id or value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.analytics.documents import typed_entries
from dunlake.functions.casts import as_amount, as_int
from dunlake.operators.frames import union_by_name
from dunlake.operators.joins import lookup_join
from dunlake.plans.cleaning import clean_columns, is_test_client, load_current
from dunlake.plans.marts import aged_items, filter_assigned_cases
from dunlake.sources.archive import read_archive

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of each quantile is at most 1/2000.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)
# With this many counters, the frequent-items sketch's count error is under 0.05% of all rows.
MAX_TRACKED_CLIENTS = 5_000
# Midway between 0.5% (must be reported) and 0.4% (not of interest), to tolerate sketch error in either direction.
HEAVY_HITTER_MIN_SHARE = 0.0045
_SKETCH_MERGE_GROUPS = 256


def estimate_mart_clients(
    impayes: DataFrame, dossiers_recouvrement: DataFrame
) -> DataFrame:
    """Count rows and estimate distinct clients per aging bucket and per agency, with a ``TOTAL`` per dimension."""
    labeled_rows = union_by_name(
        [
            aged_items(impayes).selectExpr(
                "'bucket' AS dimension", "bucket_anciennete AS label", "client_id"
            ),
            filter_assigned_cases(dossiers_recouvrement).selectExpr(
                "'agence' AS dimension", "agence_recouvrement AS label", "client_id"
            ),
        ]
    )
    return (
        labeled_rows.groupBy("dimension", "label")
        .agg(
            F.count("*").alias("nb_rows"),
            F.hll_sketch_agg("client_id", HLL_BITS).alias("clients"),
        )
        .withColumn("label", F.expr("explode(array(label, 'TOTAL'))"))
        .groupBy("dimension", "label")
        .agg(
            F.sum("nb_rows").alias("nb_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(clients)) AS approx_clients"),
        )
    )


def estimate_active_clients(
    mouvements_financiers: DataFrame, days: int = 30
) -> DataFrame:
    """Estimate active clients for each date with ledger activity, and over the ``days`` days ending on that date."""
    daily_sketches = (
        typed_entries(mouvements_financiers)
        .groupBy("date_mouvement")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("client_id", HLL_BITS).alias("clients"),
        )
    )
    # Replicate each day's sketch, rather than its rows, to every rolling window that includes the day.
    return (
        daily_sketches.withColumn(
            "ago",
            F.explode(
                F.when(F.col("date_mouvement").isNotNull(), F.lit(list(range(days))))
            ),
        )
        .groupBy(F.date_add("date_mouvement", "ago").alias("date_mouvement"))
        .agg(
            F.expr("sum(IF(ago = 0, entries, NULL)) AS nb_mouvements"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(IF(ago = 0, clients, NULL))) AS approx_clients_day"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(clients)) AS approx_clients_{days}d"
            ),
        )
        .filter("nb_mouvements IS NOT NULL")
    )


def estimate_arrears_quantiles(impayes: DataFrame, clients: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of unpaid amounts and days overdue per segment, excluding unknown clients."""
    measures = {
        "montant_impaye": as_amount("montant_impaye"),
        "jours_retard": as_int("jours_retard"),
    }
    items = impayes.select(
        "client_id",
        *[value.cast("double").alias(name) for name, value in measures.items()],
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        lookup_join(items, clients.select("client_id", "segment"), "client_id", "inner")
        .unpivot("segment", list(measures), "measure", "value")
        .groupBy("segment", "measure")
        .agg(
            F.count("value").alias("nb_values"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("found"),
        )
        .selectExpr("*", "explode(found) AS (percentile, approx_value)")
        .select("segment", "measure", "percentile", "nb_values", "approx_value")
    )


def find_heavy_hitter_clients(raw: DataFrame) -> DataFrame:
    """Return the cleaned client ids that account for roughly 0.5% or more of a table's raw rows."""
    client_ids = clean_columns(raw.select("client_id")).dropna()
    # Merge sketches in two stages so that no single task receives one from every input partition.
    sketches = client_ids.groupBy(
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
    ).agg(
        F.count("*").alias("nb_rows"),
        F.expr(f"approx_top_k_accumulate(client_id, {MAX_TRACKED_CLIENTS}) AS sketch"),
    )
    max_heavy_hitters = int(1 / HEAVY_HITTER_MIN_SHARE) + 1
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("nb_rows").alias("nb_rows_total"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_CLIENTS}) AS sketch"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_heavy_hitters})) AS (client_id, approx_rows)"
    return (
        merged.selectExpr(top_k_expr, "nb_rows_total")
        .filter(F.col("approx_rows") >= HEAVY_HITTER_MIN_SHARE * F.col("nb_rows_total"))
        .withColumn("is_test_client", is_test_client(F.col("client_id")))
    )


def approx_mart_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct client counts in the aging and agency marts."""
    return estimate_mart_clients(
        **load_current(spark, data_dir, "impayes", "dossiers_recouvrement")
    )


def approx_rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients with ledger activity, per day and over a rolling 30-day window."""
    return estimate_active_clients(
        **load_current(spark, data_dir, "mouvements_financiers")
    )


def approx_arrears_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrears per client segment."""
    return estimate_arrears_quantiles(
        **load_current(spark, data_dir, "impayes", "clients")
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter client ids in the raw ledger, such as very large accounts and test accounts."""
    return find_heavy_hitter_clients(
        read_archive(spark, data_dir, "mouvements_financiers")
    )
