"""Contract lifecycle analytics: renewal chains and suspension periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.catalog import REPORT_DATE
from dunlake.functions.casts import as_date
from dunlake.operators.graphs import find_chain_roots
from dunlake.plans.cleaning import load_current


def merge_suspensions(
    suspensions_ligne: DataFrame, run_date: date = REPORT_DATE
) -> DataFrame:
    """Merge overlapping or adjacent suspension intervals per contract. Missing end dates default to ``run_date``."""
    intervals = suspensions_ligne.select(
        "contrat_id",
        as_date("date_debut").alias("first_day"),
        F.coalesce(as_date("date_fin"), F.lit(run_date)).alias("last_day"),
    )
    contract_window = Window.partitionBy("contrat_id").orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        contract_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter("contrat_id IS NOT NULL AND first_day <= last_day")
        # Pre-aggregate to one row per start date, so window partition size is bounded by the number of days.
        .groupBy("contrat_id", "first_day")
        .agg(F.max("last_day").alias("last_day"), F.count("*").alias("suspensions"))
        .withColumn("after_gap", F.datediff("first_day", prev_max_end) > 1)
        .withColumn("episode", F.count_if("after_gap").over(contract_window))
        .groupBy("contrat_id", "episode")
        .agg(
            F.min("first_day").alias("date_debut"),
            F.max("last_day").alias("date_fin"),
            (F.datediff(F.max("last_day"), F.min("first_day")) + 1).alias("nb_jours"),
            F.sum("suspensions").alias("nb_suspensions"),
        )
        .drop("episode")
    )


def trace_renewals(contrats: DataFrame) -> DataFrame:
    """Return each contract's root contract, the root's start date and the number of renewals since.

    A chain is ``complete`` if the root has no predecessor, ``broken`` if the root references a missing contract,
    and a ``loop`` if a cycle leaves it without a root.
    """
    root_attributes = F.struct(
        F.expr("IF(contrat_precedent_id IS NULL, 'complete', 'broken') AS status"),
        "contrat_id",
        as_date("date_debut").alias("date_debut"),
    )
    edges = contrats.filter("contrat_id IS NOT NULL").select(
        F.col("contrat_id").alias("node"),
        F.col("contrat_precedent_id").alias("parent"),
        root_attributes.alias("label"),
    )
    return find_chain_roots(edges).selectExpr(
        "node AS contrat_id",
        "coalesce(root.status, 'loop') AS chain_status",
        "root.contrat_id AS root_contrat_id",
        "int(steps) AS nb_renewals",
        "root.date_debut AS root_date_debut",
    )


def suspension_episodes(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Report the continuous suspension periods of each contract."""
    return merge_suspensions(
        **load_current(spark, data_dir, "suspensions_ligne"), run_date=run_date
    )


def contract_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract to its root contract to measure tenure across renewals and detect cycles."""
    return trace_renewals(**load_current(spark, data_dir, "contrats"))
