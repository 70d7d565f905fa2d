"""Aging analysis of unpaid items: open balances, roll rates and exit probabilities."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.analytics.history import track_record_states
from dunlake.catalog import AGING_BUCKETS
from dunlake.functions.casts import as_amount
from dunlake.functions.measures import zero_if_null
from dunlake.operators.frames import create_local_df
from dunlake.plans.cleaning import get_current_rows
from dunlake.plans.marts import aged_items
from dunlake.sources.archive import read_archive

GONE, MISLABELLED = "sorti", "invalide"


def items_with_open_flag(raw: DataFrame) -> DataFrame:
    """Return silver unpaid items, flagged ``open`` if present in the latest snapshot and thus still outstanding."""
    latest_snapshot_day = raw.agg(F.unix_date(F.max("eventdate"))).first()[0]
    return get_current_rows(raw, "impayes").withColumn(
        "open", F.unix_date("snapshot_date") == F.lit(latest_snapshot_day)
    )


def split_open_and_vanished(raw: DataFrame) -> DataFrame:
    """Aggregate by aging bucket, separating items still in the source from those retained only in silver."""
    items = aged_items(items_with_open_flag(raw)).withColumn(
        "amount", as_amount("montant_impaye")
    )
    return items.groupBy("bucket_anciennete").agg(
        F.expr("count(impaye_id) FILTER (WHERE open) AS nb_open"),
        F.expr("count(impaye_id) FILTER (WHERE NOT open) AS nb_vanished"),
        F.expr("coalesce(sum(amount) FILTER (WHERE open), 0) AS montant_open"),
        F.expr("coalesce(sum(amount) FILTER (WHERE NOT open), 0) AS montant_vanished"),
        F.expr("count(DISTINCT IF(open, client_id, NULL)) AS nb_clients_open"),
    )


def compute_bucket_transitions(raw: DataFrame) -> DataFrame:
    """Return one transition per item and pair of consecutive snapshots, for items starting in a valid bucket."""
    next_bucket = F.col("next_state.bucket_anciennete")
    to_bucket = F.when(F.col("next_state").isNull(), GONE).when(
        next_bucket.isin(*AGING_BUCKETS), next_bucket
    )
    return (
        track_record_states(raw, "impayes", ["bucket_anciennete", "montant_impaye"])
        .select("*", "state.*")
        .transform(aged_items)
        .filter("next_day IS NOT NULL")
        .select(
            F.col("snapshot_date").alias("from_date"),
            F.col("next_day").alias("to_date"),
            F.col("bucket_anciennete").alias("from_bucket"),
            to_bucket.otherwise(MISLABELLED).alias("to_bucket"),
            as_amount("montant_impaye").alias("montant"),
        )
    )


def compute_roll_rates(transitions: DataFrame) -> DataFrame:
    """Count transitions by date and bucket pair, with each destination's share of its origin bucket."""
    origin_window = Window.partitionBy("from_date", "from_bucket")
    return (
        transitions.groupBy("from_date", "to_date", "from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("nb_impayes"),
            zero_if_null(F.sum("montant")).alias("montant"),
        )
        .withColumn(
            "roll_rate", F.col("nb_impayes") / F.sum("nb_impayes").over(origin_window)
        )
    )


def compute_exit_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute each bucket's probability of exiting before the oldest bucket, using an absorbing Markov chain.

    Transitions are aggregated in Spark. The driver collects one count per bucket pair, at most 42 for any input size.
    """
    transition_counts = (
        transitions.filter(F.col("to_bucket") != MISLABELLED)
        .groupBy("from_bucket", "to_bucket")
        .count()
        .collect()
    )
    rows = _solve_absorbing_chain(
        {
            (origin, destination): count
            for origin, destination, count in transition_counts
        }
    )
    return create_local_df(
        transitions.sparkSession,
        rows,
        "bucket_anciennete string, nb_moves bigint, exit_probability double",
    )


def _solve_absorbing_chain(
    counts: Mapping[tuple[str, str], int],
) -> list[tuple[str, int, float]]:
    *buckets, oldest_bucket = AGING_BUCKETS
    count_matrix = np.array(
        [
            [counts.get((origin, dest), 0) for dest in (*buckets, oldest_bucket, GONE)]
            for origin in buckets
        ]
    )
    transient_counts = count_matrix[:, : len(buckets)]
    exit_counts = count_matrix[:, -1]
    totals = count_matrix.sum(axis=1)
    # Buckets with no path to an exit could make the system singular; their exit probability is 0.
    can_exit = exit_counts > 0
    for _ in buckets:
        can_exit |= (transient_counts[:, can_exit] > 0).any(axis=1)
    probabilities = np.zeros(len(buckets))
    probabilities[can_exit] = np.linalg.solve(
        (np.diag(totals) - transient_counts)[np.ix_(can_exit, can_exit)],
        exit_counts[can_exit],
    )
    return list(zip(buckets, totals.tolist(), probabilities.clip(0, 1).tolist()))


def aging_open_and_vanished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the aging mart is still outstanding and how much is no longer in the source."""
    return split_open_and_vanished(read_archive(spark, data_dir, "impayes"))


def aging_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rates at which unpaid items change aging bucket or exit between consecutive snapshots."""
    return compute_roll_rates(
        compute_bucket_transitions(read_archive(spark, data_dir, "impayes"))
    )


def aging_exit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability, per bucket, that an item is settled before it is a year overdue."""
    return compute_exit_probabilities(
        compute_bucket_transitions(read_archive(spark, data_dir, "impayes"))
    )
