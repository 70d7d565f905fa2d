"""Detect ledger entries whose amounts are anomalous for their client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.analytics.documents import typed_entries
from dunlake.catalog import CREDIT, DEBIT
from dunlake.operators.joins import lookup_join
from dunlake.operators.running import OrderedSlices, running_sum
from dunlake.plans.cleaning import load_current
from dunlake.storage import materialize

# Pseudo-count that shrinks each client's variance towards the portfolio's, so two equal invoices do not make it zero.
PRIOR_WEIGHT = 2
# Floor on the standard deviation of log amounts (about 10%), so small changes to a fixed subscription are not flagged.
MIN_SPREAD = 0.1
ANOMALY_THRESHOLD = 3


def score_entries(mouvements_financiers: DataFrame) -> DataFrame:
    """Score and rank every ledger entry that has an ID and an amount; ``review_rank`` 1 is the most anomalous.

    An entry is compared with its client's other entries of the same ``kind``: invoice, payment, fee or goodwill.
    ``anomaly_score`` is the absolute z-score of its log amount, and ``usual_amount`` is the baseline mean converted
    back to an amount. The baseline is leave-one-out, so an outlier cannot mask itself. Clients with no history
    fall back to the portfolio baseline.
    """
    kind_expr = f"""CASE type_mouvement
        WHEN '{DEBIT}' THEN IF(piece_id IS NULL, 'fee', 'invoice')
        WHEN '{CREDIT}' THEN IF(piece_id IS NULL, 'goodwill', 'payment')
        ELSE 'unknown' END AS kind"""
    entries = materialize(
        typed_entries(mouvements_financiers)
        .filter("mouvement_id IS NOT NULL AND montant IS NOT NULL")
        .selectExpr(
            "mouvement_id",
            "client_id",
            "date_mouvement",
            kind_expr,
            "montant",
            "log1p(montant) AS size",
        )
    )
    client_stats = entries.groupBy("client_id", "kind").agg(
        F.expr("count(*) - 1 AS others"),
        F.sum("size").alias("total"),
        F.expr("sum(size * size) AS squares"),
    )
    # At most five rows, one per kind, so this is safe to broadcast.
    portfolio_stats = entries.groupBy("kind").agg(
        F.avg("size").alias("prior_mean"), F.var_pop("size").alias("prior_variance")
    )
    sum_squared_deviations = (
        "greatest(squares - size * size - others * expected * expected, 0)"
    )
    variance = f"({sum_squared_deviations} + {PRIOR_WEIGHT} * prior_variance) / (others + {PRIOR_WEIGHT})"
    output_columns = ["mouvement_id", "client_id", "date_mouvement", "kind", "montant"]
    scored = (
        lookup_join(entries, client_stats, ["client_id", "kind"])
        .join(F.broadcast(portfolio_stats), "kind")
        .withColumn(
            "expected", F.expr("coalesce(try_divide(total - size, others), prior_mean)")
        )
        .selectExpr(
            *output_columns,
            "round(expm1(expected), 2) AS usual_amount",
            f"round(abs(size - expected) / greatest(sqrt({variance}), {MIN_SPREAD}), 4) AS anomaly_score",
        )
        .withColumn("is_unusual", F.col("anomaly_score") >= ANOMALY_THRESHOLD)
    )
    return (
        OrderedSlices(scored, [], [F.desc("anomaly_score"), "mouvement_id"])
        .add(review_rank=running_sum(F.lit(1)))
        .rows
    )


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ledger entries by how anomalous their amount is for their client."""
    return score_entries(**load_current(spark, data_dir, "mouvements_financiers"))
