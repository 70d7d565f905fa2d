"""Account statements and reconciliation checks built from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.analytics.documents import typed_entries, parse_invoices, parse_payments
from dunlake.catalog import CREDIT, DEBIT
from dunlake.functions.casts import TOTAL
from dunlake.operators.frames import union_by_name
from dunlake.operators.running import OrderedSlices
from dunlake.parallel import estimate_task_count
from dunlake.plans.cleaning import load_current
from dunlake.sources import archive
from dunlake.storage import materialize_with_shuffle_partitions, parquet_sizes


def build_account_statements(mouvements_financiers: DataFrame) -> DataFrame:
    """Compute each client's running balance and its running maximum after every debit and credit."""
    signed_amount_expr = f"CASE type_mouvement WHEN '{DEBIT}' THEN montant WHEN '{CREDIT}' THEN -montant END AS montant_signe"
    entries = typed_entries(mouvements_financiers).selectExpr(
        "mouvement_id", "client_id", "date_mouvement", signed_amount_expr
    )
    return (
        OrderedSlices(
            entries.dropna(), ["client_id"], ["date_mouvement", "mouvement_id"]
        )
        .add_balance("montant_signe", balance="solde", peak="solde_max")
        .rows.withColumns(
            {name: F.col(name).cast(TOTAL) for name in ("solde", "solde_max")}
        )
    )


def reconcile(
    factures: DataFrame, paiements: DataFrame, mouvements_financiers: DataFrame
) -> DataFrame:
    """Find invoices and payments not posted exactly once for the right amount, and postings with no source document."""
    postings = typed_entries(mouvements_financiers).selectExpr(
        f"CASE type_mouvement WHEN '{DEBIT}' THEN 'facture' WHEN '{CREDIT}' THEN 'paiement' END AS type_piece",
        "piece_id",
        "montant AS posted",
        "true AS is_posting",
    )
    invoices = parse_invoices(factures).selectExpr(
        "'facture' AS type_piece", "facture_id AS piece_id", "montant_total AS due"
    )
    payments = parse_payments(paiements).selectExpr(
        "'paiement' AS type_piece", "paiement_id AS piece_id", "montant_paye AS due"
    )
    document_totals = (
        union_by_name([postings, invoices, payments])
        .filter("type_piece IS NOT NULL AND piece_id IS NOT NULL")
        .groupBy("type_piece", "piece_id")
        .agg(
            F.count("*").alias("nb_rows"),
            F.count("is_posting").alias("nb_postings"),
            F.max("due").alias("montant_document"),
            F.sum("posted").alias("montant_posted"),
        )
    )
    break_type_expr = """CASE
        WHEN nb_postings = 0 THEN 'not_posted'
        WHEN nb_postings = nb_rows THEN 'no_document'
        WHEN nb_postings > 1 THEN 'posted_repeatedly'
        WHEN montant_document IS NULL OR montant_posted IS NULL THEN 'unreadable_amount'
        WHEN montant_document != montant_posted THEN 'amount_differs'
        END AS break_type"""
    metric_cols = ["nb_postings", "montant_document", "montant_posted"]
    breaks = document_totals.selectExpr(
        "type_piece", "piece_id", break_type_expr, *metric_cols
    ).filter("break_type IS NOT NULL")
    # Each task holds aggregation state for all of its documents, so scale the task count with the input size.
    num_tasks = estimate_task_count(
        breaks.sparkSession, sum(parquet_sizes(breaks)), archive.SPLIT_BYTES
    )
    return (
        materialize_with_shuffle_partitions(breaks, num_tasks) if num_tasks else breaks
    )


def ledger_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account statement for every client."""
    return build_account_statements(
        **load_current(spark, data_dir, "mouvements_financiers")
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices and payments against the ledger and report every break."""
    return reconcile(
        **load_current(
            spark, data_dir, "factures", "paiements", "mouvements_financiers"
        )
    )
