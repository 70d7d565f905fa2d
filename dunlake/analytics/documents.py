"""Cast amounts and dates in silver tables, preserving column names. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlake.catalog import ACTIVE_DISPUTE
from dunlake.functions.casts import AMOUNT_TYPE, as_amount, as_date


def parse_invoices(factures: DataFrame) -> DataFrame:
    """Parse each invoice's amount, issue date and due date."""
    return factures.withColumns(
        {
            "montant_total": as_amount("montant_total"),
            "date_emission": as_date("date_emission"),
            "date_echeance": as_date("date_echeance"),
        }
    )


def parse_payments(paiements: DataFrame) -> DataFrame:
    """Parse each payment's amount and date."""
    return paiements.withColumns(
        {
            "montant_paye": as_amount("montant_paye"),
            "date_paiement": as_date("date_paiement"),
        }
    )


def get_valid_reminders(relances: DataFrame) -> DataFrame:
    """Return reminders with a non-null id and a valid date."""
    parsed = relances.withColumn("date_relance", as_date("date_relance"))
    return parsed.filter("relance_id IS NOT NULL AND date_relance IS NOT NULL")


def get_disputed_invoices(litiges: DataFrame) -> DataFrame:
    """Return the ``facture_id`` of each active dispute, with ``disputed`` set to true."""
    return litiges.filter(F.col("statut_litige").isin(*ACTIVE_DISPUTE)).selectExpr(
        "facture_id", "true AS disputed"
    )


def typed_entries(mouvements_financiers: DataFrame) -> DataFrame:
    """Parse each ledger entry's date and cast its amount to a decimal with cent precision."""
    return mouvements_financiers.withColumns(
        {
            "montant": F.col("montant").try_cast(AMOUNT_TYPE),
            "date_mouvement": as_date("date_mouvement"),
        }
    )
