"""Source system catalog: table schemas, business keys and the categorical values used by the marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Default as-of date for reports.
REPORT_DATE = date(2025, 8, 1)

# Business columns of each source table, with tables in ingestion order. The first column is the business key.
COLUMNS = {
    "clients": (
        "client_id",
        "nom",
        "prenom",
        "segment",
        "statut_client",
        "score_risque",
        "email",
        "telephone",
    ),
    "factures": (
        "facture_id",
        "client_id",
        "montant_total",
        "date_echeance",
        "date_emission",
        "contrat_id",
    ),
    "paiements": (
        "paiement_id",
        "client_id",
        "montant_paye",
        "date_paiement",
        "mode_paiement",
        "facture_id",
    ),
    "contrats": (
        "contrat_id",
        "client_id",
        "statut_contrat",
        "type_contrat",
        "date_debut",
        "contrat_precedent_id",
    ),
    "impayes": (
        "impaye_id",
        "client_id",
        "montant_impaye",
        "jours_retard",
        "bucket_anciennete",
        "facture_id",
    ),
    "relances": (
        "relance_id",
        "client_id",
        "resultat",
        "type_relance",
        "date_relance",
        "facture_id",
    ),
    "dossiers_recouvrement": (
        "dossier_id",
        "client_id",
        "montant_total_dette",
        "agence_recouvrement",
        "etat_dossier",
        "date_ouverture",
    ),
    "litiges": (
        "litige_id",
        "client_id",
        "statut_litige",
        "categorie_litige",
        "motif",
        "facture_id",
    ),
    "suspensions_ligne": (
        "suspension_id",
        "client_id",
        "contrat_id",
        "date_debut",
        "date_fin",
    ),
    "echeanciers": (
        "echeancier_id",
        "client_id",
        "dossier_id",
        "montant",
        "nb_echeances",
        "date_debut",
    ),
    "mouvements_financiers": (
        "mouvement_id",
        "client_id",
        "montant",
        "type_mouvement",
        "date_mouvement",
        "libelle",
        "piece_id",
    ),
}
TABLES = tuple(COLUMNS)
KEYS = {table: columns[0] for table, columns in COLUMNS.items()}

# The only business column that the source sends as a number; all others are strings.
NUMERIC_COLUMNS = {("mouvements_financiers", "montant")}

# Value of the `source` audit column in silver.
SOURCE_SYSTEM = "api_externe"

# Client IDs that the source uses for its test accounts.
TEST_CLIENT_IDS = ("999999", "9999999")

# Values accepted by the marts, in their cleaned form.
AGING_BUCKETS = (
    "0-30 jours",
    "31-60 jours",
    "61-90 jours",
    "91-180 jours",
    "181-365 jours",
    "365+ jours",
)
AGENCIES = ("Interne", "RecouvreTout", "Agence Alpha", "DebtCollect Pro")

# Inclusive upper bound, in days overdue, of each aging bucket except the last.
AGING_LIMITS = (30, 60, 90, 180, 365)

# Mappings from categorical value to the mart column that holds its count.
REMINDER_RESULTS = {
    "paiement effectue": "nb_paiements_suite_relance",
    "promesse de paiement": "nb_promesses",
    "sans suite": "nb_sans_suite",
    "refus": "nb_refus",
}
DISPUTE_STATUSES = {
    "ouvert": "nb_litiges_ouverts",
    "en cours": "nb_litiges_en_cours",
    "clôturé": "nb_litiges_clotures",
}
CONTRACT_STATUSES = {
    "actif": "nb_contrats_actifs",
    "résilié": "nb_contrats_resilies",
    "suspendu": "nb_contrats_suspendus",
}

# A dispute in one of these states is still active.
ACTIVE_DISPUTE = ("ouvert", "en cours")

# Days-overdue threshold to exceed for each risk level, most severe first. Clients that exceed none are healthy.
RISK_DAYS = {"CRITIQUE": 360, "ELEVE": 180, "MOYEN": 90, "FAIBLE": 30}
HEALTHY = "SAIN"

# Ledger entry types.
DEBIT, CREDIT = "débit", "crédit"


def get_record_schema(table: str) -> StructType:
    """Return the schema of a source table's declared business columns, or an empty schema for an unknown table."""
    return StructType(
        [
            StructField(
                name, DoubleType() if (table, name) in NUMERIC_COLUMNS else StringType()
            )
            for name in COLUMNS.get(table, ())
        ]
    )
