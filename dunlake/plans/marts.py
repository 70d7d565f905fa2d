"""Transformations that build the seven dashboard marts from silver tables.

Fact tables are pre-aggregated per client, which makes joins one-to-one and limits data skew: a client with a third
of all invoices contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.catalog import (
    AGENCIES,
    AGING_BUCKETS,
    CONTRACT_STATUSES,
    DISPUTE_STATUSES,
    REMINDER_RESULTS,
)
from dunlake.functions.casts import GRAND_TOTAL_TYPE, TOTAL, as_amount, as_int
from dunlake.functions.measures import zero_if_null, percentage, risk_level
from dunlake.operators.frames import union_by_name

CLIENT_MART_TABLES = (
    "clients",
    "factures",
    "paiements",
    "impayes",
    "dossiers_recouvrement",
)


def _id_client() -> Column:
    # Cast the join key because separately inferred schemas may give it different types.
    return F.col("client_id").cast("string").alias("id_client")


def build_client_mart(
    clients: DataFrame,
    factures: DataFrame | None = None,
    paiements: DataFrame | None = None,
    impayes: DataFrame | None = None,
    dossiers_recouvrement: DataFrame | None = None,
) -> DataFrame:
    """Return one row per client with billed, recovered, unpaid and in-collection amounts, recovery rate and risk level.

    Fact tables are optional; omitting one omits the metrics derived from it.
    """
    metrics_by_table = (
        (
            factures,
            {
                "montant_du": F.sum(as_amount("montant_total")),
                "nb_factures": F.count("facture_id"),
                "date_echeance": F.max("date_echeance"),
            },
        ),
        (paiements, {"montant_recouvre": F.sum(as_amount("montant_paye"))}),
        (
            impayes,
            {
                "montant_impaye_total": F.sum(as_amount("montant_impaye")),
                "jours_retard_max": F.max(as_int("jours_retard")),
            },
        ),
        (
            dossiers_recouvrement,
            {
                "montant_dette_total": F.sum(as_amount("montant_total_dette")),
                "nb_dossiers": F.count("dossier_id"),
            },
        ),
    )
    mart_df = clients.select(
        _id_client(),
        F.col("nom").alias("nom_client"),
        "prenom",
        F.col("segment").alias("categorie_client"),
        F.col("statut_client").alias("statut_recouvrement"),
        "score_risque",
    )
    numeric_columns = []
    for fact_df, metrics in metrics_by_table:
        if fact_df is not None:
            per_client_df = fact_df.groupBy(_id_client()).agg(
                *[metric.alias(name) for name, metric in metrics.items()]
            )
            mart_df = mart_df.join(per_client_df, "id_client", "left")
            numeric_columns += [name for name in metrics if name != "date_echeance"]
    derived_columns = {}
    if factures is not None and paiements is not None:
        derived_columns["taux_recouvrement"] = percentage(
            "montant_recouvre", "montant_du"
        )
    if impayes is not None:
        derived_columns["niveau_risque_calcule"] = risk_level(F.col("jours_retard_max"))
    return mart_df.withColumns(
        {name: zero_if_null(name) for name in numeric_columns}
    ).withColumns(derived_columns)


def _count_by_label(
    df: DataFrame,
    key_column: str,
    total_alias: str,
    label_column: str,
    label_aliases: Mapping[str, str],
) -> DataFrame:
    count_exprs = [
        F.count_if(F.col(label_column) == label).alias(alias)
        for label, alias in label_aliases.items()
    ]
    return df.groupBy(_id_client()).agg(
        F.count(key_column).alias(total_alias), *count_exprs
    )


def build_reminder_mart(relances: DataFrame) -> DataFrame:
    """Return one row per client with reminders: counts by result and the percentage that led to payment."""
    counts_df = _count_by_label(
        relances, "relance_id", "nb_relances_total", "resultat", REMINDER_RESULTS
    )
    rate = percentage("nb_paiements_suite_relance", "nb_relances_total")
    category = (
        F.when(rate >= 50, "EFFICACE").when(rate >= 20, "MOYENNE").otherwise("FAIBLE")
    )
    return counts_df.withColumns(
        {"taux_efficacite_relance": rate, "efficacite_categorie": category}
    )


def build_dispute_mart(litiges: DataFrame) -> DataFrame:
    """Return one row per client with disputes: counts by status and whether any dispute is still active."""
    counts_df = _count_by_label(
        litiges, "litige_id", "nb_litiges_total", "statut_litige", DISPUTE_STATUSES
    )
    return counts_df.selectExpr(
        "*",
        "IF(nb_litiges_ouverts > 0 OR nb_litiges_en_cours > 0, 'OUI', 'NON') a_litige_actif",
    )


def build_contract_mart(contrats: DataFrame) -> DataFrame:
    """Return one row per client with contracts: counts by status and an overall active, suspended or churned status."""
    counts_df = _count_by_label(
        contrats, "contrat_id", "nb_contrats_total", "statut_contrat", CONTRACT_STATUSES
    )
    return counts_df.selectExpr(
        "*",
        """CASE WHEN nb_contrats_actifs > 0 THEN 'CLIENT_ACTIF'
                WHEN nb_contrats_suspendus > 0 THEN 'CLIENT_SUSPENDU'
                ELSE 'CLIENT_CHURN' END AS statut_global""",
    )


def aged_items(impayes: DataFrame) -> DataFrame:
    """Return the unpaid items that have a valid ageing bucket."""
    return impayes.filter(F.col("bucket_anciennete").isin(*AGING_BUCKETS))


def build_aging_mart(impayes: DataFrame) -> DataFrame:
    """Return one row per valid ageing bucket with its unpaid item count, total amount and distinct client count."""
    return (
        aged_items(impayes)
        .groupBy("bucket_anciennete")
        .agg(
            F.count("impaye_id").alias("nb_impayes"),
            F.sum(as_amount("montant_impaye")).alias("montant_total"),
            F.count_distinct("client_id").alias("nb_clients_concernes"),
        )
    )


def filter_assigned_cases(dossiers_recouvrement: DataFrame) -> DataFrame:
    """Return the collection cases assigned to a valid agency."""
    return dossiers_recouvrement.filter(F.col("agence_recouvrement").isin(*AGENCIES))


def build_agency_mart(
    dossiers_recouvrement: DataFrame, client_mart_df: DataFrame
) -> DataFrame:
    """Return one row per valid agency with its case count, total debt and its clients' payments from the client mart.

    A client's payments are counted once per case, so a rate can exceed 100 and agency totals do not sum to the
    portfolio total. ``analytics.recovery.allocate_recovery`` allocates the payments instead.
    """
    caseloads_df = (
        filter_assigned_cases(dossiers_recouvrement)
        .groupBy("agence_recouvrement", _id_client())
        .agg(
            F.count("*").alias("cases"),
            F.count("dossier_id").alias("identified_cases"),
            F.sum(as_amount("montant_total_dette")).alias("debt"),
        )
    )
    return (
        caseloads_df.join(
            client_mart_df.select("id_client", "montant_recouvre"), "id_client", "left"
        )
        .groupBy("agence_recouvrement")
        .agg(
            F.sum("identified_cases").alias("nb_dossiers"),
            F.sum("debt").cast(TOTAL).alias("montant_dette_total"),
            F.sum(zero_if_null("montant_recouvre") * F.col("cases"))
            .cast(GRAND_TOTAL_TYPE)
            .alias("montant_recouvre_total"),
            F.count("id_client").alias("nb_clients"),
        )
        .withColumn(
            "taux_recouvrement_agence",
            percentage("montant_recouvre_total", "montant_dette_total"),
        )
    )


def build_kpi_mart(
    client_mart_df: DataFrame, dispute_mart_df: DataFrame, contract_mart_df: DataFrame
) -> DataFrame:
    """Compute one row of global KPIs from the client, dispute and contract marts in a single aggregation."""
    combined_df = union_by_name(
        [
            client_mart_df.select(
                "id_client", "montant_du", "montant_recouvre", "niveau_risque_calcule"
            ),
            dispute_mart_df.select("nb_litiges_ouverts"),
            contract_mart_df.select("statut_global"),
        ]
    )
    return combined_df.selectExpr(
        "count(id_client) AS nb_clients_total",
        "sum(montant_du) AS montant_du_total",
        "sum(montant_recouvre) AS montant_recouvre_total",
        "sum(CAST(niveau_risque_calcule = 'CRITIQUE' AS INT)) AS nb_clients_critique",
        "sum(CAST(niveau_risque_calcule = 'ELEVE' AS INT)) AS nb_clients_eleve",
        "coalesce(sum(nb_litiges_ouverts), 0) AS nb_litiges_ouverts_total",
        "count_if(statut_global = 'CLIENT_CHURN') AS nb_clients_churn",
    ).withColumn(
        "taux_recouvrement_global",
        percentage("montant_recouvre_total", "montant_du_total"),
    )
