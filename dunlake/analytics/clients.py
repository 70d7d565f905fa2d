"""Client reports for the dashboard and for collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.casts import GRAND_TOTAL_TYPE, as_amount
from dunlake.functions.measures import zero_if_null, percentage
from dunlake.operators.graphs import connected_components
from dunlake.operators.joins import lookup_join, sparse_lookup_join
from dunlake.operators.running import OrderedSlices, running_sum
from dunlake.plans.cleaning import load_current
from dunlake.plans.marts import (
    build_client_mart,
    build_contract_mart,
    build_dispute_mart,
    build_reminder_mart,
)
from dunlake.storage import materialize

WORK_LIST_LENGTH = 20


def combine_marts(
    clients: DataFrame, reminders: DataFrame, disputes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Left join summary columns from the reminder, dispute and contract marts onto the client mart."""
    summary_cols = [
        "categorie_client",
        "montant_impaye_total",
        "taux_recouvrement",
        "niveau_risque_calcule",
    ]
    return (
        clients.select("id_client", *summary_cols)
        .join(
            reminders.select("id_client", "nb_relances_total", "efficacite_categorie"),
            "id_client",
            "left",
        )
        .join(
            disputes.select("id_client", "nb_litiges_total", "a_litige_actif"),
            "id_client",
            "left",
        )
        .join(
            contracts.select("id_client", "nb_contrats_total", "statut_global"),
            "id_client",
            "left",
        )
        .fillna(
            {
                "nb_relances_total": 0,
                "nb_litiges_total": 0,
                "nb_contrats_total": 0,
                "a_litige_actif": "NON",
            }
        )
    )


def compute_subtotals(clients: DataFrame) -> DataFrame:
    """Cube the client mart by segment and risk level; ``grouped_by`` identifies each row's grouping set."""
    amount_cols = ("montant_du", "montant_recouvre", "montant_impaye_total")
    cube = clients.cube("categorie_client", "niveau_risque_calcule").agg(
        F.expr(
            "array('both', 'segment', 'risk', 'total')[CAST(grouping_id() AS INT)] AS grouped_by"
        ),
        F.count("*").alias("nb_clients"),
        *[F.sum(name).alias(name) for name in amount_cols],
    )
    recovery_rate = percentage("montant_recouvre", "montant_du").alias(
        "taux_recouvrement"
    )
    return cube.select(
        "grouped_by",
        "categorie_client",
        "niveau_risque_calcule",
        "nb_clients",
        *amount_cols,
        recovery_rate,
    )


def get_top_debtors(
    clients: DataFrame, disputes: DataFrame, top_n: int = WORK_LIST_LENGTH
) -> DataFrame:
    """Return the ``top_n`` largest debtors per segment. Each task keeps only its local top rows before the shuffle."""
    rank_window = Window.partitionBy("categorie_client").orderBy(
        F.desc("montant_impaye_total"), "id_client"
    )
    metric_cols = ["montant_impaye_total", "jours_retard_max", "niveau_risque_calcule"]
    return (
        clients.filter("montant_impaye_total > 0")
        .withColumn("rang", F.row_number().over(rank_window))
        .filter(F.col("rang") <= top_n)
        .join(disputes.select("id_client", "a_litige_actif"), "id_client", "left")
        .selectExpr(
            "categorie_client",
            "rang",
            "id_client",
            *metric_cols,
            "coalesce(a_litige_actif, 'NON') a_litige_actif",
        )
    )


def compute_concentration_curve(clients: DataFrame) -> DataFrame:
    """Rank debtors by descending debt, with the cumulative share of debt and of debtors at each rank."""
    debtors = clients.filter("montant_impaye_total > 0").select(
        "id_client", "montant_impaye_total"
    )
    slices = OrderedSlices(debtors, [], [F.desc("montant_impaye_total"), "id_client"])
    num_debtors, total_debt = slices.rows.agg(
        F.count("*"), F.sum("montant_impaye_total").cast("double")
    ).first()
    ranked = slices.add(
        rang=running_sum(F.lit(1)), montant_cumule=running_sum("montant_impaye_total")
    ).rows
    return ranked.select(
        "id_client",
        "rang",
        "montant_impaye_total",
        F.col("montant_cumule").cast(GRAND_TOTAL_TYPE),
        (F.col("montant_cumule").cast("double") / total_debt).alias("part_montant"),
        (F.col("rang") / num_debtors).alias("part_clients"),
    )


def cluster_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster accounts linked by a shared ``email`` or ``telephone``, and sum ``unpaid`` per cluster.

    To avoid generating account pairs, each shared email or telephone number is represented by its lowest client
    id. Only accounts that link two such representatives contribute edges to the connected components search.
    """
    accounts = materialize(accounts)
    linked = accounts
    for contact_col in ("email", "telephone"):
        contact_groups = accounts.groupBy(contact_col).agg(
            F.min("client_id").alias(f"by_{contact_col}"), F.count("*").alias("users")
        )
        linked = materialize(
            sparse_lookup_join(
                linked, contact_groups.filter("users > 1").drop("users"), contact_col
            ).drop(contact_col)
        )
    components = connected_components(
        linked.selectExpr("by_email AS a", "by_telephone AS b")
    )
    members = lookup_join(
        linked.withColumn("node", F.coalesce("by_email", "by_telephone", "client_id")),
        components,
        "node",
    )
    members = members.selectExpr(
        "client_id", "coalesce(component, node) AS cluster_id", "unpaid"
    )
    totals = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.sum("unpaid").alias("cluster_impaye")
    )
    return lookup_join(members.drop("unpaid"), totals, "cluster_id")


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's single client view."""
    return combine_marts(
        build_client_mart(
            **load_current(
                spark, data_dir, "clients", "factures", "paiements", "impayes"
            )
        ),
        build_reminder_mart(**load_current(spark, data_dir, "relances")),
        build_dispute_mart(**load_current(spark, data_dir, "litiges")),
        build_contract_mart(**load_current(spark, data_dir, "contrats")),
    )


def segment_risk_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovery metrics for drill-down by segment and risk level."""
    return compute_subtotals(
        build_client_mart(
            **load_current(
                spark, data_dir, "clients", "factures", "paiements", "impayes"
            )
        )
    )


def top_debtors_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collectors' worklist: the 20 largest debtors per segment, with their dispute flag."""
    clients = build_client_mart(**load_current(spark, data_dir, "clients", "impayes"))
    return get_top_debtors(
        clients, build_dispute_mart(**load_current(spark, data_dir, "litiges"))
    )


def debt_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of outstanding debt owed by the largest debtors."""
    return compute_concentration_curve(
        build_client_mart(**load_current(spark, data_dir, "clients", "impayes"))
    )


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person or agent, and report their combined debt."""
    clients, impayes = load_current(spark, data_dir, "clients", "impayes").values()
    unpaid = impayes.groupBy("client_id").agg(
        F.sum(as_amount("montant_impaye")).alias("unpaid")
    )
    accounts = clients.join(unpaid, "client_id", "left")
    return cluster_linked_accounts(
        accounts.select(
            "client_id", "email", "telephone", zero_if_null("unpaid").alias("unpaid")
        )
    )
