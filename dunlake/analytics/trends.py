"""Global KPIs as of every snapshot date, computed in one pass over bronze.

Rebuilding silver for each date would scan the history once per date. Instead, each new record version produces
a delta to its client's totals, each change in client totals produces a delta to the global KPIs, and a
cumulative sum of those deltas gives the KPIs for each date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.catalog import KEYS, RISK_DAYS
from dunlake.functions.casts import GRAND_TOTAL_TYPE, as_amount, as_int
from dunlake.functions.measures import zero_if_null, percentage
from dunlake.operators.dedup import first_per_key
from dunlake.operators.frames import union_by_name
from dunlake.plans.cleaning import clean_versions, latest_first_order
from dunlake.sources.archive import read_archives

KPI_TABLES = ("clients", "factures", "paiements", "impayes", "litiges", "contrats")

# A client's contribution to each KPI, derived from its summed record contributions.
_CLIENT_KPI_EXPRESSIONS = {
    "nb_clients_total": "known",
    "montant_du_total": "IF(known > 0, billed, 0)",
    "montant_recouvre_total": "IF(known > 0, paid, 0)",
    "nb_clients_critique": "IF(critical > 0, known, 0)",
    "nb_clients_eleve": "IF(critical = 0 AND high > 0, known, 0)",
    "nb_litiges_ouverts_total": "open_disputes",
    "nb_clients_churn": "IF(contracts > 0 AND live_contracts = 0, 1, 0)",
}
_NULL_WITHOUT_CLIENTS = (
    "montant_du_total",
    "montant_recouvre_total",
    "nb_clients_critique",
    "nb_clients_eleve",
)


def _build_record_contributions() -> dict[str, dict[str, Column]]:
    days_late = as_int("jours_retard")
    return {
        "clients": {"known": F.lit(1)},
        "factures": {"billed": as_amount("montant_total")},
        "paiements": {"paid": as_amount("montant_paye")},
        "impayes": {
            "critical": (days_late > RISK_DAYS["CRITIQUE"]).cast("int"),
            "high": (days_late > RISK_DAYS["ELEVE"]).cast("int"),
        },
        "litiges": {"open_disputes": F.expr("CAST(statut_litige = 'ouvert' AS INT)")},
        "contrats": {
            "contracts": F.lit(1),
            "live_contracts": F.expr(
                "CAST(statut_contrat IN ('actif', 'suspendu') AS INT)"
            ),
        },
    }


def _compute_client_states(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each client's total record contributions as of every date on which one of its records changes."""
    contributions = _build_record_contributions()
    metrics = [
        name for table_metrics in contributions.values() for name in table_metrics
    ]
    versions = union_by_name(
        clean_versions(bronze[table]).select(
            F.lit(table).alias("table_name"),
            F.col(KEYS[table]).alias("key"),
            "client_id",
            "snapshot_date",
            "landed_at",
            "record_id",
            *[expr.alias(name) for name, expr in table_metrics.items()],
        )
        for table, table_metrics in contributions.items()
    )
    record_window = Window.partitionBy("table_name", "key").orderBy("snapshot_date")
    deltas = (
        first_per_key(
            versions, ["table_name", "key", "snapshot_date"], latest_first_order()
        )
        .withColumn("new", F.struct("client_id", *metrics))
        .withColumn("old", F.lag("new").over(record_window))
        .filter("NOT new <=> old")
        .selectExpr(
            "snapshot_date AS as_of_date",
            "explode(map(1, new, -1, old)) AS (sign, version)",
        )
        .filter("version IS NOT NULL")
        .groupBy("version.client_id", "as_of_date")
        .agg(
            *[
                F.expr(
                    f"coalesce(sum(IF(sign > 0, version.{name}, -version.{name})), 0) AS {name}"
                )
                for name in metrics
            ]
        )
    )
    running_totals = [
        f"sum({name}) OVER (PARTITION BY client_id ORDER BY as_of_date) AS {name}"
        for name in metrics
    ]
    return deltas.selectExpr("client_id", "as_of_date", *running_totals)


def compute_kpi_history(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the KPIs for each snapshot date in ``KPI_TABLES``, using the snapshots up to that date."""
    client_kpis = _compute_client_states(bronze).withColumns(
        {name: F.expr(expr) for name, expr in _CLIENT_KPI_EXPRESSIONS.items()}
    )
    deltas = client_kpis.selectExpr(
        "as_of_date",
        *[
            f"{name} - lag({name}, 1, 0) OVER (PARTITION BY client_id ORDER BY as_of_date) AS {name}"
            for name in _CLIENT_KPI_EXPRESSIONS
        ],
    )
    dates = union_by_name(
        bronze[table].selectExpr("eventdate AS as_of_date") for table in KPI_TABLES
    ).distinct()
    daily_deltas = (
        union_by_name([deltas, dates])
        .groupBy("as_of_date")
        .agg(*[F.sum(name).alias(name) for name in _CLIENT_KPI_EXPRESSIONS])
    )
    # An unpartitioned window is safe here because there is only one row per snapshot date.
    date_window = Window.orderBy("as_of_date")
    kpis = daily_deltas.withColumns(
        {
            name: zero_if_null(F.sum(name).over(date_window))
            for name in _CLIENT_KPI_EXPRESSIONS
        }
    )
    return (
        kpis.withColumns(
            {
                name: F.expr(f"IF(nb_clients_total > 0, {name}, NULL)")
                for name in _NULL_WITHOUT_CLIENTS
            }
        )
        .withColumns(
            {
                name: F.col(name).cast(GRAND_TOTAL_TYPE)
                for name in ("montant_du_total", "montant_recouvre_total")
            }
        )
        .withColumn(
            "taux_recouvrement_global",
            percentage("montant_recouvre_total", "montant_du_total"),
        )
    )


def kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dashboard's KPI trends for every archived snapshot date."""
    return compute_kpi_history(read_archives(spark, data_dir, *KPI_TABLES))
