"""Debt recovery metrics: collection speed and agency performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.analytics.documents import parse_invoices, parse_payments
from dunlake.analytics.history import track_record_states
from dunlake.catalog import AGENCIES
from dunlake.functions.casts import GRAND_TOTAL_TYPE, TOTAL, as_amount
from dunlake.functions.measures import zero_if_null
from dunlake.operators.frames import union_by_name
from dunlake.plans.cleaning import load_current
from dunlake.plans.marts import build_client_mart
from dunlake.sources.archive import read_archive

OTHER_AGENCY = "AUTRE"
CURVE_MONTHS = 12


def allocate_recovery(
    dossiers_recouvrement: DataFrame, clients: DataFrame
) -> DataFrame:
    """Allocate each client's payments to agencies in proportion to case debt, then aggregate by agency."""
    agency = F.col("agence_recouvrement")
    caseloads = (
        dossiers_recouvrement.select(
            F.col("client_id").alias("id_client"),
            F.when(agency.isin(*AGENCIES), agency)
            .otherwise(OTHER_AGENCY)
            .alias("agence_recouvrement"),
            as_amount("montant_total_dette").alias("debt"),
        )
        .filter("debt > 0")
        .groupBy("id_client", "agence_recouvrement")
        .agg(F.count("*").alias("cases"), F.sum("debt").alias("debt"))
        .withColumn(
            "weight",
            F.expr("double(debt) / double(sum(debt) OVER (PARTITION BY id_client))"),
        )
    )
    return (
        caseloads.join(
            clients.select("id_client", "montant_recouvre"), "id_client", "left"
        )
        .groupBy("agence_recouvrement")
        .agg(
            F.sum("cases").alias("nb_dossiers"),
            F.sum("debt").cast(TOTAL).alias("montant_dette_total"),
            F.sum(zero_if_null("montant_recouvre") * F.col("weight")).alias(
                "montant_alloue"
            ),
        )
    )


def compute_agency_transfers(bronze_df: DataFrame) -> DataFrame:
    """Count the cases transferred between valid agencies from one snapshot date to the next, and sum their debt."""
    return (
        track_record_states(
            bronze_df,
            "dossiers_recouvrement",
            ["agence_recouvrement", "montant_total_dette"],
        )
        .selectExpr(
            "next_day AS eventdate",
            "state.agence_recouvrement AS from_agence",
            "next_state.agence_recouvrement AS to_agence",
            "next_state.montant_total_dette",
        )
        .filter(
            F.col("from_agence").isin(*AGENCIES) & F.col("to_agence").isin(*AGENCIES)
        )
        .filter("from_agence != to_agence")
        .groupBy("eventdate", "from_agence", "to_agence")
        .agg(
            F.count("*").alias("nb_dossiers"),
            zero_if_null(F.sum(as_amount("montant_total_dette"))).alias(
                "montant_dette"
            ),
        )
    )


def compute_recovery_curves(
    factures: DataFrame, paiements: DataFrame, months: int = CURVE_MONTHS
) -> DataFrame:
    """Compute cumulative collections for each monthly invoice cohort at ages 0 to ``months`` months."""
    invoices = (
        parse_invoices(factures)
        .filter(
            "facture_id IS NOT NULL AND date_emission IS NOT NULL AND montant_total > 0"
        )
        .selectExpr(
            "facture_id",
            "montant_total",
            "trunc(date_emission, 'month') AS cohort_month",
        )
    )
    monthly_payments = (
        parse_payments(paiements)
        .filter(
            "facture_id IS NOT NULL AND date_paiement IS NOT NULL AND montant_paye > 0"
        )
        .groupBy("facture_id", F.trunc("date_paiement", "month").alias("paid_month"))
        .agg(F.sum("montant_paye").alias("paid"))
        .withColumn(
            "nth",
            F.row_number().over(Window.partitionBy("facture_id").orderBy("paid_month")),
        )
    )
    # The join yields one row per invoice and payment month; count only the first to avoid double counting.
    cumulative_exprs = [
        f"coalesce(sum(paid) FILTER (WHERE age <= {age}), 0)"
        for age in range(months + 1)
    ]
    cohorts = (
        invoices.join(monthly_payments, "facture_id", "left")
        .selectExpr(
            "*",
            "coalesce(nth, 1) = 1 AS counts",
            "int(months_between(paid_month, cohort_month)) AS age",
        )
        .groupBy("cohort_month")
        .agg(
            F.expr("count_if(counts) AS nb_factures"),
            F.expr("sum(montant_total) FILTER (WHERE counts) AS montant_facture"),
            F.expr(f"array({', '.join(cumulative_exprs)}) AS curve"),
        )
    )
    return cohorts.selectExpr(
        "*", "posexplode(curve) AS (age_months, montant_cumule)"
    ).selectExpr(
        "cohort_month",
        "age_months",
        "nb_factures",
        "montant_facture",
        "montant_cumule",
        "double(montant_cumule) / double(montant_facture) AS part_recouvree",
    )


def compute_monthly_receivables(
    clients: DataFrame, factures: DataFrame, paiements: DataFrame
) -> DataFrame:
    """Compute billing, collections, outstanding balance and days sales outstanding (DSO) by segment and month."""
    invoices = parse_invoices(factures).withColumnsRenamed(
        {"date_emission": "day", "montant_total": "montant_facture"}
    )
    payments = parse_payments(paiements).withColumnRenamed("date_paiement", "day")
    sum_exprs = [
        zero_if_null(F.sum(name)).cast(TOTAL).alias(name)
        for name in ("montant_facture", "montant_paye")
    ]
    balance = F.expr(
        "sum(montant_facture - montant_paye) OVER (PARTITION BY segment ORDER BY month_start)"
    )
    dso_expr = "double(encours) / double(montant_facture) * day(last_day(month_start))"
    return (
        union_by_name([invoices, payments])
        .filter(
            "day IS NOT NULL AND coalesce(montant_facture, montant_paye) IS NOT NULL"
        )
        .groupBy("client_id", F.trunc("day", "month").alias("month_start"))
        .agg(*sum_exprs)
        .join(clients.select("client_id", "segment"), "client_id")
        .groupBy("segment", "month_start")
        .agg(*sum_exprs)
        .withColumn("encours", balance.cast(GRAND_TOTAL_TYPE))
        .withColumn("dso", F.expr(f"IF(montant_facture > 0, {dso_expr}, NULL)"))
    )


def agency_recovery_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovery per agency, counting each payment once so that agency totals are additive."""
    cases, clients, paiements = load_current(
        spark, data_dir, "dossiers_recouvrement", "clients", "paiements"
    ).values()
    return allocate_recovery(cases, build_client_mart(clients, paiements=paiements))


def agency_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transferred cases, which the agency mart attributes entirely to their current agency."""
    return compute_agency_transfers(
        read_archive(spark, data_dir, "dossiers_recouvrement")
    )


def vintage_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative recovery rate of each monthly invoice cohort after 0 to 12 months."""
    return compute_recovery_curves(
        **load_current(spark, data_dir, "factures", "paiements")
    )


def monthly_receivables_dso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly receivables and days sales outstanding per client segment."""
    return compute_monthly_receivables(
        **load_current(spark, data_dir, "clients", "factures", "paiements")
    )
