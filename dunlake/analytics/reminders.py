"""Reminder effectiveness, measured by subsequent payments, and gaps in reminder coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.analytics.aging import items_with_open_flag
from dunlake.analytics.documents import (
    get_valid_reminders,
    get_disputed_invoices,
    parse_payments,
)
from dunlake.functions.casts import as_amount, as_int
from dunlake.operators.dedup import first_per_key
from dunlake.operators.frames import union_by_name
from dunlake.operators.joins import lookup_join, asof_join
from dunlake.plans.cleaning import load_current
from dunlake.sources.archive import read_archive

RESPONSE_DAYS = 30


def attribute_payments(
    paiements: DataFrame, relances: DataFrame, within_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Attribute each payment to the client's latest reminder in the preceding ``within_days`` days, if any."""
    payments = (
        parse_payments(paiements)
        .filter("paiement_id IS NOT NULL AND date_paiement IS NOT NULL")
        .select("paiement_id", "client_id", "date_paiement", "montant_paye")
    )
    reminders = get_valid_reminders(relances).select(
        "client_id", "date_relance", "relance_id", "type_relance"
    )
    deduped_reminders = first_per_key(
        reminders, ["client_id", "date_relance"], [F.desc("relance_id")]
    )
    attributed = asof_join(
        payments,
        deduped_reminders,
        "client_id",
        "date_paiement",
        "date_relance",
        within_days,
    )
    return attributed.withColumn(
        "delai_jours", F.datediff("date_paiement", "date_relance")
    ).drop("date_relance")


def compute_promise_outcomes(
    relances: DataFrame, paiements: DataFrame, within_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Count promises to pay, and those whose invoice gets a payment within ``within_days``, by month and channel."""
    promises = (
        get_valid_reminders(relances)
        .filter("resultat = 'promesse de paiement' AND facture_id IS NOT NULL")
        .groupBy("facture_id", "date_relance", "type_relance")
        .agg(F.count("*").alias("promises"))
    )
    payment_dates = (
        parse_payments(paiements)
        .filter("montant_paye > 0")
        .select("facture_id", "date_paiement")
    )
    payment_dates = payment_dates.dropna().distinct()
    return (
        asof_join(
            promises,
            payment_dates,
            "facture_id",
            "date_relance",
            "date_paiement",
            within_days,
            after=True,
        )
        .groupBy(F.trunc("date_relance", "month").alias("month_start"), "type_relance")
        .agg(
            F.sum("promises").alias("nb_promesses"),
            F.expr("sum(IF(date_paiement IS NULL, 0, promises)) AS nb_tenues"),
        )
        .withColumn("taux_tenue", F.expr("100 * nb_tenues / nb_promesses"))
    )


def find_neglected_items(
    items: DataFrame,
    relances: DataFrame,
    litiges: DataFrame,
    within_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Return open, undisputed ``items`` more than ``within_days`` days overdue with no reminder in that many days.

    The lookback is relative to the item's snapshot date. Items without an invoice ID never match a reminder.
    """
    invoice_status = (
        union_by_name([get_valid_reminders(relances), get_disputed_invoices(litiges)])
        .groupBy("facture_id")
        .agg(
            F.max("date_relance").alias("derniere_relance"),
            F.bool_or("disputed").alias("disputed"),
        )
    )
    overdue = (
        items.withColumns(
            {
                "montant_impaye": as_amount("montant_impaye"),
                "jours_retard": as_int("jours_retard"),
            }
        )
        .filter(f"open AND impaye_id IS NOT NULL AND jours_retard > {within_days}")
        .select(
            "impaye_id",
            "client_id",
            "facture_id",
            "montant_impaye",
            "jours_retard",
            "snapshot_date",
        )
    )
    return (
        lookup_join(overdue, invoice_status, "facture_id")
        .filter("disputed IS NULL")
        .filter(
            f"derniere_relance IS NULL OR datediff(snapshot_date, derniere_relance) > {within_days}"
        )
        .drop("snapshot_date", "disputed")
    )


def payment_reminder_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last-touch attribution of payments to reminders."""
    return attribute_payments(**load_current(spark, data_dir, "paiements", "relances"))


def promise_kept_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of promises to pay kept within 30 days, by month and channel."""
    return compute_promise_outcomes(
        **load_current(spark, data_dir, "relances", "paiements")
    )


def dunning_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collections call list: overdue, undisputed items whose invoice has had no reminder for 30 days."""
    items = items_with_open_flag(read_archive(spark, data_dir, "impayes"))
    return find_neglected_items(
        items, **load_current(spark, data_dir, "relances", "litiges")
    )
