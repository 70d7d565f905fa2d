"""Reminder success and late payment models, trained on historical data and scored out of time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.analytics.documents import (
    get_valid_reminders,
    parse_invoices,
    parse_payments,
)
from dunlake.models.training import (
    PROBABILITY,
    log_size,
    predict_out_of_time,
    score_inputs,
    assemble_features,
)
from dunlake.operators.joins import lookup_join
from dunlake.plans.cleaning import load_current
from dunlake.storage import materialize


def _with_client_profile(df: DataFrame, clients: DataFrame) -> DataFrame:
    return lookup_join(
        df, clients.select("client_id", "segment", "score_risque"), "client_id"
    )


def score_reminders(
    relances: DataFrame, clients: DataFrame, score_from: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict payment probability for reminders sent on or after ``score_from``, by channel and client profile."""
    reminders = get_valid_reminders(relances).select(
        "relance_id",
        "client_id",
        "type_relance",
        F.expr("int(resultat <=> 'paiement effectue') AS label"),
        (F.col("date_relance") < score_from).alias("earlier"),
    )
    examples = assemble_features(
        _with_client_profile(reminders, clients),
        keep=["relance_id", "label", "earlier"],
        numbers=score_inputs(),
        categories=["type_relance", "segment"],
    )
    return predict_out_of_time(examples, "earlier", PROBABILITY).withColumnRenamed(
        "predicted", "probability"
    )


def label_late_invoices(
    factures: DataFrame, paiements: DataFrame, due_before: date
) -> DataFrame:
    """Return invoices due before ``due_before``, with ``label`` 1 if they were not fully paid by their due date."""
    invoices = (
        parse_invoices(factures)
        .filter(
            F.expr("facture_id IS NOT NULL AND montant_total > 0")
            & (F.col("date_echeance") < due_before)
        )
        .select(
            "facture_id", "client_id", "montant_total", "date_emission", "date_echeance"
        )
    )
    payments = (
        parse_payments(paiements)
        .groupBy("facture_id", "date_paiement")
        .agg(F.sum("montant_paye").alias("paid"))
    )
    paid_on_time = (
        "coalesce(sum(paid) FILTER (WHERE date_paiement <= date_echeance), 0)"
    )
    joined = invoices.join(payments, "facture_id", "left")
    return joined.groupBy(*invoices.columns).agg(
        F.expr(f"int({paid_on_time} < montant_total) AS label")
    )


def with_payment_history(invoices: DataFrame) -> DataFrame:
    """Add ``past_invoices`` and ``past_late``, counting the client's invoices issued and due before each issue date."""
    # Emit two events per invoice: a point-in-time lookup on its issue date, and its outcome once that is known.
    events = invoices.filter("date_emission IS NOT NULL").selectExpr(
        "client_id",
        "stack(2, date_emission, NULL, greatest(date_emission, date_echeance), label) AS (date_emission, outcome)",
    )
    history_window = (
        Window.partitionBy("client_id")
        .orderBy("date_emission")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = events.groupBy("client_id", "date_emission").agg(
        F.sum(F.count("outcome")).over(history_window).alias("past_invoices"),
        F.sum(F.sum("outcome")).over(history_window).alias("past_late"),
    )
    return lookup_join(invoices, history, ["client_id", "date_emission"]).fillna(
        0, ["past_invoices", "past_late"]
    )


def score_invoices(
    factures: DataFrame,
    paiements: DataFrame,
    clients: DataFrame,
    score_from: date = date(2025, 3, 1),
    due_before: date = date(2025, 6, 1),
) -> DataFrame:
    """Predict late payment probability for invoices due on or after ``score_from``, as of their issue date."""
    invoices = with_payment_history(
        materialize(label_late_invoices(factures, paiements, due_before))
    )
    numeric_features = [
        *score_inputs(),
        log_size("montant_total"),
        log_size(F.datediff("date_echeance", "date_emission")),
        F.col("date_emission").isNull(),
        log_size("past_invoices"),
        # Log odds of past late payment, with additive smoothing of two late and two on-time invoices.
        F.expr("ln((past_late + 2) / (past_invoices - past_late + 2))"),
    ]
    enriched = _with_client_profile(invoices, clients).withColumn(
        "earlier", F.col("date_echeance") < score_from
    )
    examples = assemble_features(
        enriched, ["facture_id", "label", "earlier"], numeric_features, ["segment"]
    )
    return predict_out_of_time(examples, "earlier", PROBABILITY).withColumnRenamed(
        "predicted", "probability"
    )


def reminder_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent reminder leads to payment."""
    return score_reminders(**load_current(spark, data_dir, "relances", "clients"))


def late_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent invoice is not fully paid by its due date."""
    return score_invoices(
        **load_current(spark, data_dir, "factures", "paiements", "clients")
    )
