"""Tests for held-out model accuracy on the sample tables, data leakage, and small or edge-case inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlake.crosscheck import SqlRegistry
from dunlake.models import anomalies, collection, disputes, portfolio
from dunlake.models.training import PROBABILITY, predict_out_of_fold, assemble_features
from dunlake.plans.marts import build_client_mart
from tests.support import data_folder, rows_of, silver


def run_on_sample(spark, query):
    return query(spark, data_folder("sf0.1")).toArrow().to_pandas()


def area_under_curve(scored_pdf):
    num_positives = scored_pdf.label.sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.label == 1].sum()
    return (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(scored_pdf) - num_positives)
    )


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (collection.reminder_success_model, 0.62),
        (collection.late_payment_model, 0.60),
        (portfolio.churn_model, 0.64),
    ],
)
def test_probabilities_meet_min_auc_and_are_calibrated(spark, query, least_area):
    scored_pdf = run_on_sample(spark, query)
    assert (
        scored_pdf.iloc[:, 0].is_unique and scored_pdf.probability.between(0, 1).all()
    )
    assert area_under_curve(scored_pdf) >= least_area
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.label.mean(), abs=0.05
    )


def test_risk_score_imputation_beats_mean_baseline(spark):
    scored_pdf = run_on_sample(spark, portfolio.risk_score_imputation)
    labeled_pdf = scored_pdf[~scored_pdf.is_imputed]
    assert (
        np.sqrt(((labeled_pdf.known_score - labeled_pdf.predicted_score) ** 2).mean())
        <= 0.9 * labeled_pdf.known_score.std()
    )
    assert scored_pdf.final_score.equals(
        scored_pdf.known_score.fillna(scored_pdf.predicted_score)
    )
    assert scored_pdf.predicted_score.between(0, 100).all()


def test_dispute_classifier_meets_min_accuracy(spark):
    labeled_pdf = run_on_sample(spark, disputes.dispute_category_model).dropna(
        subset="known_category"
    )
    assert (labeled_pdf.known_category == labeled_pdf.predicted_category).mean() >= 0.85


@pytest.mark.parametrize(
    "query",
    [
        collection.reminder_success_model,
        collection.late_payment_model,
        portfolio.churn_model,
        portfolio.risk_score_imputation,
        portfolio.debtor_clusters,
        disputes.dispute_category_model,
        anomalies.ledger_anomaly_scores,
    ],
)
def test_all_edge_case_rows_are_scored(spark, odd_archive, query):
    scored_pdf = (
        query(spark, odd_archive)
        .drop("known_score", "known_category", "date_mouvement")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(scored_pdf) > 0
        and scored_pdf.iloc[:, 0].is_unique
        and scored_pdf.notna().all(axis=None)
    )


def test_out_of_fold_prediction_has_no_label_leakage(spark):
    def score_first_row(label):
        df = spark.range(60).selectExpr(
            "id", f"IF(id = 0, {label}, int(id % 3 = 1)) AS label", "string(id) AS tag"
        )
        features_df = assemble_features(df, ["id", "label"], [F.col("id")], ["tag"])
        return (
            predict_out_of_fold(features_df, "id", PROBABILITY)
            .where("id = 0")
            .first()
            .predicted
        )

    assert score_first_row(0) == pytest.approx(score_first_row(1))


@pytest.mark.parametrize("earlier_results", [[], ["refus"], ["paiement effectue"] * 3])
def test_reminders_are_scored_with_little_or_no_training_data(spark, earlier_results):
    training_rows = [
        [f"R{i}", "1", result, "sms", "2025-01-01"]
        for i, result in enumerate(earlier_results)
    ]
    reminders_df = silver(
        spark,
        "relances",
        *training_rows,
        ["later", "unknown", None, None, "2025-04-01"],
    )
    [(key, label, probability)] = rows_of(
        collection.score_reminders(reminders_df, silver(spark, "clients"))
    )
    assert (key, label) == ("later", 0) and 0 <= probability <= 1


def test_payment_history_uses_only_outcomes_known_before_issue_date(spark):
    invoices_df = silver(
        spark,
        "factures",
        ["F1", "1", "10", "2025-01-10", "2025-01-01"],
        ["F2", "1", "10", "2025-01-20", "2025-01-10"],
        ["F3", "1", "10", "2025-01-05", "2025-01-21"],
    )
    payments_df = silver(
        spark,
        "paiements",
        ["P1", "1", "10", "2025-01-10", None, "F1"],
        [None, "1", "10", "2025-01-21", None, "F2"],
    )
    history_df = collection.with_payment_history(
        collection.label_late_invoices(invoices_df, payments_df, date(2025, 6, 1))
    )
    actual = rows_of(history_df, "facture_id", "label", "past_invoices", "past_late")
    assert actual == [("F1", 0, 0, 0), ("F2", 1, 0, 0), ("F3", 1, 2, 1)]


def test_long_text_is_not_truncated_and_unseen_categories_do_not_shift_labels(spark):
    keywords = {"réseau": "panne signal", "fraude": "usurpation vol"}
    labeled_rows = [
        [f"{category}{i}", "1", None, category, f"le {keywords[category]}"]
        for category in keywords
        for i in range(12)
    ]
    disputes_df = silver(
        spark,
        "litiges",
        *labeled_rows,
        ["long", "1", None, None, "le " * 50_000 + "USURPATION"],
    )
    actual = dict(
        rows_of(
            disputes.suggest_categories(disputes_df), "litige_id", "predicted_category"
        )
    )
    assert actual == {row[0]: row[3] for row in labeled_rows} | {"long": "fraude"}


def test_identical_debtors_form_one_cluster(spark):
    unpaid_df = silver(
        spark, "impayes", *[[f"I{client}", client, "0.1", "3"] for client in "123"]
    )
    mart_df = build_client_mart(
        silver(spark, "clients", *"123"),
        silver(spark, "factures"),
        silver(spark, "paiements"),
        unpaid_df,
    )
    assert rows_of(portfolio.cluster_debtors(mart_df)) == [
        (client, 0, 0.0) for client in "123"
    ]


def test_amount_anomalies_are_detected_per_client(spark):
    normal_rows = [
        [f"{client}{i}", client, base_amount + i, "débit", None, None, "F1"]
        for client, base_amount in (("small", 20.0), ("large", 5000.0))
        for i in range(25)
    ]
    entries_df = silver(
        spark,
        "mouvements_financiers",
        *normal_rows,
        ["odd", "small", 5000.0, "débit", None, None, "F1"],
    )
    scored_df = anomalies.score_entries(entries_df)
    assert rows_of(scored_df.where("is_unusual"), "mouvement_id", "review_rank") == [
        ("odd", 1)
    ]
    assert sorted(rank for (rank,) in rows_of(scored_df, "review_rank")) == list(
        range(1, 52)
    )
