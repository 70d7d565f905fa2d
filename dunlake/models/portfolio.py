"""Models built on the client mart: churn scoring, risk score imputation and debtor clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.models.training import (
    PROBABILITY,
    Learner,
    known_score,
    log_size,
    predict_out_of_fold,
    score_inputs,
    assemble_features,
)
from dunlake.plans.cleaning import load_current
from dunlake.plans.marts import (
    CLIENT_MART_TABLES,
    build_client_mart,
    build_contract_mart,
)
from dunlake.storage import materialize

N_DEBTOR_CLUSTERS = 5
DEBTOR_FEATURES = (
    "montant_du",
    "montant_recouvre",
    "montant_impaye_total",
    "jours_retard_max",
)


def _fit_predict_ridge_regression(training: DataFrame, scored: DataFrame) -> DataFrame:
    model = LinearRegression(solver="normal", regParam=0.5).fit(training)
    return model.transform(scored).withColumn(
        "predicted", F.expr("least(greatest(prediction, 0D), 100D)")
    )


def _build_payment_features() -> list[Column]:
    log_scaled_columns = (
        *DEBTOR_FEATURES,
        "montant_dette_total",
        "nb_factures",
        "nb_dossiers",
    )
    flag_and_ratio_exprs = (
        "nb_factures = 0",
        "montant_impaye_total > 0",
        "nb_dossiers > 0",
        "least(greatest(taux_recouvrement, 0), 100)",
        "least(nb_dossiers / greatest(nb_factures, 1), 1)",
        "IF(montant_du > 0, sqrt(least(greatest(double(montant_impaye_total) / double(montant_du), 0), 1)), 0)",
    )
    return [*map(log_size, log_scaled_columns), *map(F.expr, flag_and_ratio_exprs)]


def score_churn(clients: DataFrame, contracts: DataFrame) -> DataFrame:
    """Predict churn probability for each client with a contract. Features exclude contract data and account status."""
    labels = contracts.selectExpr(
        "id_client", "int(statut_global = 'CLIENT_CHURN') AS label"
    )
    numeric_features = [*score_inputs(), *_build_payment_features()]
    examples = assemble_features(
        clients.join(labels, "id_client"),
        ["id_client", "label"],
        numeric_features,
        ["categorie_client"],
    )
    return predict_out_of_fold(examples, "id_client", PROBABILITY).withColumnRenamed(
        "predicted", "probability"
    )


def impute_scores(clients: DataFrame) -> DataFrame:
    """Predict each client's risk score from segment and payment behaviour, and impute missing or invalid scores."""
    labelled = clients.withColumn("label", known_score())
    examples = assemble_features(
        labelled,
        ["id_client", "label"],
        _build_payment_features(),
        ["categorie_client"],
    )
    return predict_out_of_fold(
        examples, "id_client", Learner(_fit_predict_ridge_regression, uninformed=50.0)
    ).selectExpr(
        "id_client",
        "label AS known_score",
        "predicted AS predicted_score",
        "coalesce(double(label), predicted) AS final_score",
        "label IS NULL AS is_imputed",
    )


def cluster_debtors(
    clients: DataFrame, n_clusters: int = N_DEBTOR_CLUSTERS
) -> DataFrame:
    """Cluster debtors by k-means on standardised log ``DEBTOR_FEATURES``, with squared distances to the centroids."""
    debtors = clients.filter("montant_impaye_total > 0")
    debtors = materialize(
        debtors.select(
            "id_client", *[log_size(name).alias(name) for name in DEBTOR_FEATURES]
        )
    )
    # Rounding can give equal values a tiny standard deviation, so detect constant features by comparing min and max.
    stats_exprs = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in DEBTOR_FEATURES
    ]
    stats = dict(zip(DEBTOR_FEATURES, debtors.selectExpr(*stats_exprs).first()))
    scaled = debtors.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in stats.items()
        }
    )
    if any(stddev for _, stddev in stats.values()):
        scaled = scaled.withColumn(
            "features", array_to_vector(F.array(*DEBTOR_FEATURES))
        )
        model = KMeans(k=n_clusters, seed=1, predictionCol="cluster_number").fit(scaled)
        clustered = model.transform(scaled)
    else:
        clustered = scaled.withColumn("cluster_number", F.lit(0))
    # The model's centroids lag its final assignment by one iteration, so recompute them (one row per cluster).
    centroids = clustered.groupBy("cluster_number").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in DEBTOR_FEATURES]
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in DEBTOR_FEATURES
    )
    with_centroids = clustered.join(F.broadcast(centroids), "cluster_number")
    return with_centroids.selectExpr(
        "id_client", "cluster_number", f"{squared_distance} AS squared_distance"
    )


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each client resembles those who have churned."""
    clients = build_client_mart(**load_current(spark, data_dir, *CLIENT_MART_TABLES))
    return score_churn(
        clients, build_contract_mart(**load_current(spark, data_dir, "contrats"))
    )


def risk_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a risk score for every client, imputed where the source value is missing or out of range."""
    return impute_scores(
        build_client_mart(**load_current(spark, data_dir, *CLIENT_MART_TABLES))
    )


def debtor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment debtors by billing, recovery and arrears into five clusters, one per collection strategy."""
    return cluster_debtors(
        build_client_mart(
            **load_current(
                spark, data_dir, "clients", "factures", "paiements", "impayes"
            )
        )
    )
