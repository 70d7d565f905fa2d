"""Classify disputes into categories from their free text."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.models.training import Learner, predict_out_of_fold
from dunlake.plans.cleaning import load_current

# The categories that staff choose from.
CATEGORIES = ("facturation", "réseau", "règlement", "résiliation", "fraude")
# Feature hashing keeps the model size independent of the vocabulary size.
WORD_HASH_BUCKETS = 2**15
# Smoothing applies to every hash bucket, and most are empty. The default of 1 would swamp the minority classes.
SMOOTHING = 0.01


def _fit_predict_naive_bayes(training: DataFrame, scored: DataFrame) -> DataFrame:
    # NaiveBayes indexes only the labels seen in training, so map its predictions back to the original labels.
    seen_labels = sorted(training.agg(F.collect_set("label")).first()[0])
    predictions = NaiveBayes(smoothing=SMOOTHING).fit(training).transform(scored)
    return predictions.withColumn(
        "predicted", F.lit(seen_labels)[F.col("prediction").cast("int")]
    )


def suggest_categories(litiges: DataFrame) -> DataFrame:
    """Return the staff-assigned category, if valid, and the predicted category for each dispute that has text."""
    categories = F.lit(list(CATEGORIES))
    disputes = litiges.filter("litige_id IS NOT NULL AND motif IS NOT NULL").select(
        "litige_id",
        (
            F.nullif(F.array_position(categories, F.col("categorie_litige")), F.lit(0))
            - 1
        )
        .cast("int")
        .alias("label"),
        F.expr(r"regexp_extract_all(lower(motif), r'[\p{L}\p{M}\p{N}]+', 0) AS words"),
    )
    # Use binary term frequencies so that one very long text cannot outweigh a category's other examples.
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=WORD_HASH_BUCKETS,
        binary=True,
    )
    examples = hashing_tf.transform(disputes).drop("words")
    return predict_out_of_fold(
        examples, "litige_id", Learner(_fit_predict_naive_bayes, uninformed=0)
    ).select(
        "litige_id",
        F.get(categories, "label").alias("known_category"),
        F.get(categories, "predicted").alias("predicted_category"),
    )


def dispute_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each dispute, including uncategorised ones."""
    return suggest_categories(**load_current(spark, data_dir, "litiges"))
