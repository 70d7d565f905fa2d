"""Fit Spark ML models without label leakage: no row is scored by a model trained on its label."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.casts import as_int
from dunlake.operators.frames import union_by_name
from dunlake.parallel import run_concurrently
from dunlake.storage import materialize_with_counts

N_FOLDS = 3
# Hash categorical features to avoid collecting their distinct values, which are unbounded in dirty data.
CATEGORY_HASH_BUCKETS = 128


class Learner(NamedTuple):
    """A learning algorithm. ``uninformed`` is the fallback prediction when there is no training data.

    ``fit_predict`` trains on its first argument's ``features`` and ``label``, and adds ``predicted`` to its second.
    """

    fit_predict: Callable[[DataFrame, DataFrame], DataFrame]
    uninformed: float


def _fit_predict_logistic_regression(
    training: DataFrame, scored: DataFrame
) -> DataFrame:
    # With few features, iteratively reweighted least squares needs about five passes; gradient methods need thirty.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.05)
    return (
        estimator.fit(training)
        .transform(scored)
        .withColumnRenamed("prediction", "predicted")
    )


PROBABILITY = Learner(_fit_predict_logistic_regression, uninformed=0.5)


def log_size(value: Column | str) -> Column:
    """Apply ``ln(1 + x)`` to a long-tailed amount or count, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def known_score() -> Column:
    """Parse ``score_risque`` as an integer, returning null unless it is between 0 and 100."""
    score = as_int("score_risque")
    return F.when(score.between(0, 100), score)


def score_inputs() -> list[Column]:
    """Return the risk score features: the score, imputed with the midpoint if missing, and a missing indicator."""
    return [F.coalesce(known_score(), F.lit(50)), known_score().isNull()]


def assemble_features(
    df: DataFrame,
    keep: Sequence[str],
    numbers: Sequence[Column],
    categories: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns and a ``features`` vector of non-null ``numbers`` and hashed one-hot ``categories``."""
    numeric_columns = {
        f"_number_{index}": feature.cast("double")
        for index, feature in enumerate(numbers)
    }
    hasher = FeatureHasher(
        inputCols=list(categories),
        outputCol="_categories",
        numFeatures=CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "_categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(df.withColumns(numeric_columns))
    ).select(*keep, "features")


def _predict(
    learner: Learner, training: DataFrame, training_count: int, scored: DataFrame
) -> DataFrame:
    output_columns = [
        name
        for name in scored.columns
        if name != "features" and not name.startswith("_")
    ]
    if training_count == 0:
        return scored.select(
            *output_columns, F.lit(learner.uninformed).alias("predicted")
        )
    return learner.fit_predict(training, scored).select(*output_columns, "predicted")


def predict_out_of_time(
    examples: DataFrame, train_flag_column: str, learner: Learner
) -> DataFrame:
    """Train on the earlier rows, flagged by ``train_flag_column``, and return the later rows with ``predicted``."""
    flagged = examples.withColumnRenamed(train_flag_column, "_earlier")
    dataset, counts = materialize_with_counts(flagged, earlier=F.col("_earlier"))
    return _predict(
        learner,
        dataset.filter("_earlier"),
        counts["earlier"],
        dataset.filter("NOT _earlier"),
    )


def predict_out_of_fold(
    examples: DataFrame, key: str, learner: Learner, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``predicted`` to every row, using a model trained on the other folds' rows with a non-null ``label``."""
    fold = F.col("_fold")
    train_filters = {
        str(fold_id): (fold != fold_id) & F.col("label").isNotNull()
        for fold_id in range(n_folds)
    }
    dataset, counts = materialize_with_counts(
        examples.withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(n_folds))),
        **train_filters,
    )

    def predict_fold(fold_id: str) -> DataFrame:
        return _predict(
            learner,
            dataset.filter(train_filters[fold_id]),
            counts[fold_id],
            dataset.filter(fold == int(fold_id)),
        )

    return union_by_name(
        run_concurrently(examples.sparkSession, predict_fold, train_filters).values()
    )
