"""Regularised linear models over hashed features.

Feature hashing keeps the model size fixed regardless of route or airline cardinality, avoids a
vocabulary join, and lets unseen or missing values contribute nothing to a prediction.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.sources.scratch import materialize, scratch_folder

NUM_HASHED_FEATURES = 1 << 16
# Regularisation strength in rows: shrinks the weights of rare values and weakens as data grows.
PRIOR_ROWS = 3.0
_SOLVER_PARAMS = {"maxIter": 40, "tol": 1e-5, "standardization": False}


def categorical_feature(*columns: Column | str) -> Column:
    """Build a categorical feature with one category per combination of column values."""
    return F.concat_ws("|", *columns)


class ModelDataset(NamedTuple):
    """Hashed `features`, with `label` for training and the `shown` output columns for scoring."""

    training: DataFrame
    scored: DataFrame
    shown: Sequence[str]


def build_model_dataset(
    df: DataFrame,
    output_cols: Sequence[str],
    features: Mapping[str, Column],
    label: Column,
    is_training: Column,
) -> ModelDataset:
    """Hash the features and split on `is_training` into training and held-out scoring sets."""
    feature_cols = {f"_feature_{name}": expr for name, expr in features.items()}
    model_cols = {**feature_cols, "label": label.cast("double"), "_trains": is_training}
    materialized = materialize(
        df.withColumns(model_cols).select(*output_cols, *model_cols)
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    hashed = hasher.transform(materialized)
    return ModelDataset(
        hashed.where("_trains").select("label", "features"),
        hashed.where("_trains IS NOT TRUE").select(*output_cols, "features"),
        output_cols,
    )


def fit_predict_regression(dataset: ModelDataset) -> DataFrame:
    """Fit a linear regression and return the scoring set with a `prediction` column.

    The result is empty if there are no training rows.
    """
    count = dataset.training.count()
    if count == 0:
        return _empty_predictions(dataset)
    model = _fit(
        LinearRegression(regParam=PRIOR_ROWS / count, **_SOLVER_PARAMS),
        dataset.training,
    )
    return model.transform(dataset.scored).select(*dataset.shown, "prediction")


def fit_predict_classification(dataset: ModelDataset) -> DataFrame:
    """Fit a logistic regression and return the scoring set with a `prediction` column.

    `prediction` is the positive-class probability. The result is empty unless the training set
    contains both classes.
    """
    count, positives = dataset.training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return _empty_predictions(dataset)
    model = _fit(
        LogisticRegression(regParam=PRIOR_ROWS / count, **_SOLVER_PARAMS),
        dataset.training,
    )
    # Save and reload to drop the model's session reference, which can break task serialisation.
    spark = dataset.scored.sparkSession
    model_dir = scratch_folder(spark, "model")
    model.write().session(spark).save(model_dir)
    model = LogisticRegressionModel.read().session(spark).load(model_dir)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(dataset.scored).select(
        *dataset.shown, probability.alias("prediction")
    )


def _fit(estimator: Estimator, training: DataFrame) -> Model:
    """Fit on cached data to avoid rehashing features on each of the estimator's three passes."""
    try:
        return estimator.fit(training.persist())
    finally:
        training.unpersist()


def _empty_predictions(dataset: ModelDataset) -> DataFrame:
    null_prediction = F.lit(None).cast("double").alias("prediction")
    return dataset.scored.select(*dataset.shown, null_prediction).where("false")
