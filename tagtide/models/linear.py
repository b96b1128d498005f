"""Linear models fitted with MLlib and returned as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

_L2_REG_PARAM = 0.01


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], target: Column, fallback: Column
) -> Column:
    """Return the least-squares estimate of ``target``, or ``fallback`` given too few examples or a constant target."""
    training = _build_training_data(examples, features, target)
    count, label_range = training.agg(
        F.count("*"), F.max("label") - F.min("label")
    ).first()
    if count <= len(features) or not label_range:
        return fallback
    return _linear_predictor(
        LinearRegression(regParam=_L2_REG_PARAM).fit(training), features
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability of ``label``, or its smoothed base rate if only one class is present."""
    training = _build_training_data(examples, features, label)
    count, positives = training.agg(F.count("*"), count_if(col("label") > 0)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(training)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _build_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
