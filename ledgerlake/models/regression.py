"""Regression models fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 0.002
# Round weights for reproducibility, since distributed floating-point sums vary slightly between runs.
WEIGHT_DECIMALS = 6


def fit_probability(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression and return the probability of ``label``, or a smoothed rate if it is constant."""
    training_df = _build_training_data(df, features, label)
    count, min_label, max_label = _get_label_stats(training_df)
    if min_label == max_label:
        return F.lit(((min_label or 0) * count + 1) / (count + 2))
    return 1 / (1 + F.exp(-_fit_linear_predictor(training_df, features, "binomial")))


def fit_mean(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a ridge regression and return the predicted ``label``: its value if constant, or 0 if ``df`` is empty."""
    training_df = _build_training_data(df, features, label)
    _, min_label, max_label = _get_label_stats(training_df)
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _fit_linear_predictor(training_df, features, "gaussian")


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _get_label_stats(training_df: DataFrame) -> tuple[int, float | None, float | None]:
    return training_df.agg(F.count("*"), F.min("label"), F.max("label")).first()


def _fit_linear_predictor(
    training_df: DataFrame, features: Sequence[Column], family: str
) -> Column:
    training_df.persist()
    try:
        model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
            training_df
        )
    finally:
        training_df.unpersist()
    terms = (
        feature * round(float(weight), WEIGHT_DECIMALS)
        for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))
