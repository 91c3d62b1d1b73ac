"""Fit regression models and return them as column expressions, so that scoring is a projection.

Features must be finite, non-null numeric columns.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, exp, lit, rint, when

from tremorlake.functions.numbers import clamp
from tremorlake.scratch import checkpointed

# A small L2 penalty keeps the coefficients finite when a feature separates the classes perfectly.
_RIDGE_PENALTY = 1e-4


def clip_feature(value: Column, low: float, high: float, default: float) -> Column:
    """Clip `value` to `[low, high]`, filling missing values with `default`."""
    return coalesce(clamp(value, low, high), lit(default))


def quantize_feature(value: Column, step: float) -> Column:
    """Round `value` to the nearest multiple of `step`."""
    return rint(value / step) * step


def indicator(condition: Column) -> Column:
    """Return a binary feature that is 1 where `condition` is true and 0 otherwise."""
    return when(condition, 1.0).otherwise(0.0)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on quantized `features` and return the probability of `label`.

    Rows with identical features are pre-aggregated, so the training data is scanned once and the
    solver iterates over a table whose size is bounded by the cardinality of the features.
    """
    aggregated_df = checkpointed(
        train_df.groupBy(array(*features).alias("features")).agg(
            avg(label.cast("int")).alias("label"), count("*").alias("weight")
        )
    )
    min_label, max_label = aggregated_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    return 1 / (1 + exp(-_fit_linear_predictor(aggregated_df, features, "binomial")))


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit least squares in one pass and return the predicted `target`, or null for empty input."""
    if train_df.isEmpty():
        return lit(None).cast("double")
    examples = train_df.select(
        array(*features).alias("features"),
        target.alias("label"),
        lit(1).alias("weight"),
    )
    return _fit_linear_predictor(examples, features, "gaussian")


def _fit_linear_predictor(
    examples: DataFrame, features: Sequence[Column], family: str
) -> Column:
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
