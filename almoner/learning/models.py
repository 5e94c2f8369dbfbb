"""Shared utilities for model training and scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.2

_COEFFICIENT_DIGITS = 5


def is_holdout(id_col: str) -> Column:
    """Return whether a record is in the holdout set. The split hashes the id, so it is deterministic."""
    return F.xxhash64(id_col, F.lit("held out")) / 2.0**64 + 0.5 < HOLDOUT_FRACTION


def quantise(value: Column) -> Column:
    """Round to a multiple of 1/1024 so that floating-point sums are exact and independent of row order."""
    return F.rint(value * 1024) / 1024


def fit_class_scores(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> list[Column]:
    """Fit a logistic regression to labels 0, 1, ... and return each class's logit as a column expression.

    Partial sums reach the optimiser in a non-deterministic order, which adds floating-point noise to the fit.
    The coefficients are rounded so that the same training rows always give the same scores.
    """
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, tol=1e-4, maxIter=50
    )
    model = estimator.fit(
        assembled_df.select("features", label.cast("double").alias("label"))
    )

    def to_rounded_literal(value: float) -> Column:
        return F.lit(round(float(value), _COEFFICIENT_DIGITS))

    return [
        sum(
            (
                to_rounded_literal(weight) * F.col(name)
                for name, weight in zip(feature_cols, weights)
            ),
            to_rounded_literal(intercept),
        )
        for weights, intercept in zip(
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
    ]
