"""Logistic regression trained on named feature expressions and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with named feature weights and an intercept."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    def log_odds(self) -> Column:
        """Return the linear predictor for each row."""
        terms = (
            self.features[name].cast("double") * w for name, w in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return 1 / (1 + exp(-self.log_odds()))


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    reg_param: float = 1e-3,
) -> LogisticModel:
    """Fit by iteratively reweighted least squares, which needs only a few passes over the data.

    Features must not be null. Constant features are dropped because they would make the normal
    equations singular. If either class is absent or no features remain, return an intercept-only
    model that predicts the smoothed positive rate.
    """
    values = array(*(value.cast("double") for value in features.values())).alias(
        "values"
    )
    examples = df.select(values, label.cast("double").alias("label")).persist()
    feature_cols = {name: col("values")[index] for index, name in enumerate(features)}
    try:
        total, positives, *has_variance = examples.agg(
            count("*"),
            count_if(col("label") == 1),
            *(F.min(column) < F.max(column) for column in feature_cols.values()),
        ).first()
        feature_cols = dict(compress(feature_cols.items(), has_variance))
        if positives in (0, total) or not feature_cols:
            return LogisticModel(
                features, {}, math.log((positives + 1) / (total - positives + 1))
            )
        vectors = examples.withColumn(
            "features", array_to_vector(array(*feature_cols.values()))
        )
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-3
        )
        model = regression.fit(vectors)
    finally:
        examples.unpersist()
    weights = dict(zip(feature_cols, map(float, model.coefficients), strict=True))
    return LogisticModel(features, weights, float(model.intercept))
