"""Logistic regression that is fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
)

log = logging.getLogger(__name__)

_SCORE_BINS = 1000

# Gaussian prior: one standard deviation of a feature is expected to shift the log odds by about 0.5. Unlike
# a fixed penalty, a prior regularises small samples without biasing large ones.
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, weight: Column | None = None
) -> LogisticModel:
    """Fit a logistic regression for the boolean `label` column.

    If either class is missing, log a warning and return an intercept-only model of the smoothed base rate.
    """
    class_counts = dict(df.groupBy(label).count().collect())
    if len(class_counts) < 2:
        log.warning(
            "cannot learn %s from the outcomes %s; does the cutoff suit the data?",
            label,
            class_counts,
        )
        return LogisticModel(
            math.log(
                (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
            ),
            {},
        )
    penalty = _PRIOR_PRECISION / sum(class_counts.values())
    weight = lit(1.0) if weight is None else weight
    train_df = df.select(
        *features, col(label).cast("double").alias("label"), weight.alias("weight")
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=penalty, weightCol="weight", tol=1e-4).fit(
        assembled_df
    )
    return LogisticModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def probability_standard_error(
    model: LogisticModel, train_df: DataFrame, weight: Column
) -> Column:
    """Return the standard error of `model.probability()`, given the model's training data and sample weights.

    Applies the delta method to a sandwich covariance estimate, which needs only two sums per pair of features.
    """
    if not model.weights:
        return lit(0.5)
    terms = ["1", *model.weights]
    products = [f"{left} * {right}" for left in terms for right in terms]
    derivative = model.probability() * (1 - model.probability())
    sum_exprs = [
        f"sum({factor} * {product})"
        for factor in ("once", "twice")
        for product in products
    ]
    weighted_df = train_df.withColumns(
        {"once": derivative * weight, "twice": derivative * weight**2}
    )
    information, score_covariance = np.reshape(
        weighted_df.selectExpr(*sum_exprs).first(), (2, len(terms), len(terms))
    )

    inverse = np.linalg.pinv(information, rcond=1e-10, hermitian=True)
    covariance = inverse @ score_covariance @ inverse
    variance = expr(
        " + ".join(
            f"{value:.16e} * {product}"
            for value, product in zip(covariance.flat, products)
        )
    )
    return derivative * sqrt(greatest(variance, lit(0.0)))


def evaluate_predictions(predictions: DataFrame, label: str) -> DataFrame:
    """Evaluate `probability` against `label`, returning one row with the count, rates, Brier score and ROC AUC.

    AUC is approximated from a score histogram to avoid sorting the predictions. `base_rate_only` flags a model
    that predicts a constant score, as happens when there is too little training data.
    """
    probability = col("probability")
    is_positive = col(label)
    bins = predictions.groupBy(floor(probability * _SCORE_BINS).alias("bin")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum(probability).alias("predicted"),
        F.sum((probability - is_positive.cast("int")) ** 2).alias("squared_error"),
        F.min(probability).alias("lowest"),
        F.max(probability).alias("highest"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    total = positives + negatives
    return bins.withColumn("wins", col("positives") * negatives_below).agg(
        coalesce(total, lit(0)).alias("cases"),
        try_divide(positives, total).alias("observed_rate"),
        try_divide(F.sum("predicted"), total).alias("predicted_rate"),
        try_divide(F.sum("squared_error"), total).alias("brier_score"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        (F.min("lowest") == F.max("highest")).alias("base_rate_only"),
    )
