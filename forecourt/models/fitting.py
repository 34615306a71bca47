"""Helpers for fitting MLlib models on column expressions and evaluating them against a baseline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, count, exp, lit, when

log = logging.getLogger(__name__)

RIDGE_PENALTY = 1e-6
# MLlib requires maxIter. This value leaves the tolerance as the only stopping criterion.
NO_ITERATION_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class Backtest:
    """Out-of-sample predictions, with per-row loss expressions for the model and a baseline."""

    predictions: DataFrame
    metric: str
    model_loss: Column
    baseline_loss: Column

    def scores(self) -> DataFrame:
        """Return a single row with the mean loss of the model and of the baseline."""
        losses = self.predictions.select(
            self.model_loss.alias("model"), self.baseline_loss.alias("baseline")
        )
        return losses.agg(
            lit(self.metric).alias("metric"),
            count("*").alias("n_rows"),
            *(
                avg(name).cast("double").alias(f"{name}_error")
                for name in losses.columns
            ),
        )


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so that one mistyped price cannot dominate a fit."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _fit(
    estimator, train: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit the estimator and return its linear predictor as a column, so scoring needs no UDF.

    Null features are imputed with 0. Returns a literal 0 if the training set is empty.
    """
    if train.isEmpty():
        return lit(0.0)
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    examples = train.select(
        array_to_vector(array(*values)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(examples)
    log.info(
        "%s converged after %d iterations", estimator, model.summary.totalIterations
    )
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), values)
    )
    return sum(terms, lit(model.intercept))


def fit_linear(train: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a least-squares regression of ``label`` in one pass and return the prediction column."""
    return _fit(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        train,
        features,
        label,
    )


def fit_logistic(train: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true."""
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, maxIter=NO_ITERATION_LIMIT, tol=1e-4, family="binomial"
    )
    return 1 / (1 + exp(-_fit(estimator, train, features, label)))
