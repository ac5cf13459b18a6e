"""Linear models that are fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_pm(name: str) -> Column:
    """Log-transform a concentration column for modelling: ``ln(1 + value)``, with negatives clipped to zero."""
    return F.log1p(clip(F.col(name), 0, 1e6))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    fitted = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    )
    return LinearModel(
        float(fitted.intercept),
        dict(zip(features, map(float, fitted.coefficients.toArray()))),
    )


def fit_robust_regression(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    usual_error: float,
    reweightings: int = 1,
) -> LinearModel | None:
    """Fit least squares, then refit with Huber weights that downweight residuals larger than ``usual_error``.

    Returns None if ``train`` is empty.
    """
    if train.isEmpty():
        return None
    regression = LinearRegression(
        labelCol=label, weightCol="weight", solver="normal", regParam=1e-6
    )
    model = _fit(regression, train.withColumn("weight", F.lit(1.0)), features)
    for _ in range(reweightings):
        weight = usual_error / F.greatest(
            F.abs(F.col(label) - model.score()), F.lit(usual_error)
        )
        model = _fit(regression, train.withColumn("weight", weight), features)
    return model


def fit_balanced_classifier(
    train: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a logistic regression for the log-odds of a boolean ``label``, using balanced class weights.

    Returns None unless both classes are present.
    """
    class_counts = dict(train.groupBy(label).count().collect())
    if not (class_counts.get(True) and class_counts.get(False)):
        return None
    weight = F.when(F.col(label), class_counts[False] / class_counts[True]).otherwise(
        1.0
    )
    weighted = train.withColumns(
        {"weight": weight, "label": F.col(label).cast("double")}
    )
    return _fit(
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4),
        weighted,
        features,
    )
