"""Probabilities that match how often questions are answered, by isotonic regression.

The calibration is the non-decreasing function of the model's probability that comes
closest to the outcomes of the validation rows.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMALS = 6


def fit_calibration(validated: DataFrame) -> IsotonicRegressionModel:
    """Fit on rows with ``probability`` (rounded to 6 decimals) and ``outcome``; there must be some.

    Rows of equal probability are averaged first, so at most a million weighted points are fitted.
    The model adds ``calibrated``: linear between the fitted points, constant beyond them.
    """
    points = validated.groupBy("probability").agg(
        F.avg("outcome").alias("outcome"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    regression = IsotonicRegression(
        featuresCol="probability", labelCol="outcome", weightCol="weight", predictionCol="calibrated", isotonic=True
    )
    return regression.fit(points)


def squared_error(scored: DataFrame, probability: str) -> DataFrame:
    """One row: n and the mean squared distance of a probability from the outcome (the Brier score)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(probability) - F.col("outcome"), 2)).alias("squared_error")
    )
