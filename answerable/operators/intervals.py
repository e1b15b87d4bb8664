"""How far a measured accuracy can be trusted, by the bootstrap.

Drawing ``n`` rows with replacement from a split where ``k`` of ``n`` predictions are
right gives a binomial number of right ones, whatever the rows are.  The interval that
endless resampling would approach is therefore read off the binomial distribution: one
aggregation finds ``n`` and ``k``, and no sample is drawn.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEVEL = 0.95


def log_factorials(numbers: np.ndarray) -> np.ndarray:
    """Natural logarithm of n! by Stirling's series from 20 on, which is exact to rounding there."""
    small = np.array([math.lgamma(i + 1) for i in range(20)])
    x = np.maximum(numbers, 20).astype(np.float64)
    series = x * np.log(x) - x + 0.5 * np.log(2 * np.pi * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return np.where(numbers < 20, small[np.minimum(numbers, 19)], series)


def resampled_interval(right: int, n: int, level: float = LEVEL) -> tuple[float, float]:
    """The quantiles that leave (1 - level) / 2 of the resampled accuracies on either side."""
    if right in (0, n):
        return right / n, right / n
    share = right / n
    # Ten standard deviations to either side hold all but a negligible part.
    reach = 10 * math.sqrt(n * share * (1 - share)) + 10
    counts = np.arange(max(0, int(right - reach)), min(n, int(right + reach)) + 1)
    ways = log_factorials(np.array([n])) - log_factorials(counts) - log_factorials(n - counts)
    chance = np.exp(ways + counts * math.log(share) + (n - counts) * math.log1p(-share))
    reached = np.cumsum(chance) / chance.sum()
    low, high = np.searchsorted(reached, [(1 - level) / 2, (1 + level) / 2])
    return float(counts[low] / n), float(counts[high] / n)


@F.pandas_udf(T.StructType().add("low", "double").add("high", "double"))
def _intervals(right: pd.Series, n: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([resampled_interval(int(a), int(b)) for a, b in zip(right, n)], columns=["low", "high"])


def accuracy_intervals(scored: DataFrame, keys: list[str], right: str = "right") -> DataFrame:
    """Per group: n, accuracy and the bounds ``low`` and ``high`` of its 95% bootstrap interval.

    ``right`` is a boolean column.
    """
    counts = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(right)).alias("k"))
    return counts.withColumn("bounds", _intervals("k", "n")).select(
        *keys, "n", (F.col("k") / F.col("n")).alias("accuracy"), "bounds.low", "bounds.high"
    )
