"""Scoring with a stored TF-IDF logistic model, and accuracy metrics.

A stored model is one row of ``models`` (intercept, threshold, bucket count)
plus one weight per bucket in ``model_weights``.  The weights of one model
become one constant array of ``num_features`` doubles (``idf * coefficient``)
in the plan, and each example's margin is summed over its token buckets with
an array ``aggregate``.  Scoring therefore neither shuffles nor joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerable.functions.hashing import token_bucket, token_buckets

DEFAULT_MODEL_ID = 41002
MAX_NUM_FEATURES = 1 << 22  # the weight array in a plan stays below 32 MiB


@dataclass(frozen=True)
class StoredModel:
    model_id: int
    name: str
    intercept: float
    threshold: float
    num_features: int


def stored_model(models: DataFrame, model_id: int = DEFAULT_MODEL_ID,
                 max_features: int = MAX_NUM_FEATURES) -> StoredModel:
    """Read one model's header row; a model of more than ``max_features`` buckets is refused."""
    rows = (
        models.where(F.col("model_id") == F.lit(model_id))
        .select("model_id", "name", "intercept", "threshold", "num_features")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"model {model_id} not found exactly once")
    r = rows[0]
    if not 0 < r.num_features <= max_features:
        raise ValueError(f"model {model_id} has an unsupported bucket count {r.num_features}")
    return StoredModel(int(r.model_id), r.name, float(r.intercept), float(r.threshold), int(r.num_features))


def model_weights(weights: DataFrame, model: StoredModel) -> Column:
    """The model's weights as a constant array: element b is idf * coefficient of bucket b (0 when absent).

    They are read here, once, so a running stream keeps the weights that belong
    to the intercept and threshold it started with.
    """
    rows = (
        weights.where(F.col("model_id") == F.lit(model.model_id))
        .where((F.col("bucket") >= 0) & (F.col("bucket") < model.num_features))
        .groupBy("bucket")
        .agg(F.first(F.col("idf") * F.col("coefficient")).alias("w"))
        .where(F.col("w").isNotNull())
        .collect()
    )
    dense = [0.0] * model.num_features
    for r in rows:
        dense[r.bucket] = r.w
    # One string constant, folded into one array constant when the plan is optimised.
    return F.split(F.lit(",".join(map(repr, dense))), ",").cast("array<double>")


def weight_of(tokens: Column | str, weights: Column, num_features: int) -> Column:
    """Sum over tokens of the weight of each token's bucket."""
    buckets = token_buckets(tokens, num_features)
    return F.coalesce(F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.get(weights, b)), F.lit(0.0))


def margin_of(tokens: Column | str, weights: Column, model: StoredModel) -> Column:
    """intercept + sum over tokens of the weight of each token's bucket."""
    return F.lit(model.intercept) + weight_of(tokens, weights, model.num_features)


def score_tokens(df: DataFrame, weights: DataFrame, model: StoredModel,
                 tokens_col: str = "token_features") -> DataFrame:
    """Add margin, probability and prediction (1.0 above the threshold, else 0.0)."""
    scored = df.withColumn("margin", margin_of(tokens_col, model_weights(weights, model), model))
    return scored.withColumn("probability", probability_of(F.col("margin"))).withColumn(
        "prediction",
        F.when(F.col("probability") > F.lit(model.threshold), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def probability_of(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def strongest_buckets(df: DataFrame, weights: DataFrame, model: StoredModel, key: str, top: int = 5,
                      tokens_col: str = "token_features") -> DataFrame:
    """The ``top`` buckets that move each row's margin most, with the tokens that fell into them.

    A bucket contributes its weight times its number of tokens.  Buckets without a
    contribution are left out; ties go to the lower bucket.  ``key`` must be unique.
    """
    tokens = df.select(key, F.explode(tokens_col).alias("token"))
    buckets = (
        tokens.select(key, "token", token_bucket("token", model.num_features).alias("bucket"))
        .groupBy(key, "bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("token")).alias("words"))
    )
    weighed = buckets.withColumn("contribution", F.col("n") * F.get(model_weights(weights, model), F.col("bucket")))
    order = Window.partitionBy(key).orderBy(F.abs("contribution").desc(), "bucket")
    ranked = weighed.where(F.col("contribution") != 0).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(key, "rank", "bucket", "contribution", "words")


def correct(label: str = "outcome", prediction: str = "prediction") -> Column:
    return (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")


def accuracy(df: DataFrame, label: str = "outcome", prediction: str = "prediction") -> DataFrame:
    """One row: n and the share of rows whose prediction equals the label (null when empty)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct(label, prediction)).alias("accuracy")
    )


def accuracy_by_split(df: DataFrame, label: str = "outcome", prediction: str = "prediction",
                      split: str = "split") -> DataFrame:
    """Per split with rows: n and accuracy."""
    return df.groupBy(split).agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct(label, prediction)).alias("accuracy")
    )


def confusion_counts_by_split(df: DataFrame, label: str = "outcome",
                              prediction: str = "prediction", split: str = "split") -> DataFrame:
    """Per split with rows: true/false positives and negatives."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return df.groupBy(split).agg(
        n((y == 1) & (p == 1)).alias("tp"),
        n((y == 0) & (p == 1)).alias("fp"),
        n((y == 0) & (p == 0)).alias("tn"),
        n((y == 1) & (p == 0)).alias("fn"),
    )


def format_prediction(prediction: Column | str) -> Column:
    """The service reply: {"prediction":"1.0"} or {"prediction":"0.0"}."""
    c = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.to_json(F.struct(c.cast("double").cast("string").alias("prediction")))
