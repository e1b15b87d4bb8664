"""Daily models in service: each logged request is scored by the newest model of its time.

``models/run_date=<day>`` under the models' folder holds each day's pipeline, and ``catalog``
says which days have one.  A rerun of a day replaces both, so a day whose pages no longer
give a model leaves none behind.

A request's model is found by comparing its day with the list of model days, one entry for
each crawl day, so requests are neither sorted nor shuffled for it.  The weights of all models
that are needed form a table of one row per day, which is broadcast, and all requests are
cleaned, tokenised and scored in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable import workspace
from answerable.functions.cleaning import clean_html
from answerable.functions.times import utc_date
from answerable.operators import features, models, scoring, splitting
from answerable.plans.common import stop_words
from answerable.plans.training import daily_examples
from answerable.sources import pages as page_source
from answerable.sources import requests as request_source
from answerable.sources import store
from answerable.sources.tables import read_table

CATALOG = "has_model BOOLEAN, run_date DATE"


def _model_path(root: str, day) -> str:
    return f"{root}/models/run_date={day}"


def fit_daily_models(pages: DataFrame, words: list[str], root: str, seed: int = splitting.DEFAULT_SEED) -> None:
    """Fit and save one TF-IDF logistic model for each run_date of ``pages``, from that day's train rows alone.

    A day whose train rows lack one of the outcomes has no model.  Texts of all days are
    parsed, split and counted in one pass, and several models are fitted at a time.
    """
    spark = pages.sparkSession
    items = page_source.explode_items(page_source.chosen_landings(page_source.parse_landings(pages)))
    examples = workspace.stored(daily_examples(items), "daily-examples")
    splits = splitting.split_exact_by_group(examples, "run_date", seed=seed)
    train = examples.join(splits.where(F.col("split") == "train"), ["run_date", "question_id"])
    counted = models.count_terms(train, words)
    outcomes = counted.rows.groupBy("run_date").agg(F.min("outcome").alias("low"), F.max("outcome").alias("high"))
    days = {r.run_date: False for r in pages.select("run_date").distinct().collect()}
    fit = sorted(r.run_date for r in outcomes.where("low < high").collect())  # at most one row for each crawl day
    models.fit_each(
        counted, "run_date", fit, lambda day, fitted: store.save_model(fitted.model, _model_path(root, day))
    )
    days |= dict.fromkeys(fit, True)
    catalog = spark.createDataFrame([(has, day) for day, has in days.items()], CATALOG)
    catalog.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
        f"{root}/catalog"
    )


def model_days(spark: SparkSession, root: str) -> list:
    """The days that have a model, one for each crawl day at most."""
    return sorted(r.run_date for r in spark.read.schema(CATALOG).parquet(f"{root}/catalog").where("has_model").collect())


def day_in_force(day: F.Column, days: list) -> F.Column:
    """The newest of ``days`` before ``day``, null when there is none."""
    known = F.array(*map(F.lit, days)).cast("array<date>")
    return F.array_max(F.filter(known, lambda d: d < day))


def served_weights(spark: SparkSession, root: str, days: list) -> DataFrame:
    """model_date, intercept and weights (idf times coefficient of each bucket) of the saved models of ``days``."""

    def read(day) -> tuple:
        *_, idf, logistic = store.load_model(_model_path(root, day), spark).stages
        weights = idf.idf.toArray() * logistic.coefficients.toArray()
        return day, float(logistic.intercept), weights.tolist()

    rows = models.several_at_once(spark, read, days)
    return spark.createDataFrame(rows, "model_date DATE, intercept DOUBLE, weights ARRAY<DOUBLE>")


def score_with_models_of(requests: DataFrame, words: list[str], root: str) -> DataFrame:
    """Replies to valid requests by the saved model in force on each one's day (null before the first model)."""
    spark = requests.sparkSession
    columns = request_source.REQUEST_COLUMNS
    valid = request_source.with_request_parts(requests).where(F.col("valid"))
    dated = valid.select(
        *columns, clean_html("question").alias("question"),
        day_in_force(utc_date("received_at"), model_days(spark, root)).alias("model_date"),
    )
    tokens = workspace.stored(
        features.finish_tokens(dated, words).select(*columns, "model_date", "token_features"), "request-tokens"
    )
    needed = sorted(r.model_date for r in tokens.select("model_date").distinct().dropna().collect())
    scored = tokens.join(F.broadcast(served_weights(spark, root, needed)), "model_date", "left")
    margin = F.col("intercept") + scoring.weight_of("token_features", F.col("weights"), features.NUM_FEATURES)
    scored = scored.withColumn("probability", scoring.probability_of(margin))
    prediction = F.when(F.col("probability") > 0.5, 1.0).when(F.col("probability").isNotNull(), 0.0)
    return scored.withColumn("prediction", prediction).select(
        *columns, "model_date", "probability", "prediction",
        F.when(F.col("prediction").isNotNull(), scoring.format_prediction("prediction")).alias("reply"),
    )


def score_with_model_in_force(spark: SparkSession, tables_dir: str, root: str | None = None,
                              replies_path: str | None = None) -> DataFrame:
    """Train a model on every crawl day, then answer each logged request with the newest one of its time."""
    root = root or workspace.new_location(spark, "daily-models")
    path = replies_path or workspace.new_location(spark, "replies")
    words = stop_words(spark, tables_dir)
    fit_daily_models(read_table(spark, tables_dir, "daily_pages"), words, root)
    requests = request_source.distinct_requests(read_table(spark, tables_dir, "predict_requests"))
    store.write_table(score_with_models_of(requests, words, root), path)
    return spark.read.parquet(path)
