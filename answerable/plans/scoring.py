"""Jobs that score examples, questions and logged requests with a stored model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable import workspace
from answerable.functions.cleaning import clean_html
from answerable.operators import scoring
from answerable.operators.snapshots import question_text
from answerable.plans.common import current_questions, training_examples, with_tokens
from answerable.sources import requests as request_source
from answerable.sources import store
from answerable.sources.tables import read_table

DEFAULT_MODEL_ID = scoring.DEFAULT_MODEL_ID


def _model(spark: SparkSession, tables_dir: str, model_id: int):
    return scoring.stored_model(read_table(spark, tables_dir, "models"), model_id)


def _weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_weights")


def score_text(df: DataFrame, spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID,
               text_col: str = "question") -> DataFrame:
    """Add token chain, margin, probability and prediction to rows of text."""
    model = _model(spark, tables_dir, model_id)
    tokens = with_tokens(df, spark, tables_dir, text_col)
    return scoring.score_tokens(tokens, _weights(spark, tables_dir), model)


def predict_with_weights(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every training example scored with a stored model."""
    scored = score_text(training_examples(spark, tables_dir), spark, tables_dir, model_id)
    return scored.select("question_id", "split", "outcome", "margin", "probability", "prediction")


def accuracy(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """n and accuracy of the stored model over all examples."""
    return scoring.accuracy(predict_with_weights(spark, tables_dir, model_id))


def accuracy_by_split(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """n and accuracy of the stored model per split."""
    return scoring.accuracy_by_split(predict_with_weights(spark, tables_dir, model_id))


def confusion_counts_by_split(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """True and false positives and negatives per split."""
    return scoring.confusion_counts_by_split(predict_with_weights(spark, tables_dir, model_id))


def misclassified_examples(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Examples the stored model gets wrong, with their text."""
    scored = score_text(training_examples(spark, tables_dir), spark, tables_dir, model_id)
    wrong = scored.where(F.col("prediction") != F.col("outcome").cast("double"))
    return wrong.select("question_id", "split", "outcome", "probability", "question")


def score_unlabelled_questions(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Current questions without an answered flag, scored."""
    cur = current_questions(spark, tables_dir).where(F.col("is_answered").isNull())
    rows = cur.select("question_id", question_text("title", "body").alias("question"))
    return score_text(rows, spark, tables_dir, model_id).select("question_id", "probability", "prediction")


def write_metrics_job(spark: SparkSession, tables_dir: str, metrics_path: str,
                      model_ids: list[int] | None = None) -> str:
    """Accuracy per split of each stored model, written partitioned by model name.

    Each model's partition is replaced on its own, so rewriting one model
    keeps the others'.
    """
    models = read_table(spark, tables_dir, "models").select("model_id").distinct()
    ids = model_ids or sorted(r.model_id for r in models.toLocalIterator())
    examples = training_examples(spark, tables_dir)
    tokens = with_tokens(examples, spark, tables_dir).select("split", "outcome", "token_features")
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for model_id in ids:
            model = _model(spark, tables_dir, model_id)
            scored = scoring.score_tokens(tokens, _weights(spark, tables_dir), model)
            metrics = scoring.accuracy_by_split(scored).withColumn("model", F.lit(model.name))
            store.write_metrics(metrics, metrics_path)
    finally:
        tokens.unpersist()
    return metrics_path


def write_metrics(spark: SparkSession, tables_dir: str, metrics_path: str | None = None) -> DataFrame:
    """The written metrics table, read back."""
    path = metrics_path or workspace.new_location(spark, "metrics")
    write_metrics_job(spark, tables_dir, path)
    return store.read_metrics(spark, path).select("model", "split", "n", "accuracy")


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text to classify in each logged request."""
    return request_source.parse_requests(read_table(spark, tables_dir, "predict_requests"))


def quarantine_bad_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be scored, with a reason."""
    return request_source.quarantine_bad_requests(read_table(spark, tables_dir, "predict_requests"))


def score_requests(requests: DataFrame, spark: SparkSession, tables_dir: str,
                   model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Score valid requests: clean the whole text, score it, render the reply.

    Works on batch and streaming inputs alike (no aggregation, no ordering).
    """
    parts = request_source.with_request_parts(requests).where(F.col("valid"))
    rows = parts.select(*request_source.REQUEST_COLUMNS, clean_html("question").alias("question"))
    scored = score_text(rows, spark, tables_dir, model_id)
    return scored.select(
        *request_source.REQUEST_COLUMNS, "probability", "prediction",
        scoring.format_prediction("prediction").alias("reply"),
    )


def score_request_batch(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Replies to every valid logged request (each request once)."""
    requests = request_source.distinct_requests(read_table(spark, tables_dir, "predict_requests"))
    return score_requests(requests, spark, tables_dir, model_id)


def explain_predictions(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID,
                        top: int = 5) -> DataFrame:
    """The words that moved each request's score most: above 0 towards an answer, below 0 against one."""
    requests = request_source.parse_requests(read_table(spark, tables_dir, "predict_requests")).where("valid")
    tokens = with_tokens(requests.select("request_id", clean_html("question").alias("question")), spark, tables_dir)
    model = _model(spark, tables_dir, model_id)
    return scoring.strongest_buckets(tokens, _weights(spark, tables_dir), model, "request_id", top)


def score_request_batch_job(spark: SparkSession, tables_dir: str, replies_path: str, quarantine_path: str,
                            model_id: int = DEFAULT_MODEL_ID) -> tuple[str, str]:
    """Write replies and quarantined requests to their own tables."""
    store.write_table(score_request_batch(spark, tables_dir, model_id), replies_path)
    store.write_table(quarantine_bad_requests(spark, tables_dir), quarantine_path)
    return replies_path, quarantine_path


def format_prediction(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """The JSON reply text of each scored request."""
    return score_request_batch(spark, tables_dir, model_id).select("request_id", "reply")


def score_requests_with_model(model, requests: DataFrame) -> DataFrame:
    """Score valid requests with a fitted text-to-prediction ``PipelineModel``.

    The model is loaded once by the caller (``store.load_model``) and applied
    to the whole table or stream; the whole request text is cleaned first.
    """
    from pyspark.ml.functions import vector_to_array

    parts = request_source.with_request_parts(requests).where(F.col("valid"))
    rows = parts.select(*request_source.REQUEST_COLUMNS, clean_html("question").alias("question"))
    scored = model.transform(rows)
    return scored.select(
        *request_source.REQUEST_COLUMNS,
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
        scoring.format_prediction("prediction").alias("reply"),
    )
