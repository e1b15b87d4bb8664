"""Declared schemas of the landed tables and a reader for a folder of them.

Every table is read with its schema declared, so no job infers types from
the data and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

API_PAGES = (
    "fetch_id BIGINT, run_id BIGINT, run_date DATE, site STRING, tag STRING, "
    "to_date BIGINT, page INT, pagesize INT, fetched_at TIMESTAMP, "
    "http_status INT, url STRING, payload STRING"
)

POSTS = (
    "snapshot_id BIGINT, question_id BIGINT, site STRING, title STRING, body STRING, "
    "tags ARRAY<STRING>, is_answered BOOLEAN, answer_count INT, score INT, "
    "view_count BIGINT, owner STRUCT<user_id: BIGINT, display_name: STRING, reputation: INT>, "
    "creation_date TIMESTAMP, last_activity_date TIMESTAMP, snapshot_at TIMESTAMP, "
    "ingested_at TIMESTAMP"
)

POST_VECTORS = "question_id BIGINT, encoder STRING, embedded_at TIMESTAMP, vector ARRAY<FLOAT>"

PREDICT_REQUESTS = (
    "request_id BIGINT, client_id STRING, received_at TIMESTAMP, logged_at TIMESTAMP, "
    "payload STRING"
)

STOP_WORDS = "word STRING, lang STRING"

MODELS = (
    "model_id BIGINT, name STRING, kind STRING, trained_at TIMESTAMP, num_features INT, "
    "min_doc_freq INT, reg_param DOUBLE, intercept DOUBLE, threshold DOUBLE, train_rows BIGINT"
)

MODEL_WEIGHTS = "model_id BIGINT, bucket INT, idf DOUBLE, coefficient DOUBLE"

SCHEMAS = {
    "api_pages": API_PAGES,
    "daily_pages": API_PAGES,
    "posts": POSTS,
    "post_vectors": POST_VECTORS,
    "predict_requests": PREDICT_REQUESTS,
    "stop_words": STOP_WORDS,
    "models": MODELS,
    "model_weights": MODEL_WEIGHTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stop_word_list(spark: SparkSession, tables_dir: str, lang: str | None = None) -> list[str]:
    """The stop-word reference list (all languages unless ``lang`` is given)."""
    words = read_table(spark, tables_dir, "stop_words")
    if lang is not None:
        words = words.where(F.col("lang") == F.lit(lang))
    rows = words.select("word").distinct().collect()
    return [r.word for r in rows if r.word is not None]
