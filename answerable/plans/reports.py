"""Operational reports over the landed tables: callers, labels over time, model drift, tags, daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable import workspace
from answerable.functions.times import utc_date
from answerable.operators.associations import tag_rules
from answerable.plans.common import current_questions, posts
from answerable.plans.scoring import DEFAULT_MODEL_ID, score_request_batch
from answerable.sources import requests as request_source
from answerable.sources.tables import read_table


def client_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per caller: distinct requests, invalid ones, invalid share and mean length of valid texts.

    One bulk caller sends a large share of all requests; the per-client
    aggregation combines partially on the map side, so that caller never
    lands in one task with all its rows.
    """
    parsed = request_source.parse_requests(read_table(spark, tables_dir, "predict_requests"))
    return parsed.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("invalid"),
        (F.count(F.when(~F.col("valid"), F.lit(1))) / F.count(F.lit(1))).alias("invalid_share"),
        F.avg(F.when(F.col("valid"), F.length("question"))).alias("mean_text_chars"),
    )


def tag_answer_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag and creation month of current questions: questions, answered, answered share of labelled."""
    cur = current_questions(spark, tables_dir).select("tags", "is_answered", "creation_date")
    tagged = cur.select(
        F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"),
        F.trunc(utc_date("creation_date"), "month").alias("month"),
        "is_answered",
    )
    return tagged.groupBy("tag", "month").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(F.col("is_answered"), F.lit(1))).alias("answered"),
        F.avg(F.col("is_answered").cast("double")).alias("answered_share"),
    )


def model_drift_by_week(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per ISO week of received_at: scored requests, positive rate and mean probability."""
    scored = score_request_batch(spark, tables_dir, model_id)
    return scored.groupBy(F.trunc(utc_date("received_at"), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.col("prediction")).alias("positive_rate"),
        F.avg("probability").alias("mean_probability"),
    )


def tag_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tags of current questions imply another one, and how surely."""
    return tag_rules(current_questions(spark, tables_dir))


# Theta sketches keep the smallest 2**15 hashes: 0.6% standard error, at most 256 KB, exact for smaller days.
SKETCH_SIZE = 15
DAILY_SKETCHES = "questions BINARY, day DATE"


def write_daily_sketches(snapshots: DataFrame, path: str) -> None:
    """Store one summary of the questions landed on each day of ``snapshots``, replacing only those days."""
    daily = snapshots.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.theta_sketch_agg("question_id", SKETCH_SIZE).alias("questions")
    )
    # Few small rows: one task writes them all.
    daily.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def questions_per_span(spark: SparkSession, path: str, *spans: str) -> DataFrame:
    """Estimated distinct questions per ``day``, ``month`` or other span, merged from the daily summaries alone."""
    daily = spark.read.schema(DAILY_SKETCHES).parquet(path)
    starts = F.array(*[
        F.struct(F.lit(span).alias("span"), (F.col("day") if span == "day" else F.trunc("day", span)).alias("start"))
        for span in spans
    ])
    merged = F.theta_union_agg("questions", SKETCH_SIZE)
    return daily.select("questions", F.inline(starts)).groupBy("span", "start").agg(
        F.theta_sketch_estimate(merged).cast("double").alias("questions")
    )


def daily_question_sketches(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct questions landed per day and month, from summaries of single days."""
    path = path or workspace.new_location(spark, "daily-sketches")
    write_daily_sketches(posts(spark, tables_dir), path)
    return questions_per_span(spark, path, "day", "month")


# Reference SQL (DuckDB, tables registered as views under their names).
TAG_ANSWER_RATE_BY_MONTH_SQL = """
WITH snaps AS (
  SELECT DISTINCT snapshot_id, question_id, tags, is_answered, creation_date, snapshot_at FROM posts
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY snapshot_at DESC, snapshot_id DESC) AS rn
    FROM snaps) WHERE rn = 1
)
SELECT tag, CAST(date_trunc('month', creation_date) AS DATE) AS month, count(*) AS questions,
       count(*) FILTER (WHERE is_answered) AS answered,
       avg(CAST(is_answered AS DOUBLE)) AS answered_share
FROM (SELECT unnest(list_distinct(tags)) AS tag, is_answered, creation_date FROM cur)
GROUP BY tag, month
"""
