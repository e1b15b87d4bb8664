"""Checks of stored encoder vectors, and questions that are alike by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.operators.similarity import most_similar
from answerable.plans.common import current_questions
from answerable.sources import store
from answerable.sources.tables import read_table

VECTOR_DIM = 32
UNIT_TOLERANCE = 1e-3


def vector_problem(vector: str = "vector", dim: int = VECTOR_DIM, tolerance: float = UNIT_TOLERANCE):
    """First reason a vector is unusable: missing, wrong_length, not_finite, not_unit (else null)."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.size(v) != F.lit(dim), F.lit("wrong_length"))
        .when(~finite, F.lit("not_finite"))
        .when(F.abs(norm - F.lit(1.0)) > F.lit(tolerance), F.lit("not_unit"))
    )


def validate_post_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoder vectors a classifier cannot use, with the first reason that applies."""
    vectors = read_table(spark, tables_dir, "post_vectors")
    checked = vectors.select("question_id", "encoder", vector_problem().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def validate_post_vectors_job(spark: SparkSession, tables_dir: str, quarantine_path: str) -> str:
    """Write unusable vectors to a quarantine table."""
    store.write_table(validate_post_vectors(spark, tables_dir), quarantine_path)
    return quarantine_path


def similar_answered_questions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each unanswered question, the ``k`` answered ones whose vectors of the same encoder are closest.

    Questions without a usable vector, or without an answered flag, take no part.
    """
    usable = read_table(spark, tables_dir, "post_vectors").where(vector_problem().isNull())
    answered = current_questions(spark, tables_dir).select("question_id", "is_answered")
    rows = answered.join(usable, "question_id").select(
        F.col("question_id").alias("id"), F.col("encoder").alias("group"), "vector", "is_answered"
    )
    found = most_similar(rows.where(~F.col("is_answered")), rows.where("is_answered"), k)
    return found.select(
        F.col("query_id").alias("question_id"), "rank", F.col("id").alias("similar_question_id"), "similarity"
    )
