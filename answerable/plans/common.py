"""Shared building blocks of the jobs: the inputs every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.operators import features
from answerable.operators.snapshots import build_examples, newest_snapshots, select_training_questions
from answerable.operators.splitting import split_exact
from answerable.sources.tables import read_table, stop_word_list


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def current_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot of every question."""
    return newest_snapshots(posts(spark, tables_dir))


def examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples of every current question, without the training filters."""
    return build_examples(current_questions(spark, tables_dir))


def training_examples(spark: SparkSession, tables_dir: str, test_ratio: float = 0.1,
                      val_ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Labelled machine-learning questions with their split (question_id, question, outcome, split)."""
    selected = select_training_questions(current_questions(spark, tables_dir))
    return split_exact(build_examples(selected), "question_id", test_ratio, val_ratio, seed).select(
        "question_id", "question", "outcome", "split"
    )


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return stop_word_list(spark, tables_dir)


def with_tokens(df: DataFrame, spark: SparkSession, tables_dir: str, text_col: str = "question") -> DataFrame:
    """Add the token chain columns to ``df``."""
    return features.finish_tokens(df, stop_words(spark, tables_dir), text_col)


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == F.lit("train"))
