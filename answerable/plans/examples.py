"""Jobs that build labelled examples and their train/validation/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable import workspace
from answerable.operators import splitting
from answerable.plans.common import examples, training_examples
from answerable.sources import store


def build_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled example per current question (no site, tag or date filter)."""
    return examples(spark, tables_dir)


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = splitting.DEFAULT_SEED) -> DataFrame:
    """A repeatable position for every example in a seeded random order."""
    return splitting.shuffle_positions(examples(spark, tables_dir), "question_id", seed).select(
        "question_id", "position"
    )


def split_exact(spark: SparkSession, tables_dir: str, test_ratio: float = 0.1, val_ratio: float = 0.1,
                seed: int = splitting.DEFAULT_SEED) -> DataFrame:
    """Exact-size test/val/train assignment of every example."""
    return splitting.split_exact(examples(spark, tables_dir), "question_id", test_ratio, val_ratio, seed).select(
        "question_id", "split"
    )


def split_approximate(spark: SparkSession, tables_dir: str, test_ratio: float = 0.1, val_ratio: float = 0.1,
                      seed: int = splitting.DEFAULT_SEED) -> DataFrame:
    """Sizes of an independent seeded draw per example."""
    drawn = splitting.split_approximate(examples(spark, tables_dir), "question_id", test_ratio, val_ratio, seed)
    return drawn.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def prepare_training_splits_job(spark: SparkSession, tables_dir: str, output_path: str,
                                test_ratio: float = 0.1, val_ratio: float = 0.1,
                                seed: int = splitting.DEFAULT_SEED) -> str:
    """Write the labelled, split examples as one dataset partitioned by split.

    A rerun replaces the previous run's dataset at ``output_path``.
    """
    splitting.check_ratios(test_ratio, val_ratio)
    rows = training_examples(spark, tables_dir, test_ratio, val_ratio, seed)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(
        output_path
    )
    return output_path


def prepare_training_splits(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the split dataset and return it as read back."""
    path = output_path or workspace.new_location(spark, "examples")
    prepare_training_splits_job(spark, tables_dir, path)
    return store.read_splits(spark, path).select("question_id", "question", "outcome", "split")


def read_split(spark: SparkSession, tables_dir: str, split: str = "val", dataset_path: str | None = None) -> DataFrame:
    """Rows of one split of the written dataset; only that split's partition is read."""
    path = dataset_path
    if path is None:
        path = prepare_training_splits_job(spark, tables_dir, workspace.new_location(spark, "examples"))
    return store.read_splits(spark, path, split).select("question_id", "question", "outcome")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The n train rows with the smallest question_id."""
    rows = training_examples(spark, tables_dir)
    return rows.where(F.col("split") == "train").orderBy("question_id").limit(n).select(
        "question_id", "question", "outcome"
    )


def label_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per (split, outcome)."""
    return training_examples(spark, tables_dir).groupBy("split", "outcome").agg(F.count(F.lit(1)).alias("n"))
