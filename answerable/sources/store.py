"""Datasets the jobs write and read back: example splits, metrics, models, quarantines.

Writers use Spark's dynamic partition overwrite, so rewriting one split set,
one model's metrics or one day's rows replaces only those partitions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLE_SCHEMA = "question_id BIGINT, question STRING, outcome BIGINT, split STRING"
METRICS_SCHEMA = "split STRING, n BIGINT, accuracy DOUBLE, model STRING"


def _dynamic(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_splits(examples: DataFrame, path: str, partition_by: tuple[str, ...] = ("split",)) -> None:
    """Write examples as one Parquet dataset partitioned by split."""
    _dynamic(examples).partitionBy(*partition_by).parquet(path)


def read_splits(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read the example dataset, or only one split's partition."""
    df = spark.read.schema(EXAMPLE_SCHEMA).parquet(path)
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    return df


def write_metrics(metrics: DataFrame, path: str, partition_by: tuple[str, ...] = ("model",)) -> None:
    """Write metrics partitioned by model; other models' partitions are kept."""
    _dynamic(metrics).partitionBy(*partition_by).parquet(path)


def read_metrics(spark: SparkSession, path: str, schema: str = METRICS_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Persist every fitted stage to one location, replacing an earlier save."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, in ``spark`` when a session other than the active one is to use it."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark is not None else reader).load(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table (quarantines, replies), replacing what an earlier run wrote there."""
    df.write.mode("overwrite").parquet(path)
