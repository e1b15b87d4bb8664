"""The stored current-questions table and what each daily batch did to it.

The table folder holds two datasets.  ``batches`` keeps, for each day of landing and
question, the newest snapshot that landed that day; ``current`` holds one row per
question, folded from them.  A day that is applied again replaces its own part of
``batches``, so the table stays as it was, whatever the order of the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable import workspace
from answerable.functions.times import utc_date
from answerable.operators.snapshots import CURRENT_FIELDS, newest_snapshots
from answerable.plans.common import posts


def apply_batches(snapshots: DataFrame, table_path: str) -> DataFrame:
    """Upsert every day of ``snapshots`` (whole days, by UTC date of landing); returns the current table."""
    spark = snapshots.sparkSession
    dated = snapshots.withColumn("batch_date", utc_date("ingested_at"))
    counts = dated.groupBy("batch_date", "question_id").agg(
        F.min("snapshot_at").alias("first_seen_at"), F.count_distinct("snapshot_id").alias("snapshots")
    )
    newest = newest_snapshots(dated, "batch_date").join(counts, ["batch_date", "question_id"])
    (
        newest.hint("rebalance", "batch_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date").parquet(f"{table_path}/batches")
    )
    batches = _batches(spark, table_path, newest)
    seen = batches.groupBy("question_id").agg(
        F.min("first_seen_at").alias("first_seen_at"), F.sum("snapshots").alias("snapshots")
    )
    current = newest_snapshots(batches).join(seen, "question_id")
    current.select("question_id", *CURRENT_FIELDS, "first_seen_at", "snapshots").write.mode("overwrite").parquet(
        f"{table_path}/current"
    )
    return spark.read.parquet(f"{table_path}/current")


def _batches(spark: SparkSession, table_path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(f"{table_path}/batches")


def batch_report(batches: DataFrame) -> DataFrame:
    """Per batch: snapshots, questions inserted, updated and left alone, and the table's size after it.

    Only ids and times are read.  A question has one row per day, so a window over
    its days stays small however many snapshots it has.
    """
    state = F.struct("snapshot_at", "snapshot_id")
    earlier = Window.partitionBy("question_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    held = batches.select("batch_date", "question_id", "snapshots", state.alias("state"))
    held = held.withColumn("before", F.max("state").over(earlier))
    per_day = held.groupBy("batch_date").agg(
        F.sum("snapshots").alias("snapshots"),
        F.count_if(F.col("before").isNull()).alias("inserted"),
        F.count_if(F.col("state") > F.col("before")).alias("updated"),
        F.count_if(F.col("state") <= F.col("before")).alias("unchanged"),
    )
    # One row a day reaches this window.
    return per_day.withColumn("questions_after", F.sum("inserted").over(Window.orderBy("batch_date")))


def upsert_current_questions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the landed snapshots into the current-questions table and report on every batch."""
    path = table_path or workspace.new_location(spark, "current-questions")
    apply_batches(posts(spark, tables_dir), path)
    return batch_report(spark.read.parquet(f"{path}/batches"))
