"""An idempotent keyed sink for Structured Streaming on plain Parquet.

Each micro-batch of an update-mode query is written into its own
``_batch=<id>`` partition with dynamic partition overwrite, so a batch that is
replayed after a failure or restart replaces exactly what it wrote before.
The table's current state is the newest row per key across batches.

Such a log grows with every batch.  :func:`compact` folds it into one row per key and starts
a new log.  Which generation of the table is in force is the last row of a small append-only
table, so one appended file switches readers and writers over at once; a compaction that
stops before it has changed nothing.  The folders of a generation are used again by the
next but one, so a reader that started before a switch finds its files until then::

    table                  log of even generations
    table.compacted/log    log of odd generations
    table.compacted/base-0, base-1    one row per key, as of the start of the generation
    table.compacted/generations       one row for each compaction
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "_batch"
STATE_PARTITIONS_PER_CORE = 2

_starting = Lock()


def generation(spark: SparkSession, path: str) -> int:
    """How often the table has been compacted."""
    try:
        log = spark.read.schema("generation INT").parquet(f"{path}.compacted/generations")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return log.agg(F.max("generation")).first()[0] or 0


def _log_path(path: str, number: int) -> str:
    return f"{path}.compacted/log" if number % 2 else path


def _base_path(path: str, number: int) -> str:
    return f"{path}.compacted/base-{number % 2}"


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to its own partition of ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        (
            rows.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(_log_path(path, generation(batch.sparkSession, path)))
        )

    return write


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the table with their batch; those kept by a compaction come before every batch."""
    number = generation(spark, path)
    log = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(_log_path(path, number))
    if number == 0:
        return log
    base = spark.read.schema(schema).parquet(_base_path(path, number))
    return base.withColumn(BATCH_COL, F.lit(-1).cast("long")).unionByName(log)


def compact(spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table's log by what ``fold`` makes of it, such as its newest row per key.

    To be run between the runs of the stream that writes the table, not during one.  A batch that was
    written before and is replayed after it replaces the same keys again.
    """
    number = generation(spark, path) + 1
    fold(read_changelog(spark, path, schema)).write.mode("overwrite").parquet(_base_path(path, number))
    # The new log's folder last served two generations ago; overwriting it with nothing empties it.
    empty = spark.createDataFrame([], f"{schema}, {BATCH_COL} BIGINT")
    empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH_COL).parquet(
        _log_path(path, number)
    )
    switch = spark.createDataFrame([(number,)], "generation INT").coalesce(1)
    switch.write.mode("append").parquet(f"{path}.compacted/generations")


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key (greatest batch id)."""
    value_cols = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_v"))
    return newest.select(*keys, "_v.*")


def latest_group(log: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of each key's newest batch (a key's rows are replaced as a group)."""
    newest = log.groupBy(*keys).agg(F.max(BATCH_COL).alias("_newest"))
    return log.join(newest, keys).where(F.col(BATCH_COL) == F.col("_newest")).drop("_newest", BATCH_COL)


def run_available(query_builder: DataStreamWriter, checkpoint: str, spark: SparkSession | None = None) -> StreamingQuery:
    """Start a query of ``spark`` (or the active session) that processes everything available; wait for it to finish.

    Every batch writes files for each partition of its state, however few rows changed, so a
    new stream gets no more partitions than keep all cores busy.  A restarted one keeps its own.
    Several threads may run queries of one session; they start one after another.
    """
    spark = spark or SparkSession.active()
    with _starting:
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        enough = min(int(partitions), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", enough)
        try:
            # The query takes a copy of the settings when it starts.
            query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    return query
