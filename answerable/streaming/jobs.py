"""Streaming versions of the ingest, merge and scoring jobs.

Inputs are folders where Parquet files land (read with declared schemas);
progress and operator state live in the given checkpoint folders, so a job
stopped at any point resumes where it left off.  Each function runs the
stream over what has landed (``availableNow``) and returns the resulting
table as a DataFrame; call it again when new files land.

State kept by each job:

* ids already seen (``dropDuplicates``), so replayed rows count once;
* one aggregate row per key (question, run page, hour, day), updated in place.

For very large inputs run these with the RocksDB state store provider.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable.functions.times import utc_date
from answerable.operators.snapshots import CURRENT_FIELDS
from answerable.plans.scoring import score_requests
from answerable.sources import pages as page_source
from answerable.sources import tables
from answerable.sources.requests import with_request_parts
from answerable.streaming.changelog import batch_writer, compact, latest_group, latest_rows, read_changelog, run_available

CURRENT_SCHEMA = (
    "question_id BIGINT, snapshot_id BIGINT, site STRING, title STRING, body STRING, tags ARRAY<STRING>, "
    "is_answered BOOLEAN, answer_count INT, score INT, creation_date TIMESTAMP, "
    "last_activity_date TIMESTAMP, snapshot_at TIMESTAMP, first_seen_at TIMESTAMP, snapshots BIGINT"
)

ITEM_SCHEMA = (
    "run_id BIGINT, page INT, position INT, run_date DATE, site STRING, tag STRING, fetched_at TIMESTAMP, "
    "question_id BIGINT, title STRING, body STRING, tags ARRAY<STRING>, is_answered BOOLEAN, "
    "creation_date TIMESTAMP, last_activity_date TIMESTAMP"
)

REPLY_SCHEMA = (
    "request_id BIGINT, client_id STRING, received_at TIMESTAMP, probability DOUBLE, prediction DOUBLE, reply STRING"
)

VOLUME_SCHEMA = "window_start TIMESTAMP, client_id STRING, requests BIGINT, invalid BIGINT"

RATE_SCHEMA = "day DATE, scored BIGINT, positives BIGINT"

SESSION_GAP_MINUTES = 30


def _stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(tables.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# Current questions -------------------------------------------------------------------------


def merge_snapshots_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Upsert landing snapshot files into the current-questions table.

    Snapshots are deduplicated by id in state, then folded per question into
    (newest state by snapshot_at then snapshot_id, first seen, count), which
    late or replayed rows can only move forward.
    """
    snaps = _stream(spark, source_dir, "posts", files_per_batch).dropDuplicates(["snapshot_id"])
    ordered = F.struct(
        F.col("snapshot_at").alias("k_at"), F.col("snapshot_id").alias("k_id"),
        *[F.col(c) for c in CURRENT_FIELDS if c not in ("snapshot_at", "snapshot_id")],
    )
    folded = snaps.groupBy("question_id").agg(
        F.max(ordered).alias("cur"),
        F.min("snapshot_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("snapshots"),
    )

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select(
            "question_id", F.col("cur.k_id").alias("snapshot_id"),
            *[F.col("cur." + c).alias(c) for c in CURRENT_FIELDS if c not in ("snapshot_at", "snapshot_id")],
            F.col("cur.k_at").alias("snapshot_at"), "first_seen_at", "snapshots",
        )

    run_available(folded.writeStream.outputMode("update").foreachBatch(batch_writer(table_path, flatten)),
                  checkpoint, spark)
    return current_questions_table(spark, table_path)


def current_questions_table(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_rows(read_changelog(spark, table_path, CURRENT_SCHEMA), ["question_id"])


# Landed pages ------------------------------------------------------------------------------


def ingest_pages_stream(spark: SparkSession, source_dir: str, items_path: str, quarantine_path: str,
                        checkpoint_root: str, files_per_batch: int | None = None,
                        max_pages: int = page_source.MAX_PAGES) -> DataFrame:
    """Ingest landing response pages into the item table, replacing a run page's items
    when a later landing of it arrives; unusable landings go to quarantine."""
    landings = page_source.parse_landings(_stream(spark, source_dir, "api_pages", files_per_batch))

    bad = page_source.quarantine_bad_pages(landings)
    run_available(bad.writeStream.format("parquet").option("path", quarantine_path).outputMode("append"),
                  checkpoint_root + "/quarantine", spark)

    usable = landings.where(F.col("reason").isNull() & (F.col("page") <= F.lit(max_pages)))
    typed_items = usable.select(
        "run_id", "page", "fetch_id", "fetched_at", "run_date", "site", "tag",
        F.transform("items", lambda it: F.struct(*page_source.item_fields(it))).alias("items"),
    )
    winner = typed_items.groupBy("run_id", "page").agg(
        F.max_by(F.struct("fetch_id", "run_date", "site", "tag", "fetched_at", "items"),
                 F.struct("fetched_at", "fetch_id")).alias("w")
    )

    def explode(batch: DataFrame) -> DataFrame:
        rows = batch.select(
            "run_id", "page", "w.run_date", "w.site", "w.tag", "w.fetched_at",
            F.posexplode_outer("w.items").alias("position", "item"),
        )
        return rows.select(
            "run_id", "page", F.col("position").cast("int"), "run_date", "site", "tag", "fetched_at",
            "item.question_id", "item.title", "item.body", "item.tags", "item.is_answered",
            "item.creation_date", "item.last_activity_date",
        )

    run_available(winner.writeStream.outputMode("update").foreachBatch(batch_writer(items_path, explode)),
                  checkpoint_root + "/items", spark)
    return item_table(spark, items_path)


def item_table(spark: SparkSession, items_path: str) -> DataFrame:
    """Current items: the rows of each run page's newest landing (empty pages give none)."""
    rows = latest_group(read_changelog(spark, items_path, ITEM_SCHEMA), ["run_id", "page"])
    return rows.where(F.col("position").isNotNull()).select(*page_source.ITEM_COLUMNS)


# Scoring requests --------------------------------------------------------------------------


def score_request_stream(spark: SparkSession, source_dir: str, tables_dir: str, replies_path: str,
                         checkpoint: str, model_id: int = 41002, files_per_batch: int | None = None) -> DataFrame:
    """Score requests as they reach the log; each request id is answered once.

    The stored model (header and weight row) and stop words are read when the
    stream starts; request ids already answered are kept in state, and a batch
    that is replayed after a restart replaces its replies.
    """
    requests = _stream(spark, source_dir, "predict_requests", files_per_batch).dropDuplicates(["request_id"])
    replies = score_requests(requests, spark, tables_dir, model_id)
    run_available(replies.writeStream.outputMode("append").foreachBatch(batch_writer(replies_path)), checkpoint, spark)
    return reply_table(spark, replies_path)


def reply_table(spark: SparkSession, replies_path: str) -> DataFrame:
    return latest_rows(read_changelog(spark, replies_path, REPLY_SCHEMA), ["request_id"])


def score_request_stream_with_model(spark: SparkSession, source_dir: str, model_path: str, replies_path: str,
                                    checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Score requests as they reach the log with a saved text-to-prediction pipeline.

    The pipeline is loaded once when the stream starts; request ids already
    answered are kept in state, and the file sink appends replies exactly once.
    """
    from answerable.plans.scoring import score_requests_with_model
    from answerable.sources.store import load_model

    model = load_model(model_path)
    requests = _stream(spark, source_dir, "predict_requests", files_per_batch).dropDuplicates(["request_id"])
    replies = score_requests_with_model(model, requests)
    run_available(replies.writeStream.format("parquet").option("path", replies_path).outputMode("append"),
                  checkpoint, spark)
    return spark.read.schema(REPLY_SCHEMA).parquet(replies_path)


def request_volume_by_hour(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Hourly requests, invalid requests and distinct callers, counting late rows in their own hour.

    State and table hold one row per hour and caller; callers are counted when the table is read.
    """
    requests = _stream(spark, source_dir, "predict_requests", files_per_batch).dropDuplicates(["request_id"])
    parsed = with_request_parts(requests)
    per_client = parsed.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("invalid"),
    )
    run_available(per_client.writeStream.outputMode("update").foreachBatch(batch_writer(table_path)), checkpoint, spark)
    return hourly_volume_table(spark, table_path)


def hourly_volume_table(spark: SparkSession, table_path: str) -> DataFrame:
    log = read_changelog(spark, table_path, VOLUME_SCHEMA)
    return latest_rows(log, ["window_start", "client_id"]).groupBy("window_start").agg(
        F.sum("requests").alias("requests"), F.sum("invalid").alias("invalid"), F.count("client_id").alias("clients")
    )


SLOT_SCHEMA = "client_id STRING, slot TIMESTAMP, first TIMESTAMP, last TIMESTAMP, requests BIGINT, invalid BIGINT"
SESSION_SCHEMA = "client_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, invalid BIGINT"


def client_sessions(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Sessions of each caller: requests that follow each other in less than half an hour, however late they land.

    Requests in one half-hour slot always belong together, so the stream keeps one row per caller
    and slot, and no caller holds more than 48 rows a day.  After each batch the sessions of the
    callers it touched are put together anew from their slots and replace the earlier ones.
    """
    requests = _stream(spark, source_dir, "predict_requests", files_per_batch).dropDuplicates(["request_id"])
    slots = with_request_parts(requests).groupBy(
        "client_id", F.window("received_at", f"{SESSION_GAP_MINUTES} minutes").start.alias("slot")
    ).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"),
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("invalid"),
    )
    slots_path, sessions_path = f"{table_path}/slots", f"{table_path}/sessions"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch_writer(slots_path)(batch, batch_id)
        log = read_changelog(session, slots_path, SLOT_SCHEMA)
        touched = log.where(F.col("_batch") == batch_id).select("client_id").distinct()
        known = latest_rows(log.join(touched, "client_id", "left_semi"), ["client_id", "slot"])
        batch_writer(sessions_path)(sessions_of(known), batch_id)

    run_available(slots.writeStream.outputMode("update").foreachBatch(write), checkpoint, spark)
    return latest_group(read_changelog(spark, sessions_path, SESSION_SCHEMA), ["client_id"])


def sessions_of(slots: DataFrame) -> DataFrame:
    """Join each caller's neighbouring slots whose requests are less than the session gap apart."""
    in_order = Window.partitionBy("client_id").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) >= SESSION_GAP_MINUTES * 60_000_000
    begins = slots.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    return begins.withColumn("session", F.sum("begins").over(in_order)).groupBy("client_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("invalid").alias("invalid"),
    ).drop("session")


def prediction_rate_by_day(spark: SparkSession, source_dir: str, tables_dir: str, table_path: str,
                           checkpoint: str, model_id: int = 41002, files_per_batch: int | None = None) -> DataFrame:
    """Daily scored requests, positives and positive rate of the served model."""
    requests = _stream(spark, source_dir, "predict_requests", files_per_batch).dropDuplicates(["request_id"])
    scored = score_requests(requests, spark, tables_dir, model_id)
    daily = scored.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(F.col("prediction") == 1.0, F.lit(1))).alias("positives"),
    )
    run_available(daily.writeStream.outputMode("update").foreachBatch(batch_writer(table_path)), checkpoint, spark)
    return daily_rate_table(spark, table_path)


def daily_rate_table(spark: SparkSession, table_path: str) -> DataFrame:
    latest = latest_rows(read_changelog(spark, table_path, RATE_SCHEMA), ["day"])
    return latest.select("day", "scored", "positives",
                         (F.col("positives") / F.col("scored")).cast("double").alias("positive_rate"))


# Compaction --------------------------------------------------------------------------------

# Per job: the schema of its log, what a key's newest batch replaces (its one row or all its rows), and the key.
KEYED_TABLES = {
    "merge_snapshots_stream": (CURRENT_SCHEMA, latest_rows, ["question_id"]),
    "ingest_pages_stream": (ITEM_SCHEMA, latest_group, ["run_id", "page"]),
    "score_request_stream": (REPLY_SCHEMA, latest_rows, ["request_id"]),
    "request_volume_by_hour": (VOLUME_SCHEMA, latest_rows, ["window_start", "client_id"]),
    "prediction_rate_by_day": (RATE_SCHEMA, latest_rows, ["day"]),
}


def compact_table(spark: SparkSession, job: str, table_path: str) -> None:
    """Fold the log that a stopped stream job has left into its current rows; the job goes on from its checkpoint."""
    schema, newest, keys = KEYED_TABLES[job]
    compact(spark, table_path, schema, lambda log: newest(log, keys))


def table_overview(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """What the streams' tables hold now, one row for each of theirs: job, row_key, version_at and total.

    ``paths`` maps jobs of :data:`KEYED_TABLES` to their table folders.
    """
    hour_of_day = F.floor(F.pmod(F.unix_seconds("window_start"), F.lit(86_400)) / 3600).cast("string")
    hour = F.concat(utc_date("window_start").cast("string"), F.lit("T"), F.lpad(hour_of_day, 2, "0"))
    rows = {
        "merge_snapshots_stream": (current_questions_table, F.col("question_id"), "snapshot_at", "snapshots"),
        "ingest_pages_stream": (item_table, F.concat_ws(":", "run_id", "page", "position"), "fetched_at", None),
        "score_request_stream": (reply_table, F.col("request_id"), "received_at", None),
        "request_volume_by_hour": (hourly_volume_table, hour, None, "requests"),
        "prediction_rate_by_day": (daily_rate_table, F.col("day"), None, "scored"),
    }

    def overview(job: str) -> DataFrame:
        table, key, version_at, total = rows[job]
        return table(spark, paths[job]).select(
            F.lit(job).alias("job"), key.cast("string").alias("row_key"),
            (F.col(version_at) if version_at else F.lit(None).cast("timestamp")).alias("version_at"),
            (F.col(total) if total else F.lit(None)).cast("long").alias("total"),
        )

    return reduce(DataFrame.unionByName, [overview(job) for job in paths])
