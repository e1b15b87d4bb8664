"""The stored history of questions, and how long they waited for an answer.

The history's folder holds two logs with one part for each batch of landed snapshots.
``snapshots`` keeps what has landed, with a digest of each state.  ``versions`` keeps the
versions of every question that the batch touched, derived from all its snapshots, and
the newest part that has a question is the one that counts.  A late snapshot therefore
splits, joins or extends versions written before, and questions without news are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable import workspace
from answerable.operators.history import STATE_FIELDS, state_digest, versions
from answerable.operators.waiting import survival, watched_waits
from answerable.plans.common import posts
from answerable.streaming.changelog import batch_writer, latest_group, read_changelog

STATES = (
    "question_id BIGINT, snapshot_id BIGINT, snapshot_at TIMESTAMP, title STRING, body STRING, tags ARRAY<STRING>, "
    "is_answered BOOLEAN, state BINARY"
)
VERSIONS = (
    "question_id BIGINT, version INT, title STRING, body STRING, tags ARRAY<STRING>, is_answered BOOLEAN, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP, snapshots BIGINT"
)


def add_snapshots(batch: DataFrame, history_path: str, batch_id: int) -> None:
    """Bring the history up to date with newly landed snapshots.

    Batches have ascending numbers.  The latest one may be applied again, which replaces what it wrote.
    """
    spark = batch.sparkSession
    log_path = f"{history_path}/snapshots"
    states = batch.select("question_id", "snapshot_id", "snapshot_at", *STATE_FIELDS, state_digest().alias("state"))
    batch_writer(log_path)(states.dropDuplicates(["snapshot_id"]), batch_id)
    log = read_changelog(spark, log_path, STATES)
    touched = log.where(F.col("_batch") == batch_id).select("question_id").distinct()
    known = log.join(touched, "question_id", "left_semi")
    found = versions(known.select("question_id", "snapshot_at", "snapshot_id", "state"))
    # A snapshot can have landed in several batches.
    texts = log.select("snapshot_id", *STATE_FIELDS).join(found, "snapshot_id").dropDuplicates(["snapshot_id"])
    batch_writer(f"{history_path}/versions")(texts.drop("snapshot_id"), batch_id)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The current versions of every question."""
    log = read_changelog(spark, f"{history_path}/versions", VERSIONS)
    columns = [c.split()[0] for c in VERSIONS.split(", ")]
    return latest_group(log, ["question_id"]).select(*columns)


def question_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Every state of each question's training fields with the time it held, added by quarter of landing."""
    path = history_path or workspace.new_location(spark, "question-history")
    dated = posts(spark, tables_dir).withColumn("quarter", F.date_trunc("quarter", "ingested_at"))
    quarters = sorted(r.quarter for r in dated.select("quarter").distinct().collect())
    for number, quarter in enumerate(quarters):
        add_snapshots(dated.where(F.col("quarter") == F.lit(quarter)), path, number)
    if not quarters:
        return spark.createDataFrame([], VERSIONS)
    return read_history(spark, path)


def time_to_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag and age in days: questions waiting, questions answered, share still unanswered."""
    waits = watched_waits(posts(spark, tables_dir))
    tagged = waits.withColumn("tag", F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))))
    return survival(tagged, "tag")


# Reference SQL (DuckDB, tables registered as views under their names).
TIME_TO_ANSWER_SQL = """
WITH snaps AS (
  SELECT DISTINCT snapshot_id, question_id, tags, is_answered, creation_date, snapshot_at FROM posts
), now AS (
  SELECT question_id, arg_max(struct_pack(tags := tags, creation_date := creation_date),
                              struct_pack(a := snapshot_at, b := snapshot_id)) AS v
  FROM snaps GROUP BY question_id
), flagged AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY snapshot_at, snapshot_id) AS rn
  FROM snaps WHERE is_answered IS NOT NULL
), seen AS (
  SELECT question_id, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at,
         min(snapshot_at) FILTER (WHERE is_answered) AS answer_at, bool_or(is_answered AND rn = 1) AS known
  FROM flagged GROUP BY question_id
), waits AS (
  SELECT unnest(list_distinct(v.tags)) AS tag, answer_at IS NOT NULL AS answered,
         (epoch_us(first_at) - epoch_us(v.creation_date)) // 86400000000 AS from_day,
         (epoch_us(coalesce(answer_at, last_at)) - epoch_us(v.creation_date)) // 86400000000 AS to_day
  FROM seen JOIN now USING (question_id) WHERE NOT known
), ages AS (
  SELECT tag, to_day AS age_days, count(*) AS answered FROM waits WHERE answered GROUP BY tag, to_day
), steps AS (
  SELECT a.tag, a.age_days, count(*) AS waiting, any_value(a.answered) AS answered
  FROM ages a JOIN waits w ON a.tag = w.tag AND a.age_days BETWEEN w.from_day AND w.to_day
  GROUP BY a.tag, a.age_days
)
SELECT tag, CAST(age_days AS INTEGER) AS age_days, waiting, answered,
       product(1 - answered / waiting) OVER (PARTITION BY tag ORDER BY age_days) AS unanswered_share
FROM steps
"""

QUESTION_HISTORY_SQL = """
WITH snaps AS (
  SELECT DISTINCT question_id, snapshot_id, snapshot_at, title, body, tags, is_answered FROM posts
), counted AS (
  SELECT *, struct_pack(title, body, tags, is_answered) AS state FROM snaps
  QUALIFY row_number() OVER (PARTITION BY question_id, snapshot_at ORDER BY snapshot_id DESC) = 1
), marked AS (
  SELECT *, CASE WHEN lag(snapshot_id) OVER w IS NULL
                   OR title IS DISTINCT FROM lag(title) OVER w OR body IS DISTINCT FROM lag(body) OVER w
                   OR tags IS DISTINCT FROM lag(tags) OVER w OR is_answered IS DISTINCT FROM lag(is_answered) OVER w
                 THEN 1 ELSE 0 END AS changed
  FROM counted WINDOW w AS (PARTITION BY question_id ORDER BY snapshot_at)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY question_id ORDER BY snapshot_at) AS version FROM marked
), joined AS (
  SELECT question_id, CAST(version AS INTEGER) AS version, arg_min(state, snapshot_at) AS state,
         min(snapshot_at) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY question_id, version
)
SELECT question_id, version, state.title, state.body, state.tags, state.is_answered, valid_from,
       lead(valid_from) OVER (PARTITION BY question_id ORDER BY version) AS valid_to, snapshots
FROM joined
"""
