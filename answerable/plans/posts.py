"""Jobs over the question-snapshot export: cleaning views, filters, the current table, reports.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable.functions import cleaning
from answerable.functions.cleaning import strip_whitespace
from answerable.functions.times import utc_date
from answerable.operators import snapshots
from answerable.plans.common import current_questions, posts


def _body_view(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    snaps = snapshots.distinct_snapshots(posts(spark, tables_dir), "body")
    return snaps.select("snapshot_id", fn(F.col("body")).alias("body"))


def mask_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with each code span replaced by a placeholder."""
    return _body_view(spark, tables_dir, cleaning.mask_code)


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with URLs (anything starting with http) deleted."""
    return _body_view(spark, tables_dir, cleaning.strip_urls)


def strip_attribute_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies without opening anchor, image and pre tags that carry attributes."""
    return _body_view(spark, tables_dir, cleaning.strip_attribute_tags)


def strip_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with line feeds deleted."""
    return _body_view(spark, tables_dir, cleaning.strip_newlines)


def strip_hyphens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with hyphens deleted."""
    return _body_view(spark, tables_dir, cleaning.strip_hyphens)


def strip_bare_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies without the 25 bare HTML tags, removed tag by tag."""
    return _body_view(spark, tables_dir, cleaning.strip_bare_tags)


def strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies without dollar, hash and equals signs."""
    return _body_view(spark, tables_dir, cleaning.strip_symbols)


def clean_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies cleaned into the text the model sees."""
    return _body_view(spark, tables_dir, cleaning.clean_html)


def concat_title_body(spark: SparkSession, tables_dir: str, sep: str = "") -> DataFrame:
    """Question text per snapshot: uncleaned title, sep, cleaned body."""
    snaps = snapshots.distinct_snapshots(posts(spark, tables_dir), "title", "body")
    return snaps.select("snapshot_id", cleaning.concat_title_body("title", "body", sep).alias("question"))


def join_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of each snapshot as one comma-separated string."""
    snaps = snapshots.distinct_snapshots(posts(spark, tables_dir), "tags")
    return snaps.select("snapshot_id", cleaning.join_tags("tags").alias("tags_text"))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0/1 training label of each snapshot."""
    snaps = snapshots.distinct_snapshots(posts(spark, tables_dir), "is_answered")
    return snaps.select("snapshot_id", "is_answered", snapshots.encode_label("is_answered").alias("outcome"))


def filter_by_tag(spark: SparkSession, tables_dir: str, tag: str = snapshots.DEFAULT_TAG) -> DataFrame:
    """Snapshots carrying ``tag``."""
    return snapshots.filter_by_tag(posts(spark, tables_dir), tag)


def filter_by_site(spark: SparkSession, tables_dir: str, site: str = snapshots.DEFAULT_SITE) -> DataFrame:
    """Snapshots from one site (surrounding white space and case ignored)."""
    return snapshots.filter_by_site(posts(spark, tables_dir), site)


def filter_by_date(spark: SparkSession, tables_dir: str, to_date: int = snapshots.DEFAULT_TO_DATE) -> DataFrame:
    """Snapshots created at or before the cut-off."""
    return snapshots.filter_by_date(posts(spark, tables_dir), to_date)


def drop_marked(spark: SparkSession, tables_dir: str, marker: str = snapshots.ERROR_MARKER) -> DataFrame:
    """Snapshots whose cleaned body does not mention ``marker``."""
    return snapshots.drop_marked(posts(spark, tables_dir), marker)


def project_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's fields of every snapshot."""
    return snapshots.project_questions(posts(spark, tables_dir))


def drop_repeated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot once, with its number of landings."""
    return snapshots.drop_repeated_snapshots(posts(spark, tables_dir))


def merge_question_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-questions table."""
    return snapshots.merge_question_snapshots(posts(spark, tables_dir))


def assemble_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current question's model input text, never null."""
    cur = current_questions(spark, tables_dir)
    return cur.select("question_id", snapshots.question_text("title", "body").alias("document"))


def tag_question_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: current questions, answered ones and unlabelled ones."""
    cur = current_questions(spark, tables_dir).select("question_id", "tags", "is_answered")
    tagged = cur.select(
        F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"), "is_answered"
    )
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(F.col("is_answered"), F.lit(1))).alias("answered"),
        F.count(F.when(F.col("is_answered").isNull(), F.lit(1))).alias("unlabelled"),
    )


def top_by_activity(spark: SparkSession, tables_dir: str, k: int = 300) -> DataFrame:
    """The k most recently active current questions, ranked 1..k (ties by smaller id)."""
    cur = current_questions(spark, tables_dir).select("question_id", "last_activity_date")
    order = [F.col("last_activity_date").desc(), F.col("question_id").asc()]
    top = cur.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "question_id", "last_activity_date")


def daily_top_active_questions(spark: SparkSession, tables_dir: str, k: int = 300) -> DataFrame:
    """Per UTC day of snapshot_at, that day's k most recently active questions.

    Each question's latest snapshot of the day is a partial ``max`` per
    (day, question); the per-day top k then runs as a window group limit,
    which keeps only k candidates per day on the map side before shuffling.
    """
    p = posts(spark, tables_dir).select("question_id", "snapshot_id", "snapshot_at", "last_activity_date")
    per_day = p.groupBy(utc_date("snapshot_at").alias("day"), "question_id").agg(
        F.max(F.struct("snapshot_at", "snapshot_id", "last_activity_date")).alias("s")
    )
    w = Window.partitionBy("day").orderBy(F.col("s.last_activity_date").desc(), F.col("question_id").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "day", F.col("rank").cast("int"), "question_id", F.col("s.last_activity_date").alias("last_activity_date")
    )


def approx_distinct_questions(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct questions per site (trimmed, lower-case), HyperLogLog++."""
    p = posts(spark, tables_dir).select("site", "question_id")
    return p.groupBy(F.lower(strip_whitespace("site")).alias("site")).agg(
        F.approx_count_distinct("question_id", rsd).cast("double").alias("questions")
    )


# Reference SQL (DuckDB, tables registered as views under their names) for
# the reports above whose result plain SQL states exactly.

FILTER_BY_TAG_SQL = """
SELECT DISTINCT snapshot_id, question_id
FROM posts
WHERE list_contains(tags, 'machine-learning')
"""

FILTER_BY_DATE_SQL = """
SELECT DISTINCT snapshot_id, question_id, creation_date
FROM posts
WHERE creation_date <= TIMESTAMP '2020-04-01 00:00:00'
"""

ENCODE_LABEL_SQL = """
SELECT DISTINCT snapshot_id, is_answered, CAST(CASE WHEN is_answered THEN 1 ELSE 0 END AS BIGINT) AS outcome
FROM posts
"""

JOIN_TAGS_SQL = """
SELECT DISTINCT snapshot_id,
       CASE WHEN tags IS NULL THEN NULL
            ELSE array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ',') END AS tags_text
FROM posts
"""

PROJECT_QUESTIONS_SQL = """
SELECT DISTINCT snapshot_id, question_id, title, body, is_answered
FROM posts
"""

DROP_REPEATED_SNAPSHOTS_SQL = """
SELECT snapshot_id, any_value(question_id) AS question_id, any_value(snapshot_at) AS snapshot_at,
       any_value(ingested_at) AS ingested_at, count(*) AS landings
FROM posts
GROUP BY snapshot_id
"""

_CURRENT_CTE = """
WITH snaps AS (
  SELECT DISTINCT snapshot_id, question_id, site, title, body, tags, is_answered, answer_count, score,
         creation_date, last_activity_date, snapshot_at
  FROM posts
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY question_id ORDER BY snapshot_at DESC, snapshot_id DESC) AS rn,
         min(snapshot_at) OVER (PARTITION BY question_id) AS first_seen_at,
         count(*) OVER (PARTITION BY question_id) AS snapshots
  FROM snaps
), cur AS (
  SELECT question_id, snapshot_id, site, title, body, tags, is_answered, answer_count, score,
         creation_date, last_activity_date, snapshot_at, first_seen_at, snapshots
  FROM ranked WHERE rn = 1
)
"""

MERGE_QUESTION_SNAPSHOTS_SQL = _CURRENT_CTE + "SELECT * FROM cur"

TAG_QUESTION_COUNTS_SQL = _CURRENT_CTE + """
SELECT tag, count(*) AS questions,
       count(*) FILTER (WHERE is_answered) AS answered,
       count(*) FILTER (WHERE is_answered IS NULL) AS unlabelled
FROM (SELECT unnest(list_distinct(tags)) AS tag, is_answered FROM cur)
GROUP BY tag
"""

TOP_BY_ACTIVITY_SQL = _CURRENT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY last_activity_date DESC, question_id) AS INTEGER) AS rank,
       question_id, last_activity_date
FROM cur
ORDER BY rank
LIMIT 300
"""

STRIP_HYPHENS_SQL = "SELECT DISTINCT snapshot_id, replace(body, '-', '') AS body FROM posts"

STRIP_NEWLINES_SQL = "SELECT DISTINCT snapshot_id, replace(body, chr(10), '') AS body FROM posts"

STRIP_SYMBOLS_SQL = "SELECT DISTINCT snapshot_id, translate(body, '$#=', '') AS body FROM posts"

MASK_CODE_SQL = """
SELECT DISTINCT snapshot_id, regexp_replace(body, '(?s)<code>.*?</code>', ' code shown here ', 'g') AS body
FROM posts
"""

STRIP_ATTRIBUTE_TAGS_SQL = """
SELECT DISTINCT snapshot_id,
       regexp_replace(regexp_replace(regexp_replace(body,
         '(?s)<a href.*?>', '', 'g'), '(?s)<img src.*?>', '', 'g'), '(?s)<pre class.*?>', '', 'g') AS body
FROM posts
"""


def _bare_tags_sql() -> str:
    expr = "body"
    for tag in cleaning.BARE_TAGS:
        expr = f"replace(replace({expr}, '<{tag}>', ''), '</{tag}>', '')"
    return f"SELECT DISTINCT snapshot_id, {expr} AS body FROM posts"


STRIP_BARE_TAGS_SQL = _bare_tags_sql()

_WS = r"[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

FILTER_BY_SITE_SQL = f"""
SELECT DISTINCT snapshot_id, question_id, site
FROM posts
WHERE lower(regexp_replace(site, '^{_WS}+|{_WS}+$', '', 'g')) = 'stackoverflow'
"""

DAILY_TOP_ACTIVE_QUESTIONS_SQL = """
WITH per_day AS (
  SELECT CAST(snapshot_at AS DATE) AS day, question_id,
         arg_max(last_activity_date, (snapshot_at, snapshot_id)) AS last_activity_date
  FROM posts
  GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY last_activity_date DESC, question_id) AS INTEGER)
           AS rank, question_id, last_activity_date
  FROM per_day
)
SELECT * FROM ranked WHERE rank <= 300
"""

# Exact distinct questions per site; the report's estimate must lie within 2% of it.
DISTINCT_QUESTIONS_BY_SITE_SQL = f"""
SELECT lower(regexp_replace(site, '^{_WS}+|{_WS}+$', '', 'g')) AS site,
       CAST(count(DISTINCT question_id) AS DOUBLE) AS questions
FROM posts
GROUP BY 1
"""
