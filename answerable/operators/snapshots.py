"""Operators over the question-snapshot export.

The export repeats whole rows when a batch is replayed, and one long-running
question can hold a large share of all snapshots.  Everything here is
therefore written as hash aggregations with map-side partial aggregation:
a hot question collapses to one partial row per map task before any
shuffle, and no step gathers a question's snapshots into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerable.functions.cleaning import clean_html, strip_whitespace

DEFAULT_TAG = "machine-learning"
DEFAULT_SITE = "stackoverflow"
DEFAULT_TO_DATE = 1585699200  # 2020-04-01T00:00:00Z, the crawl cut-off
ERROR_MARKER = "Error"

# Fields of the current snapshot carried by merge_question_snapshots.
CURRENT_FIELDS = (
    "snapshot_id", "site", "title", "body", "tags", "is_answered", "answer_count",
    "score", "creation_date", "last_activity_date", "snapshot_at",
)


def distinct_snapshots(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per snapshot_id with ``columns`` (rows sharing a snapshot_id are copies)."""
    cols = ["snapshot_id", *[c for c in columns if c != "snapshot_id"]]
    return posts.select(*cols).dropDuplicates(["snapshot_id"])


def drop_repeated_snapshots(posts: DataFrame) -> DataFrame:
    """One row per snapshot_id with how many times it landed."""
    return posts.groupBy("snapshot_id").agg(
        F.first("question_id").alias("question_id"),
        F.first("snapshot_at").alias("snapshot_at"),
        F.first("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("landings"),
    )


def newest_snapshots(posts: DataFrame, *keys: str) -> DataFrame:
    """Each question's newest snapshot: greatest snapshot_at, then greatest snapshot_id.

    The winner is a ``max`` over a struct ordered by (snapshot_at, snapshot_id),
    which aggregates partially on the map side, so replayed, late or skewed
    rows never reach one task together.  With further ``keys``, one row per
    question and key.
    """
    ordered = F.struct(
        F.col("snapshot_at").alias("k_at"),
        F.col("snapshot_id").alias("k_id"),
        *[F.col(c) for c in CURRENT_FIELDS if c not in ("snapshot_at", "snapshot_id")],
    )
    latest = posts.groupBy("question_id", *keys).agg(F.max(ordered).alias("cur"))
    return latest.select("question_id", *keys, *[_current_field(c).alias(c) for c in CURRENT_FIELDS])


def _current_field(name: str) -> Column:
    return F.col("cur." + {"snapshot_at": "k_at", "snapshot_id": "k_id"}.get(name, name))


def merge_question_snapshots(posts: DataFrame) -> DataFrame:
    """Current row per question, with when it was first seen and how many snapshots it has.

    The distinct-snapshot count runs on a narrow projection and is joined to the
    newest snapshots on the same key.
    """
    counts = (
        posts.select("question_id", "snapshot_id", "snapshot_at")
        .groupBy("question_id")
        .agg(
            F.min("snapshot_at").alias("first_seen_at"),
            F.count_distinct("snapshot_id").alias("snapshots"),
        )
    )
    return newest_snapshots(posts).join(counts, "question_id").select(
        "question_id", *CURRENT_FIELDS, "first_seen_at", "snapshots"
    )


def project_questions(posts: DataFrame) -> DataFrame:
    """The fields the classifier needs, one row per snapshot."""
    return distinct_snapshots(posts, "question_id", "title", "body", "is_answered")


def has_tag(tags: Column | str, tag: str = DEFAULT_TAG) -> Column:
    """True when the tag list holds an element exactly equal to ``tag``."""
    c = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.array_contains(c, F.lit(tag)), F.lit(False))


def site_is(site: Column | str, wanted: str = DEFAULT_SITE) -> Column:
    """Site equality ignoring surrounding white space and case."""
    c = F.col(site) if isinstance(site, str) else site
    return F.lower(strip_whitespace(c)) == F.lit(wanted.strip().lower())


def created_by(creation_date: Column | str, to_date: int = DEFAULT_TO_DATE) -> Column:
    """Created at or before ``to_date`` (epoch seconds, inclusive)."""
    c = F.col(creation_date) if isinstance(creation_date, str) else creation_date
    return c <= F.timestamp_seconds(F.lit(to_date))


def lacks_marker(cleaned: Column | str, marker: str = ERROR_MARKER) -> Column:
    """True when the cleaned text does not contain ``marker`` (case-sensitive)."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return ~c.contains(marker)


def encode_label(is_answered: Column | str) -> Column:
    """1 when answered is true, 0 for false and null."""
    c = F.col(is_answered) if isinstance(is_answered, str) else is_answered
    return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("long")


def filter_by_tag(posts: DataFrame, tag: str = DEFAULT_TAG, site: str | None = None) -> DataFrame:
    """Snapshots whose tags hold ``tag`` (and, when given, from ``site``).

    Rows sharing a snapshot_id are full copies, so every filter here runs
    before the deduplication: it reaches the scan and shrinks the shuffle.
    """
    cond = has_tag("tags", tag)
    if site is not None:
        cond = cond & site_is("site", site)
    return distinct_snapshots(posts.where(cond), "question_id")


def filter_by_site(posts: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    return distinct_snapshots(posts.where(site_is("site", site)), "question_id", "site")


def filter_by_date(posts: DataFrame, to_date: int = DEFAULT_TO_DATE) -> DataFrame:
    return distinct_snapshots(posts.where(created_by("creation_date", to_date)), "question_id", "creation_date")


def _cleaned_once(df: DataFrame, body: str = "body", out: str = "cleaned") -> DataFrame:
    """Add the cleaned body as a column that later filters reuse instead of recomputing.

    A filter over a projection is normally pushed below it by inlining the
    projected expression, which would run the cleaner twice.  Generating the
    value through ``inline`` of a one-element array makes it an attribute of
    the plan, so the cleaner runs once per row.
    """
    others = [c for c in df.columns]
    return df.select(*others, F.inline(F.array(F.struct(clean_html(F.col(body)).alias(out)))))


def drop_marked(posts: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Snapshots whose cleaned body exists and does not contain ``marker``."""
    snaps = distinct_snapshots(posts.where(F.col("body").isNotNull()), "question_id", "body")
    return _cleaned_once(snaps).where(lacks_marker("cleaned", marker)).select(
        "snapshot_id", "question_id"
    )


def build_examples(current: DataFrame, marker: str = ERROR_MARKER, carry: tuple[str, ...] = ()) -> DataFrame:
    """Labelled examples from current snapshots: (question_id, question, outcome) and the ``carry`` columns.

    Rows need a body and an answered flag; bodies whose cleaned text holds the
    marker are dropped; the question is the uncleaned title followed directly
    by the cleaned body.
    """
    rows = current.where(F.col("is_answered").isNotNull() & F.col("body").isNotNull()).select(
        "question_id", "title", "body", "is_answered", *carry
    )
    return (
        _cleaned_once(rows)
        .where(lacks_marker("cleaned", marker))
        .select(
            "question_id",
            F.concat(F.coalesce(F.col("title"), F.lit("")), F.col("cleaned")).alias("question"),
            encode_label("is_answered").alias("outcome"),
            *carry,
        )
    )


def select_training_questions(
    current: DataFrame,
    tag: str = DEFAULT_TAG,
    site: str = DEFAULT_SITE,
    to_date: int = DEFAULT_TO_DATE,
) -> DataFrame:
    """Current questions of one site and tag created by the cut-off."""
    return current.where(
        site_is("site", site) & has_tag("tags", tag) & created_by("creation_date", to_date)
    )


def question_text(title: Column | str, body: Column | str) -> Column:
    """Model input for a question: title (null as '') then cleaned body (null as '')."""
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(body) if isinstance(body, str) else body
    return F.concat(F.coalesce(t, F.lit("")), F.coalesce(clean_html(b), F.lit("")))
