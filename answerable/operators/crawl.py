"""Reports over landed crawl pages: the page-following rule and ingest completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerable.sources.jsonio import field, typed_boolean, typed_long, typed_string
from answerable.sources.pages import MAX_PAGES


def follow_page_chain(chosen: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages the crawler would have kept: page 1, then page k+1 while page k was kept,
    says ``has_more`` and still has quota, up to ``max_pages``.

    Page k is kept exactly when pages 1..k all have a usable landing and pages
    1..k-1 all allow continuing; both are running counts over one run's pages
    (a handful of rows per run, windowed by run_id).
    """
    pages = chosen.where(F.col("page") <= F.lit(max_pages)).select(
        "run_id",
        "page",
        "fetch_id",
        F.size("items").cast("long").alias("items"),
        (F.coalesce(F.col("has_more"), F.lit(False)) & (F.coalesce(F.col("quota_remaining"), F.lit(0)) > 0))
        .cast("int")
        .alias("go_on"),
    )
    upto = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    marked = pages.select(
        "*",
        F.count(F.lit(1)).over(upto).alias("_present"),
        F.coalesce(F.sum("go_on").over(before), F.lit(0)).alias("_continued"),
    )
    kept = (F.col("_present") == F.col("page")) & (F.col("_continued") == F.col("page") - 1)
    return marked.where(kept).select("run_id", "page", "fetch_id", "items")


def ingest_completeness_report(pages: DataFrame, chosen: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run: landings, usable and kept pages, items and populated fields, last flags.

    ``pages`` are the raw landings (only fetch_id and run_id are read) and
    ``chosen`` the winning usable landing of each run page.  Item counts are
    taken from each kept page's item array, so items are never exploded; the
    distinct questions of a run come from at most ``max_pages`` pages.
    """
    per_run = pages.groupBy("run_id").agg(F.count_distinct("fetch_id").alias("landings"))
    kept_page = F.col("page") <= F.lit(max_pages)
    per_page = chosen.select(
        "run_id", "page", "has_more", "quota_remaining",
        F.when(kept_page, F.transform("items", _item_presence)).alias("flags"),
    )
    stats = per_page.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("usable_pages"),
        F.count(F.when(kept_page, F.lit(1))).alias("kept_pages"),
        F.max_by(F.col("has_more"), F.when(kept_page, F.col("page"))).alias("last_has_more"),
        F.min(F.when(kept_page, F.col("quota_remaining"))).alias("min_quota_remaining"),
        F.sum(F.when(kept_page, F.size("flags"))).alias("items"),
        *[
            F.sum(F.when(kept_page, F.size(_flagged(name)))).alias(f"items_with_{name}")
            for name in ("title", "body", "label")
        ],
        F.flatten(F.collect_list(F.transform("flags", lambda f: f["question_id"]))).alias("_qids"),
    )
    counts = ("usable_pages", "kept_pages", "items", "items_with_title", "items_with_body", "items_with_label")
    distinct_q = F.size(F.array_distinct(F.filter("_qids", lambda q: q.isNotNull())))
    return per_run.join(stats, "run_id", "left").select(
        "run_id",
        "landings",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(distinct_q, F.lit(0)).cast("long").alias("distinct_questions"),
        "last_has_more",
        F.col("min_quota_remaining").cast("long").alias("min_quota_remaining"),
    )


def _flagged(name: str) -> Column:
    return F.filter("flags", lambda f: f[name])


def _item_presence(item: Column) -> Column:
    """An item's question id and whether its title, body and answered flag are present."""
    return F.struct(
        typed_long(field(item, "question_id")).alias("question_id"),
        typed_string(field(item, "title")).isNotNull().alias("title"),
        typed_string(field(item, "body")).isNotNull().alias("body"),
        typed_boolean(field(item, "is_answered")).isNotNull().alias("label"),
    )
