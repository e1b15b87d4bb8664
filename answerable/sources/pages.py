"""Landed API response pages: validate, choose one landing per run page, explode items.

A landing is usable when its HTTP status is 200 and its payload is one JSON
object whose ``items`` is an array.  A run may be restarted, landing a page
again later; for each (run_id, page) the usable landing with the latest
``fetched_at`` (then the greatest ``fetch_id``) wins.  The winner is chosen
with a ``max_by`` aggregation that combines partially on the map side, and
items are then exploded with their 0-based array position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerable.sources.jsonio import (
    computed_once,
    field,
    parse_sealed,
    trimmed,
    typed_boolean,
    typed_long,
    typed_number,
    typed_string,
    typed_string_array,
    whole_object,
)

MAX_PAGES = 3

RESPONSE_SCHEMA = "items array<variant>, has_more variant, quota_remaining variant"

LANDING_COLUMNS = ("fetch_id", "run_id", "run_date", "site", "tag", "to_date", "page", "fetched_at", "http_status")

ITEM_COLUMNS = (
    "run_id", "page", "position", "run_date", "site", "tag", "fetched_at", "question_id",
    "title", "body", "tags", "is_answered", "creation_date", "last_activity_date",
)


def parse_landings(pages: DataFrame) -> DataFrame:
    """One row per landing with the parsed response and the first reason it is unusable.

    A page landed twice repeats its row here; what follows keeps one of the copies
    without ever shuffling a payload for it.  ``computed_once`` keeps later filters
    from repeating the parse.
    """
    text = pages.select(*LANDING_COLUMNS, trimmed("payload").alias("_text"))
    parsed = computed_once(
        text, LANDING_COLUMNS,
        (F.col("_text").isNull() | (F.col("_text") == F.lit(""))).alias("_blank"),
        F.md5("_text").alias("_digest"),
        parse_sealed(F.col("_text"), RESPONSE_SCHEMA).alias("_sealed"),
    ).withColumn("_parsed", whole_object(F.col("_sealed"), F.col("_digest")))
    reason = (
        F.when(F.col("http_status") != F.lit(200), F.lit("http_status"))
        .when(F.col("_blank"), F.lit("empty"))
        .when(F.col("_parsed").isNull(), F.lit("malformed"))
        .when(F.col("_parsed.items").isNull(), F.lit("no_items"))
    )
    flagged = parsed.select(*LANDING_COLUMNS, reason.alias("reason"), "_parsed")
    usable = F.col("reason").isNull()
    return flagged.select(
        *LANDING_COLUMNS,
        "reason",
        F.when(usable, F.col("_parsed.items")).alias("items"),
        F.when(usable, typed_boolean(F.col("_parsed.has_more"))).alias("has_more"),
        F.when(usable, typed_number(F.col("_parsed.quota_remaining"))).alias("quota_remaining"),
    )


def quarantine_bad_pages(landings: DataFrame, *extra: str) -> DataFrame:
    """Unusable landings, each once: fetch_id, run_id, page, http_status, reason, and ``extra`` columns."""
    bad = landings.where(F.col("reason").isNotNull())
    return bad.select("fetch_id", "run_id", "page", "http_status", "reason", *extra).dropDuplicates(["fetch_id"])


def chosen_landings(landings: DataFrame) -> DataFrame:
    """The winning usable landing of every (run_id, page), all pages."""
    usable = landings.where(F.col("reason").isNull())
    order = F.struct("fetched_at", "fetch_id")
    payload = F.struct(
        "fetch_id", "run_date", "site", "tag", "to_date", "fetched_at", "items", "has_more", "quota_remaining"
    )
    return usable.groupBy("run_id", "page").agg(F.max_by(payload, order).alias("w")).select(
        "run_id", "page", "w.*"
    )


def limit_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every distinct landing within the page cap, whatever its status or flags."""
    return (
        pages.select("fetch_id", "run_id", "page")
        .where(F.col("page") <= F.lit(max_pages))
        .dropDuplicates(["fetch_id"])
    )


def item_fields(item: Column) -> list[Column]:
    return [
        typed_long(field(item, "question_id")).alias("question_id"),
        typed_string(field(item, "title")).alias("title"),
        typed_string(field(item, "body")).alias("body"),
        typed_string_array(field(item, "tags")).alias("tags"),
        typed_boolean(field(item, "is_answered")).alias("is_answered"),
        F.timestamp_seconds(typed_long(field(item, "creation_date"))).alias("creation_date"),
        F.timestamp_seconds(typed_long(field(item, "last_activity_date"))).alias("last_activity_date"),
    ]


def explode_items(chosen: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per item of each kept page (page <= max_pages) at its array position."""
    kept = chosen.where(F.col("page") <= F.lit(max_pages))
    exploded = kept.select(
        "run_id", "page", "run_date", "site", "tag", "fetched_at", "to_date",
        F.posexplode("items").alias("position", "item"),
    )
    return exploded.select(
        "run_id", "page", F.col("position").cast("int").alias("position"), "run_date", "site", "tag",
        "fetched_at", *item_fields(F.col("item")), "to_date",
    )


def ingest_question_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Landed pages to question items (the item table, keyed by run_id, page, position)."""
    return explode_items(chosen_landings(parse_landings(pages)), max_pages).select(*ITEM_COLUMNS)


def write_items(items: DataFrame, path: str) -> None:
    """Write the item table partitioned by run_date; only the run dates present are replaced."""
    (
        items.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )
