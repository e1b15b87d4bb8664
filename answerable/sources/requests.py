"""Logged scoring requests: parse ``{"data": "<text>"}`` payloads and quarantine the rest.

A request is valid when its payload, ignoring surrounding white space, is
exactly one JSON object whose ``data`` holds a JSON string.  Everything is a
column expression, so parsing runs inside the scan's stage and the same code
serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerable.sources.jsonio import computed_once, parse_sealed, trimmed, variant_type, whole_object

REQUEST_COLUMNS = ("request_id", "client_id", "received_at")


def with_request_parts(requests: DataFrame) -> DataFrame:
    """Add question, valid and reason (first failing check) to each request row.

    ``computed_once`` keeps later filters from repeating the parse.
    """
    cols = requests.columns
    text = requests.select(*cols, trimmed("payload").alias("_text"))
    parsed = computed_once(
        text, cols,
        (F.col("_text").isNull() | (F.col("_text") == F.lit(""))).alias("_blank"),
        F.md5("_text").alias("_digest"),
        parse_sealed(F.col("_text"), "data variant").alias("_sealed"),
    )
    whole = parsed.select(*cols, "_blank", whole_object(F.col("_sealed"), F.col("_digest")).alias("_object"))
    typed = whole.select("*", F.col("_object.data").alias("_data"), variant_type(F.col("_object.data")).alias("_type"))
    reason = (
        F.when(F.col("_blank"), F.lit("missing"))
        .when(F.col("_object").isNull(), F.lit("malformed"))
        .when(F.col("_data").isNull() | F.is_variant_null(F.col("_data")), F.lit("no_data"))
        .when(F.col("_type") != F.lit("STRING"), F.lit("not_text"))
    )
    flagged = typed.select(*cols, "_data", reason.alias("reason"))
    return flagged.select(
        *cols,
        F.when(F.col("reason").isNull(), F.variant_get(F.col("_data"), "$", "string")).alias("question"),
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (client retries repeat the whole row)."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, client_id, received_at, question, valid."""
    base = distinct_requests(requests.select(*REQUEST_COLUMNS, "payload"))
    return with_request_parts(base).select(*REQUEST_COLUMNS, "question", "valid")


def quarantine_bad_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with the first reason that applies."""
    base = distinct_requests(requests.select(*REQUEST_COLUMNS, "payload"))
    return (
        with_request_parts(base)
        .where(~F.col("valid"))
        .select(*REQUEST_COLUMNS, "reason")
    )
