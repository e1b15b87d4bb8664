"""Write web pages as WARC archives and read them back in parallel.

An archive is read in splits, at every place where a record could begin.  Each
task gives the offset of every candidate and that of its successor, which the
record's length implies.  Only candidates that the chain from the file's start
reaches are records; pointer jumping finds them in few rounds.  So a page that
itself holds the opening line of a record is never taken apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable.llm.storage import kept
from answerable.workspace import new_location

MAGIC = "WARC/1.1\r\n"
# Rows up to which a table is sent to every task; a larger one is joined by a shuffle.
SMALL_ROWS = 100_000

_LENGTH = re.compile(rb"(?:^|\r\n)Content-Length: (\d{1,15})(?=\r\n|$)")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, five hex digits at a time."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each page (page_id, url, html); a null html is empty.

    Of pages with equal html, that with the smallest id is written as a response.  The others
    become revisits, which name the response and have no payload of their own.  A page without
    an id revisits another one, or is a response where no equal page has an id.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", sha1_base32(F.encode("html", "UTF-8")))
    repeated = kept(page.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    repeated = F.broadcast(repeated) if repeated.count() <= SMALL_ROWS else repeated
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, line("WARC-Refers-To", urn("first"))).otherwise(""),
        line("X-Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Length", F.when(again, 0).otherwise(F.octet_length("html")).cast("string")),
        F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("html")),
        # The writer adds the last line feed.
        F.lit("\r\n\r"),
    )
    page.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the opening lines of possible records, in the order of each split."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value")
    )


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each segment's place in its split, its length, and how far on the record's successor begins."""
    last, place = None, 0
    for batch in batches:
        rows = []
        for file, split, value in zip(batch["file"].to_pylist(), batch["split"].to_pylist(), batch["value"]):
            value = value.as_py()
            place = place if (file, split) == last else 0
            last = (file, split)
            head = value.find(b"\r\n\r\n")
            length = _LENGTH.search(value, 0, head) if head >= 0 else None
            size = head + 4 + int(length[1]) if length else None
            rows.append((file, split, place, len(value) + len(MAGIC), size and size + 4 + len(MAGIC)))
            place += len(value) + len(MAGIC)
        names = ("file", "split", "place", "size", "step")
        kinds = (pa.string(), *[pa.int64()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=names)


def reachable(links: DataFrame) -> DataFrame:
    """(file, at) of all records that the chain from each file's first one reaches.

    ``links`` has file, at and next.  Each round doubles how far a link leads and how much of
    the chain is known."""
    reached = links.where(F.col("at") == len(MAGIC)).select("file", "at")
    while True:
        ahead = reached.join(links, ["file", "at"]).select("file", F.col("next").alias("at"))
        more = kept(reached.union(ahead.join(links.select("file", "at"), ["file", "at"])).distinct(), "reached")
        if more.count() == reached.count():
            return more
        reached = more
        on = links.select("file", F.col("at").alias("next"), F.col("next").alias("beyond"))
        # A link whose end is known keeps leading there.
        links = kept(links.join(on, ["file", "next"], "left").select("file", "at", F.coalesce("beyond", "next").alias("next")), "jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``header`` and ``payload`` (binary) of every record; archives may be of any size."""
    found = kept(_segments(spark, path).mapInArrow(_candidates, "file string, split long, place long, size long, step long"), "candidates")
    # A split begins where the ones before it ended.
    order = Window.partitionBy("file").orderBy("split")
    starts = found.groupBy("file", "split").agg(F.sum("size").alias("n")).withColumn("start", F.sum("n").over(order) - F.col("n"))
    placed = found.join(starts.drop("n"), ["file", "split"]).withColumn("at", F.col("start") + F.col("place"))
    placed = kept(placed.withColumn("next", F.col("at") + F.col("step")), "placed")
    real = reachable(placed.where("next is not null").select("file", "at", "next")).withColumn("real", F.lit(True))
    # Segments that no chain reaches belong to the record before them.
    before = Window.partitionBy("file").orderBy("at")
    owned = placed.join(real, ["file", "at"], "left").withColumn("record", F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(before))
    parts = kept(owned.where("record is not null").select("file", "split", "place", "at", "record"), "parts")
    split_up = parts.where("at != record").select("file", "record").distinct().withColumn("several", F.lit(True))
    parts = parts.join(split_up, ["file", "record"], "left")
    parts = F.broadcast(parts) if parts.count() <= SMALL_ROWS else parts
    texts = _segments(spark, path).mapInArrow(_with_place, "file string, split long, place long, value binary").join(parts, ["file", "split", "place"])
    several = (
        texts.where("several")
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select(F.expr(f"aggregate(slice(parts, 2, size(parts)), parts[0].value, (a, b) -> concat(a, encode('{MAGIC[:-2]}\\r\\n', 'UTF-8'), b.value))").alias("value"))
    )
    whole = texts.where("several is null").select("value").union(several)
    return whole.mapInArrow(_open, "header string, payload binary")


def _with_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, at = None, 0
    for batch in batches:
        places = []
        for file, split, value in zip(batch["file"].to_pylist(), batch["split"].to_pylist(), batch["value"]):
            at = at if (file, split) == last else 0
            last = (file, split)
            places.append(at)
            at += len(value.as_buffer()) + len(MAGIC)
        yield pa.RecordBatch.from_arrays([batch["file"], batch["split"], pa.array(places, pa.int64()), batch["value"]], names=["file", "split", "place", "value"])


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers, payloads = [], []
        for value in batch["value"].to_pylist():
            head = value.find(b"\r\n\r\n")
            length = int(_LENGTH.search(value, 0, head)[1])
            headers.append(value[:head].decode("utf-8", "replace"))
            payloads.append(value[head + 4 : head + 4 + length])
        yield pa.RecordBatch.from_arrays([pa.array(headers, pa.string()), pa.array(payloads, pa.binary())], names=["header", "payload"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and report what is read back: size, digest and kind of each."""
    path = new_location(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    field = lambda name, pattern: F.regexp_extract("header", rf"(?:^|\r\n){name}: {pattern}", 1)
    number = lambda name, pattern: F.nullif(field(name, pattern), F.lit("")).cast("long")
    kind = field("WARC-Type", r"(\w+)")
    return read_archives(spark, path).select(
        number("WARC-Record-ID", r"<urn:page:(-?\d*)>").alias("page_id"),
        F.when(kind == "revisit", number("X-Payload-Length", r"(\d+)")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(kind == "revisit", field("WARC-Payload-Digest", r"sha1:(\w+)")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        kind.alias("record_type"),
        number("WARC-Refers-To", r"<urn:page:(-?\d*)>").alias("refers_to"),
    )
