"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log messages are: first by their
number of words, then by their leading words.  Words with digits are variable
fields.  Below that, a longer line has one template for each quarter of its other
words, in which that quarter is variable too; so lines that differ in one place
share a template.  At least half of a template's words are constant; a line with more
fields, such as a row of numbers, recurs only where all its words do.

Of all documents with a template, the one with the smallest id keeps its line.  The
others lose it, but for near duplicates of the keeper as a whole, which are left to
whole-document deduplication.  A sketch of each document finds those that may be near
duplicates; their shingles are then compared exactly.

What recurs grows with the documents, so joins with it are planned as shuffles at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.near_duplicates import alike
from answerable.llm.storage import kept, whole_row
from answerable.llm.words import blocks, byte_class, hash_spans, mix, split_words, text_bytes

LEADING_WORDS = 2
# Lines with at least so many words have templates with a variable quarter.
LONG_LINE = 12
# Shorter lines are never dropped: they recur by chance.
SHORT_LINE = 3
# Word runs that a document's sketch is made from.
RUN_WORDS = 5
# Documents whose sketches differ in fewer of their 64 bits are compared exactly.  Near duplicates
# differ in 6 on average, and practically never in so many; unrelated documents differ in 32.
CLOSE_BITS = 20

_VISIBLE = byte_class("visible")
_ALNUM = byte_class("alnum")
_FIELD = np.uint64(0x5DEECE66D)


def sketches(tokens: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """64 bits for each of ``count`` texts: one for the least hash among each 64th of its word runs.

    Two texts differ in about half of the bits if they share no run, and in fewer the more
    they share.  A 64th without any run takes the least hash of the next one that has some.
    """
    runs = tokens.copy()
    for ahead in range(1, min(RUN_WORDS, len(tokens))):
        same = texts[ahead:] == texts[:-ahead]
        runs[:-ahead] = np.where(same, mix(runs[:-ahead] + tokens[ahead:]), runs[:-ahead])
    runs = mix(runs)
    none = np.uint64((1 << 64) - 1)
    least = np.full(64 * count, none)
    np.minimum.at(least, texts * 64 + (runs >> np.uint64(58)).astype(np.int64), runs)
    least = least.reshape(count, 64)
    place = np.arange(128)
    filled = np.where(np.tile(least != none, 2), place, 127)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :64]
    values = np.take_along_axis(least, source % 64, 1) + (source - place[:64]).astype(np.uint64)
    return np.packbits((mix(values) >> np.uint64(63)).astype(np.uint8), axis=1).view(np.int64).ravel()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line that may be dropped: its document with a sketch, its number and templates."""
    for batch in batches:
        for low, high in blocks(batch["text"]):
            part = batch.slice(low, high - low)
            words = split_words(part["text"], _VISIBLE, lower=False)
            if not len(words.hashes):
                continue
            digits = np.append(0, np.cumsum((words.data >= 48) & (words.data <= 57)))
            field = digits[words.ends] > digits[words.starts]
            breaks = np.append(0, np.cumsum(words.data == 10))[words.starts]
            texts = words.texts
            first = np.flatnonzero((np.diff(breaks, prepend=-1) != 0) | (np.diff(texts, prepend=-1) != 0))
            last = np.append(first[1:], len(texts))
            text, count = texts[first], last - first
            constant = np.append(0, np.cumsum(~field))
            general = 2 * (constant[last] - constant[first]) >= count
            tokens = np.where(field & np.repeat(general, count), _FIELD, words.hashes)
            whole = hash_spans(tokens, first, last)
            leading = np.minimum(LEADING_WORDS, count)
            leaf = mix(hash_spans(tokens, first, first + leading) + count.astype(np.uint64))
            keys, used_keys = [mix(whole ^ leaf)], [count > SHORT_LINE]
            rest = count - leading
            for quarter in range(4):
                a = first + leading + rest * quarter // 4
                b = first + leading + rest * (quarter + 1) // 4
                outside = constant[last] - constant[b] + constant[a] - constant[first]
                used_keys.append((count >= LONG_LINE) & (2 * outside >= count))
                long = np.flatnonzero(used_keys[-1])
                key = np.zeros(len(first), np.uint64)
                ahead = hash_spans(tokens, first[long], a[long])
                key[long] = mix(ahead * np.uint64(3) + hash_spans(tokens, b[long], last[long]) + leaf[long] + np.uint64(quarter))
                keys.append(key)
            line = breaks[first] - np.append(0, np.cumsum(words.data == 10))[text_bytes(part["text"])[1][:-1]][text]
            used = np.flatnonzero(count > SHORT_LINE)
            chosen = np.stack(used_keys, 1)[used]
            sizes = chosen.sum(1)
            flat = np.stack(keys, 1)[used][chosen]
            keep = pa.array(text[used])
            plain = split_words(part["text"], _ALNUM)
            sketch = sketches(plain.hashes, plain.texts, part.num_rows)
            # A document's hash and sketch come with its first line alone.  Texts without letters or digits are no
            # copies of each other and have no hash.
            later = np.diff(text[used], prepend=-1) == 0
            wordless = (np.diff(plain.first) == 0)[text[used]]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(keep),
                    part["uid"].take(keep),
                    pa.array(part["print"].to_numpy()[text[used]], mask=later | wordless),
                    pa.array(sketch[text[used]], mask=later),
                    pa.array(line[used], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat.astype(np.int64))),
                ],
                names=["doc_id", "uid", "print", "sketch", "line", "templates"],
            )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in blocks(batch["text"]):
            part = batch.slice(low, high - low)
            yield part.select(["uid", "keeper"]).filter(pa.array(alike(part["text"], part["keeper_text"])))


def near_duplicates_among(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (uid, keeper) whose texts are near duplicates; ``texts`` has uid and text."""
    wanted = pairs.select("uid").union(pairs.select("keeper")).distinct()
    texts = kept(texts.join(wanted.hint("merge"), "uid", "left_semi").dropDuplicates(["uid"]), "compared_texts")
    keepers = texts.select(F.col("uid").alias("keeper"), F.col("text").alias("keeper_text"))
    return pairs.join(texts, "uid").join(keepers, "keeper").select("uid", "keeper", "text", "keeper_text").mapInArrow(_alike, "uid long, keeper long")


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``row`` (all columns of a document), ``kept_text``, ``n_lines`` and ``n_dropped``.

    ``kept_text`` is the text without its dropped lines; the others keep their order and
    their line ends.  Null and empty texts stay as they are.  No id counts as the largest; of
    different documents with the smallest id, one keeps the line.
    """
    uid = F.xxhash64("doc_id", "text")
    parsed = documents.select(
        F.col("doc_id").cast("long"), uid.alias("uid"), F.xxhash64("text").alias("print"), "text"
    ).mapInArrow(_parse, "doc_id long, uid long, print long, sketch long, line int, templates array<long>")
    lines = kept(parsed, "lines")
    # Most templates occur once, so they are counted alone before anything else of a line is moved.
    templates = lines.select(F.explode("templates").alias("template"))
    recurring = kept(templates.groupBy("template").count().where("count > 1").select("template"), "recurring_templates")
    owner = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    found = kept(
        lines.select("uid", "line", owner.alias("owner"), F.explode("templates").alias("template")).join(
            recurring.hint("merge"), "template", "left_semi"
        ),
        "recurring_lines",
    )
    keepers = found.groupBy("template").agg(F.min_by("uid", "owner").alias("keeper"))
    shared = found.join(keepers, "template").where("uid != keeper").select("uid", "line", "keeper").distinct()
    shared = kept(shared, "shared_lines")

    known = lines.where("sketch is not null").select("uid", "print", "sketch").dropDuplicates(["uid"])
    of_keeper = known.toDF("keeper", "keeper_print", "keeper_sketch")
    pairs = shared.select("uid", "keeper").distinct().join(known, "uid").join(of_keeper, "keeper")
    close = F.bit_count(F.col("sketch").bitwiseXOR(F.col("keeper_sketch"))) < CLOSE_BITS
    # Equal texts are known by their hashes; only different ones are ever compared.
    equal = F.coalesce(F.col("print") == F.col("keeper_print"), F.lit(False))
    pairs = kept(pairs.where(close).select("uid", "keeper", equal.alias("equal")), "close_pairs")
    copies = near_duplicates_among(pairs.where("not equal").drop("equal"), documents.select(uid.alias("uid"), "text"))
    copies = copies.union(pairs.where("equal").select("uid", "keeper"))
    dropped = shared.join(copies, ["uid", "keeper"], "left_anti").groupBy("uid").agg(F.collect_set("line").alias("dropped"))
    dropped = kept(dropped, "dropped_lines")
    row = whole_row(documents)
    joined = documents.select(row, uid.alias("uid")).join(dropped.hint("merge"), "uid", "left")
    parts = F.split("row.text", "\n", -1)
    rest = F.filter(parts, lambda _, i: ~F.array_contains("dropped", i))
    return joined.select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n")).alias("kept_text"),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that it shares with other documents."""
    found = drop_recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_dropped")
