"""Find benchmark passages inside documents by Wu-Manber search over words.

Every benchmark item gives windows of consecutive words.  The search looks at
the last word pair of the place where a window could stand.  A shift table says
how far the next possible place is, so that most pairs of a text are never
looked at.  Where the shift is zero, the pair's hash picks the windows that end
so, and their words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.storage import beside_row, whole_row
from answerable.llm.words import blocks, byte_class, mix, split_words

WINDOW_WORDS = 10
# Benchmark text that one search table holds; a larger benchmark takes several passes.
PATTERN_BYTES = 1 << 24
SHIFT_BITS = 20
# Texts are searched in stretches of this many words, many at a time.
STRETCH_WORDS = 512

_ALNUM = byte_class("alnum")


class Patterns:
    """Windows of one length with their shift table and their buckets by last word pair."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        ends = self._blocks(windows)
        order = np.argsort(ends[:, -1], kind="stable")
        self.windows, self.items, self.suffixes = windows[order], items[order], ends[order, -1]
        longest = self.length - self.block + 1
        self.shifts = np.full(1 << SHIFT_BITS, longest, np.int16)
        for place in range(ends.shape[1]):
            slots = self._slot(ends[:, place])
            self.shifts[slots] = np.minimum(self.shifts[slots], ends.shape[1] - 1 - place)

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        if self.block == 1:
            return words
        return mix(words[..., :-1] * np.uint64(3) + words[..., 1:])

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start in the words of texts that begin at ``first``, and each one's number.

        All stretches move on at once, each by its own shift."""
        lengths = np.diff(first)
        stretches = -(-np.maximum(lengths - self.length + 1, 0) // STRETCH_WORDS)
        text = np.repeat(np.arange(len(lengths)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        # `at` is the last word of the place in question, `stop` the one after the stretch's last.
        at = first[text] + nth * STRETCH_WORDS + self.length - 1
        stop = np.minimum(at + STRETCH_WORDS, first[text + 1])
        starts, numbers = [], []
        while len(at):
            block = words[at] if self.block == 1 else mix(words[at - 1] * np.uint64(3) + words[at])
            shift = self.shifts[self._slot(block)]
            here = np.flatnonzero(shift == 0)
            if len(here):
                low = np.searchsorted(self.suffixes, block[here], "left")
                count = np.searchsorted(self.suffixes, block[here], "right") - low
                begin = np.repeat(at[here] - self.length + 1, count)
                number = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                same = np.ones(len(begin), bool)
                for k in range(self.length):
                    same[same] = words[begin[same] + k] == self.windows[number[same], k]
                starts.append(begin[same])
                numbers.append(number[same])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *numbers])


def build_patterns(texts: list[str], length: int) -> list[Patterns]:
    """The windows of all texts by length; items are numbered as they come."""
    words = split_words(pa.array(texts, pa.string()), _ALNUM)
    counts = np.diff(words.first)
    out = []
    for size in sorted({min(int(n), length) for n in counts if n}):
        items = np.flatnonzero(counts == size) if size < length else np.flatnonzero(counts >= length)
        windows = counts[items] - size + 1
        item = np.repeat(items, windows)
        start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        out.append(Patterns(words.hashes[start[:, None] + np.arange(size)], item))
    return out


def _search(patterns, ids: list[str | None], last: bool):
    """Adds to each text's hit words and found items those of one set of patterns.
    The last search leaves out the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch["text"]):
                part = batch.slice(low, high - low)
                words = split_words(part["text"], _ALNUM)
                counts = np.diff(words.first)
                hit = np.zeros(len(words.hashes) + 1, np.int32)
                found = []
                for table in patterns.value:
                    starts, numbers = table.find(words.hashes, words.first)
                    np.add.at(hit, starts, 1)
                    np.add.at(hit, starts + table.length, -1)
                    text = np.searchsorted(words.first, starts, "right") - 1
                    found.append(np.unique(text * len(ids) + table.items[numbers]))
                hit = np.cumsum(hit[:-1]) > 0
                found = np.concatenate(found) if found else np.zeros(0, np.int64)
                items: list[list[str]] = [x or [] for x in part["items"].to_pylist()]
                for text, item in zip((found // max(1, len(ids))).tolist(), (found % max(1, len(ids))).tolist()):
                    if ids[item] is not None:
                        items[text].append(ids[item])
                spots = part["hits"].to_pylist()
                where = np.flatnonzero(hit)
                for text, own in _by_text(where, words.first):
                    spots[text] = np.union1d(spots[text] or [], own).astype(np.int64).tolist()
                columns = {
                    "row": part["row"],
                    "n_words": pa.array(counts, pa.int64()),
                    "hits": pa.array(spots, pa.list_(pa.int64())),
                    "items": pa.array(items, pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(columns if last else columns | {"text": part["text"]})

    return run


def _by_text(places: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Word places within their texts, for each text that has any."""
    text = np.searchsorted(first, places, "right") - 1
    for number in np.unique(text):
        yield int(number), places[text == number] - first[number]


def _parts(benchmark: DataFrame, size: int) -> Iterator[tuple[list[str | None], list[str], bool]]:
    """The benchmark's ids and texts, about ``size`` bytes at a time, and whether they are the last."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if held >= size:
            yield ids, texts, False
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1])
    yield ids, texts, True


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, pattern_bytes: int = PATTERN_BYTES
) -> DataFrame:
    """For each document: ``row`` (all its columns), ``n_words``, ``hits`` (the places, from 0, of its
    words that lie in any benchmark window) and ``items`` (the ids of the items found, sorted as text).

    Words are runs of ASCII letters (case folded), digits and non-ASCII characters.  An item
    of fewer than ``window`` words is one window; one without words, or null, is never found.
    Items without an id mark words but are not listed, and repeated items are listed once.
    A null document text has no words; repeated documents are searched each by itself.
    The benchmark is searched in parts of ``pattern_bytes``, one after another over the same
    rows, so that what a task holds does not grow with the benchmark.
    """
    columns = "n_words long, hits array<long>, items array<string>"
    found = documents.select(
        whole_row(documents),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
        "text",
    )
    for ids, texts, last in _parts(benchmark, pattern_bytes):
        patterns = documents.sparkSession.sparkContext.broadcast(build_patterns(texts, window))
        found = found.mapInArrow(_search(patterns, ids, last), beside_row(documents, columns if last else f"{columns}, text string"))
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    return find_benchmark(documents, benchmark).where(F.size("hits") == 0).select("row.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark windows, and in how many items'."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
