"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a forest of prefix tries over MinHash signatures.  Each trie
sorts documents by a few hash minima in a row, so that those which share a prefix of
any length stand together, and one sort links each to its neighbour for all lengths.
The prefix that counts starts at its longest and is shortened until it misses too few
pairs to matter, at most until two documents at the threshold meet in some trie with
the wanted probability.  Groups that meet anywhere are joined, and within them every
pair is compared exactly by its common shingles.

Documents with the same shingle set are one class from the start, so any number
of copies costs no more than one.  Large groups are compared in square tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable.llm.graph import components
from answerable.llm.storage import kept, whole_row
from answerable.llm.words import Words, blocks, byte_class, hash_between, mix, prefix_sums, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
TRIES, DEPTH = 16, 8
# Documents on one side of a tile; shingles that one comparison holds at once.
TILE_ROWS = 768
TILE_SHINGLES = 4096

_ALNUM = byte_class("alnum")
_random = np.random.default_rng(33)
_FACTORS = _random.integers(1, 1 << 32, TRIES * DEPTH, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, TRIES * DEPTH, dtype=np.uint32)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle; a text of fewer than five words is one shingle."""
    counts = np.diff(words.first)
    n = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    end = np.minimum(start + SHINGLE_WORDS, words.first[text + 1])
    hashes = hash_between(prefix_sums(words.hashes), start, end)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def alike(left: pa.Array, right: pa.Array, similarity: float = SIMILARITY) -> np.ndarray:
    """For each row, whether its two texts have at least the given similarity; texts without words have none."""
    sides = [shingles(split_words(texts, _ALNUM)) for texts in (left, right)]
    rows, hashes = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    twice = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
    common = np.bincount(rows[1:][twice], minlength=len(left))
    return (common > 0) & (common >= similarity * (np.bincount(rows, minlength=len(left)) - common) - 1e-3)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's class (a hash of its whole shingle set) and its keys in the tries."""
    for batch in batches:
        for low, high in blocks(batch["text"]):
            part = batch.slice(low, high - low)
            text, hashes = shingles(split_words(part["text"], _ALNUM))
            full, first = np.unique(text, return_index=True)
            sets = np.zeros((part.num_rows, 2), ">u8")
            minima = np.zeros((part.num_rows, TRIES * DEPTH), ">u2")
            if len(full):
                sets[full, 0] = mix(np.add.reduceat(hashes, first))
                sets[full, 1] = np.add.reduceat(mix(hashes + np.uint64(7)), first)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(TRIES * DEPTH):
                    # The low bits of the least value are as good as a hash of it.
                    least = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first)
                    minima[full, k] = (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
            wordy = np.isin(np.arange(part.num_rows), full)
            raw, keys = sets.tobytes(), minima.tobytes()
            size = 2 * DEPTH
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["print"],
                    pa.array([raw[16 * i : 16 * i + 16] if wordy[i] else None for i in range(part.num_rows)], pa.binary()),
                    pa.array(
                        [[keys[j : j + size] for j in range(i * size * TRIES, (i + 1) * size * TRIES, size)] if wordy[i] else None for i in range(part.num_rows)],
                        pa.list_(pa.binary()),
                    ),
                ],
                names=["doc_id", "print", "class", "keys"],
            )


def shortest_prefix(similarity: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix with which pairs at the threshold meet as often as wanted."""
    return next((d for d in range(depth, 1, -1) if 1 - (1 - similarity**d) ** tries >= recall), 1)


def shared_prefix(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many minima rows of keys have in common from the start."""
    return np.cumprod(one == other, axis=1).sum(axis=1)


def _fixed(column: pa.Array, size: int) -> np.ndarray:
    """Binary values of one size, as rows of bytes."""
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint8)[start : start + size * len(column)].reshape(-1, size)


def _neighbours(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between rows that follow each other; the first and last row of the task come with their keys."""
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if last is None:
                yield _edge(batch.slice(0, 1), 2 * part)
            else:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            keys, trie = _fixed(batch["key"], 2 * DEPTH).view(">u2"), batch["trie"].to_numpy()
            shared = np.where(trie[1:] == trie[:-1], shared_prefix(keys[1:], keys[:-1]), 0)
            found = np.flatnonzero(shared >= least)
            nodes = batch["node"]
            yield pa.RecordBatch.from_arrays(
                [nodes.take(pa.array(found)), nodes.take(pa.array(found + 1)), pa.array(shared[found], pa.int32()),
                 pa.nulls(len(found), pa.int32()), pa.nulls(len(found), pa.int32()), pa.nulls(len(found), pa.binary())],
                names=LINK_COLUMNS,
            )
            last = batch.slice(batch.num_rows - 1)
        if last is not None:
            yield _edge(last, 2 * part + 1)

    return run


LINK_COLUMNS = ["a", "b", "shared", "edge", "trie", "key"]


def _edge(row: pa.RecordBatch, place: int) -> pa.RecordBatch:
    node = row["node"]
    return pa.RecordBatch.from_arrays(
        [node, node, pa.array([0], pa.int32()), pa.array([place], pa.int32()), row["trie"], row["key"]], names=LINK_COLUMNS
    )


def candidate_links(classes: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links (a, b) that connect all classes which share a long enough prefix in any trie."""
    least = shortest_prefix(similarity, recall)
    rows = classes.select(F.posexplode("keys").alias("trie", "key"), F.col("class").alias("node"))
    order = ["trie", "key", "node"]
    # Parts of equal size, whatever number of documents share a prefix.
    tries = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = kept(
        tries.mapInArrow(_neighbours(least), "a binary, b binary, shared int, edge int, trie int, key binary"), "neighbours"
    )
    # Two rows for each task: the last one of a part and the first one of the next are neighbours as well.
    edges = found.where("edge is not null").orderBy("edge").collect()
    between = []
    for one, other in zip(edges[1::2], edges[2::2]):
        keys = [np.frombuffer(row.key, ">u2")[None] for row in (one, other)]
        if one.trie == other.trie:
            between.append((one.a, other.a, int(shared_prefix(*keys)[0])))
    borders = classes.sparkSession.createDataFrame(between, "a binary, b binary, shared int")
    pairs = found.where("edge is null").select("a", "b", "shared").union(borders)
    longest = kept(
        pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("shared").alias("shared")), "pairs"
    )
    counts = {row.shared: row["count"] for row in longest.groupBy("shared").count().collect()}  # one row for each length
    return longest.where(F.col("shared") >= prefix_length(counts, least, recall)).select("a", "b")


def prefix_length(pairs: dict[int, int], least: int, recall: float, depth: int = DEPTH) -> int:
    """Shorten the prefix from ``depth`` until it misses no more pairs than the recall allows, at most to ``least``.

    ``pairs`` counts the pairs whose longest common prefix has each length, from ``least`` on.
    """
    length, missed = depth, sum(n for shared, n in pairs.items() if shared < depth)
    while length > least and missed > (1 - recall) * sum(pairs.values()):
        length -= 1
        missed -= pairs.get(length, 0)
    return length


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set has in common with each right one."""
    out = np.zeros((len(left), len(right)), np.float32)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    row = lambda sets: np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    sides = []
    for sets in (left, right):
        flat, rows = np.concatenate(sets), row(sets)
        at = np.minimum(np.searchsorted(both, flat), max(len(both) - 1, 0))
        same = both[at] == flat if len(both) else np.zeros(len(flat), bool)
        order = np.argsort(at[same], kind="stable")
        sides.append((rows[same][order], at[same][order]))
    for low in range(0, len(both), TILE_SHINGLES):
        part = []
        for (rows, at), sets in zip(sides, (left, right)):
            a, b = np.searchsorted(at, [low, low + TILE_SHINGLES])
            held = np.zeros((len(sets), min(TILE_SHINGLES, len(both) - low)), np.float32)
            held[rows[a:b], at[a:b] - low] = 1
            part.append(held)
        out += part[0] @ part[1].T
    return out


def _compare(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        """Per document class of a tile: how many documents it is linked to here, and a class it is joined with."""
        # A carrier that is repeated in the table comes more than once.
        _, once = np.unique(np.array(table["class"].to_pylist(), object), return_index=True)
        table = table.take(pa.array(once))
        classes, copies, sides = table["class"].to_pylist(), table["copies"].to_numpy(), table["side"].to_numpy()
        sets: list[np.ndarray] = []
        texts = table["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        for low, high in blocks(texts):
            text, hashes = shingles(split_words(texts.slice(low, high - low), _ALNUM))
            ends = np.searchsorted(text, np.arange(high - low + 1))
            sets += [hashes[a:b] for a, b in zip(ends[:-1], ends[1:])]
        left = np.flatnonzero(sides != 1)
        right = np.flatnonzero(sides != 0)
        common = _common([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets], np.float32)
        linked = common >= np.float32(similarity) * (sizes[left][:, None] + sizes[right] - common) - np.float32(1e-3)
        links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
        if len(left) == len(sets) and len(right) == len(sets):
            np.fill_diagonal(linked, False)
            links += linked @ copies
        else:
            links[left] += linked @ copies[right]
            links[right] += linked.T @ copies[left]
        a, b = np.nonzero(linked)
        a, b = left[a], right[b]
        while len(a):
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
        return pa.table(
            {
                "class": pa.array(classes, pa.binary()),
                "links": pa.array(links),
                "head": pa.array([classes[i] for i in label.tolist()], pa.binary()),
            }
        )

    return run


def _placed_rows(documents: DataFrame, similarity: float, recall: float) -> DataFrame:
    """For each document: ``doc_id``, ``print`` (a hash of its text), both of the first document of
    its class as ``class_id`` and ``class_print``, and ``n_links``."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    signed = kept(texts.mapInArrow(_sign, "doc_id long, print long, class binary, keys array<binary>"), "signatures")
    known = signed.where("class is not null and doc_id is not null")
    classes = known.groupBy("class").agg(
        F.min(F.struct("doc_id", "print")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys")
    )
    classes = kept(classes.select("class", "first.*", "copies", "keys"), "classes")
    groups = kept(components(candidate_links(classes, similarity, recall)), "candidates")

    # Members of a large group are dealt over blocks; each pair of blocks is one tile.
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("blocks"))
    member = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    member = member.join(classes.drop("keys"), F.col("node") == F.col("class"))
    with_text = texts.join(member.drop("node"), ["doc_id", "print"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = with_text.select("class", "copies", "text", "component", "block", other).select(
        "class",
        "copies",
        "text",
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    compared = kept(
        tiles.groupBy("component", "low", "high").applyInArrow(_compare(similarity), "class binary, links long, head binary"),
        "links",
    )
    joined = components(compared.where("class != head").select(F.col("head").alias("a"), F.col("class").alias("b")).distinct())
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    placed = (
        classes.select("class", "doc_id", "print", "copies")
        .join(links, "class", "left")
        .join(joined.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    heads = placed.groupBy("component").agg(F.min(F.struct("doc_id", "print")).alias("head"))
    placed = placed.join(heads, "component").select(
        "class", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        signed.select("doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"))
        .join(placed, "class", "left")
        .select(
            "doc_id",
            "print",
            F.coalesce("head.doc_id", "doc_id").alias("class_id"),
            F.coalesce("head.print", "print").alias("class_print"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def join_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For each document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents with at least the given similarity, exact copies
    included.  ``class_id`` is the smallest doc_id of all documents that such links connect.
    A text without words, or null, is linked to nothing and is its own class, as is a
    document without an id (its class_id is null).  Repeated rows are copies like any others.
    """
    return _placed_rows(documents, similarity, recall).select("doc_id", "class_id", "n_links")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of one with a smaller doc_id; all columns stay.

    Different texts with the same doc_id are documents of their own.  Of rows that repeat both,
    one stays if the document does.  Rows without an id all stay."""
    placed = _placed_rows(documents, SIMILARITY, RECALL)
    going = placed.where("doc_id != class_id or print != class_print").select("doc_id", "print").distinct()
    row = whole_row(documents)
    keyed = documents.select(row, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"))
    left = keyed.join(going, ["doc_id", "print"], "left_anti")
    # The join has brought equal rows together, so that counting them moves nothing.
    nth = F.row_number().over(Window.partitionBy("doc_id", "print").orderBy("doc_id"))
    return left.select("row", nth.alias("nth")).where("nth = 1 or row.doc_id is null").select("row.*")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return join_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
