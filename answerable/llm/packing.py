"""Pack tokenised documents into training sequences of a fixed length.

Every document becomes its token ids and one closing id.  Documents longer than
a sequence are cut into full pieces, with the shorter rest first; no others are
cut.  Pieces are then placed by the sum-of-squares rule, the longest first: of
the open sequences with room, take the one after which the squares of the
numbers of open sequences per residual gap add up to the least.  A new sequence
is opened where none has room; with pieces in this order, that needs fewer
sequences than opening one whenever the squares favour it.

Pieces are dealt evenly over tasks, each of which fills its own sequences, so a
task holds only a few numbers for each of its pieces.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.storage import kept
from answerable.llm.words import BLOCK_BYTES, blocks, hash_runs, text_bytes

SEQUENCE_TOKENS = 2048
END_ID = 0
END_OF_TEXT = "<|endoftext|>"
# Pieces that one task packs: enough that its last, partly filled sequences do not count.
PIECES_PER_TASK = 50_000

# How the vocabulary's makers split text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-level vocabulary: one line for each token, base64 bytes and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of many texts at once.

    Text is cut before single spaces between visible characters, where no token
    can reach across.  Each distinct stretch is tokenised once and its ids are
    remembered, up to ``remembered`` stretches; then the memory starts anew.  The
    end-of-text mark inside a text is one token, with the id after the last rank.
    """

    def __init__(self, ranks: dict[bytes, int], remembered: int = 1_000_000):
        import tiktoken

        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = np.zeros(max(ranks.values()) + 2, np.int64)
        for token, rank in [*ranks.items(), *((text.encode(), rank) for text, rank in special.items())]:
            self.token_bytes[rank] = len(token)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids start."""
        data, offsets = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        heads = offsets[:-1][np.diff(offsets) > 0]
        starts = np.sort(np.concatenate([heads, self._cuts(data, offsets)]))
        ends = np.append(starts[1:], len(data))
        # A text's first stretch has no space before it, so it must not follow another one.
        opens = np.zeros(len(starts), bool)
        opens[np.searchsorted(starts, heads)] = True
        hashes = (hash_runs(data, starts, ends) << np.uint64(1)) | opens
        distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.remembered:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        new |= at == len(self.hashes)
        self._learn(data, distinct[new], at[new], starts[where[new]], ends[where[new]], opens[where[new]])
        at = np.searchsorted(self.hashes, distinct)[which]
        lengths = self.counts[at]
        reached = np.cumsum(lengths)
        ids = self.ids[np.arange(reached[-1]) + np.repeat(self.begins[at] - reached + lengths, lengths)]
        return ids, np.append(0, reached)[np.searchsorted(starts, offsets)]

    def _learn(self, data, hashes, places, starts, ends, opens) -> None:
        raw = data.tobytes()
        text = lambda chosen: [raw[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())]
        first = [self.encoding.encode_to_numpy(x.decode(), allowed_special="all") for x in text(opens)]
        joined = self.encoding.encode_to_numpy(b"".join(text(~opens)).decode(), allowed_special="all")
        reach = np.searchsorted(np.cumsum(self.token_bytes[joined]), np.cumsum((ends - starts)[~opens])) + 1
        counts, begins = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        counts[opens] = [len(x) for x in first]
        counts[~opens] = np.diff(reach, prepend=0)
        for chosen, base in ((opens, 0), (~opens, int(counts[opens].sum()))):
            begins[chosen] = base + np.cumsum(counts[chosen]) - counts[chosen]
        self.begins = np.insert(self.begins, places, begins + len(self.ids))
        self.counts = np.insert(self.counts, places, counts)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.ids = np.concatenate([self.ids, *first, joined])

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Spaces inside a text between characters that surely are not white space: visible ASCII, and
        two-byte characters but for those that start with 0xC2."""
        at = np.flatnonzero(data[1:-1] == 32) + 1
        after, before = data[at + 1], data[at - 1]
        lead = data[np.maximum(at - 2, 0)]
        right = ((after > 32) & (after < 127)) | ((after >= 0xC3) & (after < 0xE0))
        left = ((before > 32) & (before < 127)) | ((before >= 0x80) & (before < 0xC0) & (lead >= 0xC3) & (lead < 0xE0))
        at = at[left & right]
        text = np.searchsorted(offsets, at, "right") - 1
        return at[(at > offsets[text]) & (at + 1 < offsets[text + 1])]


_encoders: dict[int, Encoder] = {}


def _cut_pieces(ranks, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(len(ranks.value)) or _encoders.setdefault(len(ranks.value), Encoder(ranks.value))
        closing = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            for low, high in blocks(batch.column(1), 2 * BLOCK_BYTES):
                ids, first = encoder.encode(batch.column(1).slice(low, high - low))
                raw = ids.astype("<u4").tobytes()
                rows = []
                for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    whole = raw[4 * a : 4 * b] + closing
                    start, piece, n = 0, 0, b - a + 1
                    while start < n:
                        upto = start + ((n - start - 1) % capacity + 1)
                        rows.append((row, piece, start, upto - start, zlib.crc32(whole[4 * start : 4 * upto])))
                        start, piece = upto, piece + 1
                row, piece, start, length, crc = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(row)), pa.array(piece, pa.int32())]
                    + [pa.array(x, pa.int64()) for x in (start, length, crc)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def cut_documents(
    documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32.

    A null or empty text has the closing id alone.  Repeated rows are cut each by
    itself.  Other columns are not read.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut_pieces(ranks, capacity, end_id), PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, longest pieces placed first.

    Equal costs go to the smallest gap left.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Open sequences by gap; `change` holds twice their number, or a bar where there is none.
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    twice = np.zeros(capacity + 1, np.int64)
    none = -(1 << 40)
    barred = np.full(capacity + 1, none, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if size < capacity:
            cost = twice[: capacity - size + 1] - barred[size:]
            left = int(cost.argmin())
        if size == capacity or cost[left] >= -none:
            number, left, opened = opened, capacity - size, opened + 1
        else:
            gap = left + size
            number = stacks[gap].pop()
            twice[gap] -= 2
            barred[gap] = twice[gap] if stacks[gap] else none
            offset[i] = capacity - gap
        sequence[i] = number
        if left:
            stacks[left].append(number)
            twice[left] += 2
            barred[left] = twice[left]
    return sequence, offset


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if sum(x.num_rows for x in batches) == 0:
            return
        pieces = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        sequence, offset = sum_of_squares(pieces["length"].to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 40
        yield pa.RecordBatch.from_arrays(
            [*pieces.columns, pa.array(sequence), pa.array(offset)], names=[*pieces.schema.names, "sequence_id", "offset"]
        )

    return run


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """The pieces of :func:`cut_documents` with the sequence that holds each and its offset there.

    Offsets within a sequence leave no gap from 0.  Sequence numbers are unique but
    not consecutive.  An empty table gives no rows.
    """
    pieces = kept(cut_documents(documents, vocabulary, capacity, end_id), "pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    return pieces.repartition(tasks).mapInArrow(_pack(capacity), f"{PIECES}, sequence_id long, offset long")


def pack_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table, packed into sequences of 2048 tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
