"""Reorder documents so that a model learns to fill in the middle.

Each text is cut at two places and written with the middle last, as
``<P>prefix<S>suffix<M>middle`` or ``<S>suffix<P>prefix<M>middle``; some texts stay
plain.  A whole batch of texts is reordered at once: a scan finds the cuts, a
difference array holds how far each stretch moves, its running sum gives every byte
its displacement, and one scatter writes all outputs.  Restoring goes the other way
with a gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.words import BLOCK_BYTES, blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<S>", b"<M>"))
FORMS = np.array(["plain", "psm", "spm"])

TRANSFORMED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _markers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the marker strings stand inside texts, and in which text each is."""
    at = np.flatnonzero(data[:-2] == PREFIX[0])
    at = at[(data[at + 2] == PREFIX[2]) & np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[text + 1]
    return at[inside], text[inside]


def _places(starts: np.ndarray, moved: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes, its own place plus the displacement of its stretch.

    ``starts`` are the first bytes of consecutive stretches, some of them empty.
    """
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(moved, prepend=0))
    return np.cumsum(change[:-1]) + np.arange(size)


def _strings(data: np.ndarray, offsets: np.ndarray, null: np.ndarray | None = None) -> pa.Array:
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
    return texts if null is None else pa.compute.if_else(pa.array(null), None, texts)


def _stretches(base, mark, prefix, middle, suffix, spm):
    """Where prefix, middle and suffix go if texts start at ``base`` and markers take ``mark`` bytes."""
    first = base + mark
    return (
        first + np.where(spm, suffix + mark, 0),
        first + prefix + suffix + 2 * mark,
        first + np.where(spm, 0, prefix + mark),
    )


def reorder(texts: pa.Array, draws: np.ndarray, plain_percent: int, spm_percent: int) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text.

    ``draws`` has four numbers for each text: two for the cuts, one that decides
    whether it stays plain, one for the order.
    """
    data, offsets = text_bytes(texts)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    follows = np.append(False, letter)[: len(data)]
    follows[offsets[:-1][np.diff(offsets) > 0]] = False
    character = (data & 0xC0) != 0x80
    units = np.append(np.flatnonzero(character & ~(letter & follows)), len(data))
    first = np.searchsorted(units[:-1], offsets)
    n = np.diff(first)
    cuts = np.sort(draws[:2] % (n + 1), axis=0)
    begin, end = offsets[:-1], offsets[1:]
    low, high = units[first[:-1] + cuts[0]], units[first[:-1] + cuts[1]]

    plain = (n == 0) | (draws[2] % 100 >= 100 - plain_percent)
    plain[_markers(data, offsets)[1]] = True
    spm = ~plain & (draws[3] % 100 < spm_percent)
    mark = np.where(plain, 0, 3)
    target = np.append(0, np.cumsum(end - begin + 3 * mark))
    base = target[:-1]
    prefix, middle, suffix = _stretches(base, mark, low - begin, high - low, end - high, spm)
    middle, suffix = np.where(plain, base + low - begin, middle), np.where(plain, base + high - begin, suffix)

    output = np.zeros(target[-1], np.uint8)
    starts = np.stack([begin, low, high], 1).ravel()
    output[_places(starts, np.stack([prefix, middle, suffix], 1).ravel() - starts, len(data))] = data
    for place, text in ((prefix, PREFIX), (middle, MIDDLE), (suffix, SUFFIX)):
        output[(place[~plain, None] - 3 + np.arange(3)).ravel()] = np.tile(text, int((~plain).sum()))

    reached = np.append(0, np.cumsum(character))
    form = np.where(plain, 0, np.where(spm, 2, 1))
    return [
        pa.array(n), pa.array(FORMS[form]),
        pa.array(reached[low] - reached[begin], mask=plain), pa.array(reached[high] - reached[low], mask=plain),
        _strings(output, target),
    ]


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The text behind each output; null where the markers are not those of the form."""
    data, offsets = text_bytes(outputs)
    at, text = _markers(data, offsets)
    wanted = np.isin(forms, FORMS[1:])
    at, text = at[wanted[text]], text[wanted[text]]
    spm = forms == FORMS[2]
    three = np.bincount(text, minlength=len(forms)) == 3
    at, text = at[three[text]].reshape(-1, 3), text[three[text]].reshape(-1, 3)[:, 0]
    order = np.where(spm[text, None], [SUFFIX[1], PREFIX[1], MIDDLE[1]], [PREFIX[1], SUFFIX[1], MIDDLE[1]])
    right = (data[at + 1] == order).all(axis=1) & (at[:, 0] == offsets[text])
    at, text = at[right], text[right]
    broken = wanted.copy()
    broken[text] = False

    # First and last bytes of prefix, middle and suffix; a plain text is all prefix.
    begin, end = offsets[:-1], offsets[1:]
    opens, closes = np.stack([begin, end, end], 1), np.stack([end, end, end], 1)
    where = np.where(spm[text, None], [1, 2, 0], [0, 2, 1])
    opens[text] = np.take_along_axis(at + 3, where, 1)
    closes[text] = np.take_along_axis(np.append(at[:, 1:], end[text, None], 1), where, 1)
    length = (closes - opens).ravel()
    starts = np.cumsum(length) - length
    size = int(length.sum())
    restored = data[_places(starts, opens.ravel() - starts, size)]
    return _strings(restored, np.append(starts[::3], size), broken)


def _reordering(plain_percent: int, spm_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch["text"], BLOCK_BYTES):
                part = batch.slice(low, high - low)
                draws = np.stack([part[f"h{i}"].to_numpy() for i in range(1, 5)])
                columns = [part["doc_id"], *reorder(part["text"], draws, plain_percent, spm_percent)]
                names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    A text is ``n`` units, runs of ASCII letters or single other characters, and is cut
    between units at two places drawn from a hash of ``seed`` and doc_id.  ``form`` is
    ``psm`` or ``spm`` by the order of prefix, suffix and middle.  It is ``plain``, with
    the text as output and null lengths, for ``plain_percent`` of all texts, for empty and
    null ones, and for texts that hold a marker themselves.  Lengths are in characters.

    Repeated rows are each transformed alike; a null doc_id counts as an empty one.  Texts
    of any length are taken whole, one at a time if need be.  Other columns are not read, and
    an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i - 7, 8), 16, 10).cast("long").alias(f"h{i}")
    rows = documents.select(F.col("doc_id").cast("long"), "text", *[draw(i) for i in range(1, 5)])
    return rows.mapInArrow(_reordering(plain_percent, spm_percent), TRANSFORMED)


def _restoring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in blocks(batch["output"], BLOCK_BYTES):
            part = batch.slice(low, high - low)
            text = restore(part["output"], part["form"].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, "restored"])


def restore_texts(transformed: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with ``restored``, the text rebuilt from output and form alone.

    It is null for an output that lacks the markers of its form.
    """
    return transformed.mapInArrow(_restoring, f"{TRANSFORMED}, restored string")


def reordered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document of the table is reordered, with checksums of the output and of the restored text."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return restore_texts(fill_in_middle(documents)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
