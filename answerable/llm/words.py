"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

The functions here run inside Spark tasks on one Arrow batch at a time.  They
find the words of every text in a batch and give each a 64-bit hash without a
Python loop over words, so that a batch costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once; a longer single text is taken alone.
BLOCK_BYTES = 1 << 21

_random = np.random.default_rng(20)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(keep: str) -> np.ndarray:
    """A table of 256 flags: which bytes belong to words.

    ``alnum`` keeps ASCII letters, digits and every byte of a non-ASCII
    character; ``letters`` leaves out the digits; ``visible`` keeps all but
    white space.
    """
    codes = np.arange(256)
    beyond = codes >= 128
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122) & (codes < 128)
    if keep == "letters":
        return letter | beyond
    if keep == "alnum":
        return letter | beyond | ((codes >= 48) & (codes <= 57))
    if keep == "visible":
        return (codes != 32) & ((codes < 9) | (codes > 13))
    raise ValueError(f"unknown class of bytes: {keep}")


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[starts[i]:ends[i]]`` with hash
    ``hashes[i]``; the words of text ``r`` are those from ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash factor and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
        for name, factor in (("up", _FACTOR), ("down", inverse)):
            table = np.full(n + n // 4, factor, np.uint64)
            table[:1] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column one after another, and where each text starts
    (with the end as last entry).  A null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - int(offsets[0])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of the column that hold about ``size`` bytes each."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(upto, len(texts))
        at = upto


def split_words(texts: pa.Array, keep: np.ndarray, lower: bool = True) -> Words:
    """The words (longest runs of bytes in ``keep``) of every text, in order."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = keep[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    # A word ends where its text ends, even if the next text goes on with a letter.
    before[offsets[:-1]] = False
    after[offsets[1:]] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, hash_runs(data, starts, ends), np.searchsorted(starts, offsets))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`hash_between` has the hash of any run."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    down = _power_tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of hashes, such as the words of a line or of a shingle."""
    return hash_between(prefix_sums(values), starts, ends)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs.  Sums over a prefix of the data give the sum over any run;
    the inverse power takes out where the run stands."""
    return hash_spans(_BYTE_CODES[data], starts, ends)
