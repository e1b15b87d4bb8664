"""Tell the language of a text by the pieces that its words can be made of.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, found by a forward pass over its bytes; a text's is the product over its
words.  The piece probabilities are learned by expectation-maximisation: expected
piece counts over all segmentations of the words seen in a language.

Learning uses a bounded sample of documents per language; every text is scored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.storage import beside_row, kept, whole_row
from answerable.llm.words import Words, blocks, byte_class, byte_codes, hash_between, hash_runs, prefix_sums, split_words

# Documents per language that the piece probabilities are learned from at most.
MAX_DOCUMENTS = 2_000
ROUNDS = 3
# Longer runs of letters are scored in stretches of about this many bytes.
WORD_BYTES = 32
# Distinct words whose scores a task remembers from one batch to the next.
REMEMBERED = 500_000
UNKNOWN = "und"

_LETTERS = byte_class("letters")
_SLOTS = 20


def read_pieces(path: str) -> list[bytes]:
    """The lower-case pieces of a sentencepiece vocabulary; a leading space marks a word's start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return sorted({p.replace("▁", " ").encode() for p in pieces if p == p.lower()})


@dataclass
class Lattice:
    """All pieces found in some words.  Edge ``i`` is ``piece[i]`` between the byte places
    ``start[i]`` and ``end[i]``; ``steps`` groups edges so that no two of a group end at
    one place and all that lead to a group's starts come before it."""

    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    steps: list[slice]
    first: np.ndarray
    last: np.ndarray
    places: int


class Pieces:
    """The vocabulary as a hash table, to look up all substrings of one length at once."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces], np.int64)
        ends = np.cumsum(lengths)
        hashes = hash_runs(data, ends - lengths, ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        self.lengths = np.unique(lengths[lengths <= WORD_BYTES + 1])
        # A quick first test that most substrings fail.
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[hashes >> np.uint64(64 - _SLOTS)] = True
        self.other = len(pieces)

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
        """Every word is taken with a space before it; any single byte is also a piece (``other``)."""
        lengths = ends - starts + 1
        last = np.cumsum(lengths)
        first = last - lengths
        inner = np.arange(last[-1]) - np.repeat(first, lengths)
        flat = np.where(inner == 0, 32, data[np.maximum(np.repeat(starts, lengths) + inner - 1, 0)]).astype(np.uint8)
        word = np.repeat(np.arange(len(starts)), lengths)
        room = np.repeat(last, lengths) - np.arange(len(flat))
        found = [(np.full(len(flat), self.other), np.arange(len(flat)), np.ones(len(flat), np.int64))]
        sums = prefix_sums(byte_codes(flat))
        for size in self.lengths.tolist():
            at = np.flatnonzero(room >= size)
            hashes = hash_between(sums, at, at + size)
            maybe = self.slots[hashes >> np.uint64(64 - _SLOTS)]
            at, hashes = at[maybe], hashes[maybe]
            near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[near] == hashes
            found.append((self.numbers[near[same]], at[same], np.full(same.sum(), size)))
        piece, start, size = map(np.concatenate, zip(*found))
        group = (inner[start] + size) * 256 + size * 2 + (piece == self.other)
        order = np.argsort(group, kind="stable")
        bounds = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(order)).tolist()
        # Places between bytes: each word has one more of them than bytes.
        start_place = start + word[start]
        return Lattice(
            piece[order],
            start_place[order],
            (start_place + size)[order],
            word[start][order],
            [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])],
            first + np.arange(len(starts)),
            last + np.arange(len(starts)),
            len(flat) + len(starts),
        )


def forward(lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """For every place, the summed probability of all ways to reach it from its word's start;
    ``chances`` has a row for each edge."""
    reach = np.zeros((lattice.places, *chances.shape[1:]))
    reach[lattice.first] = 1
    for step in lattice.steps:
        reach[lattice.end[step]] += reach[lattice.start[step]] * chances[step]
    return reach


def expected_counts(lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """How often each edge is used on average over its word's segmentations."""
    reach = forward(lattice, chances)
    rest = np.zeros(lattice.places)
    rest[lattice.last] = 1
    for step in reversed(lattice.steps):
        rest[lattice.start[step]] += rest[lattice.end[step]] * chances[step]
    return reach[lattice.start] * chances * rest[lattice.end] / reach[lattice.last][lattice.word]


def cut_long(words: Words) -> Words:
    """The same words, with those over WORD_BYTES cut into stretches at character starts."""
    long = np.flatnonzero(words.ends - words.starts > WORD_BYTES)
    if not len(long):
        return words
    cuts = [np.arange(words.starts[i] + WORD_BYTES, words.ends[i], WORD_BYTES) for i in long.tolist()]
    cuts = np.concatenate(cuts)
    for _ in range(3):
        cuts = cuts - ((words.data[cuts] & 0xC0) == 0x80)
    starts = np.sort(np.concatenate([words.starts, cuts]))
    ends = np.sort(np.concatenate([words.ends, cuts]))
    first = np.searchsorted(starts, np.append(words.starts, len(words.data))[words.first])
    return Words(words.data, starts, ends, hash_runs(words.data, starts, ends), first)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) for each block of texts."""
    for batch in batches:
        for low, high in blocks(batch["text"]):
            part = batch.slice(low, high - low)
            words = cut_long(split_words(part["text"], _LETTERS))
            langs = part["lang"].dictionary_encode()
            lang = langs.indices.to_numpy()[words.texts]
            both = np.stack([lang.astype(np.uint64), words.hashes])
            _, at, n = np.unique(both, axis=1, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang[at])),
                    pa.array([raw[words.starts[i] : words.ends[i]] for i in at.tolist()], pa.binary()),
                    pa.array(n, pa.int64()),
                ],
                names=["lang", "word", "n"],
            )


def _expect(pieces, langs: list[str], table):
    """Expected counts (lang number, piece, n) over some distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chances = Pieces(pieces.value), table.value
        sums = np.zeros(chances.shape)
        for batch in batches:
            for low in range(0, batch.num_rows, 50_000):
                part = batch.slice(low, 50_000)
                words = part["word"].to_pylist()
                ends = np.cumsum([len(w) for w in words])
                lattice = vocabulary.lattice(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends)
                lang = np.searchsorted(langs, part["lang"].to_numpy(zero_copy_only=False).astype(str))[lattice.word]
                count = expected_counts(lattice, chances[lattice.piece, lang])
                np.add.at(sums, (lattice.piece, lang), count * part["n"].to_numpy()[lattice.word])
        piece, lang = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(sums[piece, lang])], names=["lang", "piece", "n"]
        )

    return run


def learn_languages(
    documents: DataFrame, pieces: list[bytes], max_documents: int = MAX_DOCUMENTS, rounds: int = ROUNDS
) -> tuple[list[str], np.ndarray]:
    """The languages, sorted, and the probability of each piece (rows) in each of them (columns).

    Learned from the ``text`` and ``lang`` of at most about ``max_documents`` documents per
    language, picked by a hash of their id and text.  Rows where either is null teach nothing.
    """
    context = documents.sparkSession.sparkContext
    labelled = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(counts)
    if not langs:
        return [], np.zeros((len(pieces) + 1, 0))
    share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, max_documents / counts[lang]))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")])
    words = kept(
        sample.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "words",
    )
    vocabulary = context.broadcast(pieces)
    # To start with, a piece is the likelier the longer it is.
    chances = np.repeat(np.array([[30.0 ** (len(p) - 40)] for p in pieces] + [[30.0**-40]]), len(langs), 1)
    chances = np.maximum(chances / chances.sum(0), 1e-7)
    for _ in range(rounds):
        table = context.broadcast(chances)
        sums = words.mapInArrow(_expect(vocabulary, langs, table), "lang int, piece int, n double")
        # At most languages times pieces rows.
        rows = sums.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
        chances = np.full((len(pieces) + 1, len(langs)), 0.01)
        chances[rows["piece"].to_numpy(), rows["lang"].to_numpy()] += rows["n"].to_numpy()
        chances /= chances.sum(0)
        # The last piece is any single byte, of which there are 256.
        chances[-1] /= 256
    return langs, chances


class WordScores:
    """Log probabilities of words per language, remembered by word hash."""

    def __init__(self, pieces: list[bytes], chances: np.ndarray):
        self.pieces, self.chances = Pieces(pieces), chances
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros((0, self.chances.shape[1]), np.float32)

    def __call__(self, words: Words) -> np.ndarray:
        distinct, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = (np.append(self.hashes, np.uint64(0))[at] != distinct) | (at == len(self.hashes))
        if new.any():
            some = where[new]
            lattice = self.pieces.lattice(words.data, words.starts[some], words.ends[some])
            reach = forward(lattice, self.chances[lattice.piece])[lattice.last]
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.scores = np.insert(self.scores, at[new], np.log(reach), axis=0)
        return self.scores[np.searchsorted(self.hashes, distinct)][which]


def _predict(pieces, langs: list[str], table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = WordScores(pieces.value, table.value)
        for batch in batches:
            for low, high in blocks(batch["text"]):
                part = batch.slice(low, high - low)
                words = cut_long(split_words(part["text"], _LETTERS))
                sums = np.zeros((len(words.hashes) + 1, len(langs)))
                if len(words.hashes):
                    np.cumsum(score(words), axis=0, out=sums[1:])
                totals = np.diff(sums[words.first], axis=0)
                best = totals.argmax(1)
                odds = np.exp(totals - totals.max(1, keepdims=True))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array([langs[i] for i in best.tolist()], pa.string()), pa.array(1 / odds.sum(1))],
                    names=["row", "lang_pred", "score"],
                )

    return run


def predict_language(documents: DataFrame, pieces: list[bytes], langs: list[str], chances: np.ndarray) -> DataFrame:
    """``row`` (all columns of a document), ``lang_pred`` and ``score``, the probability of that
    language among the learned ones.

    A null text and one without any letter is ``und`` with score 0, as is everything when
    no language was learned.  Equal probabilities go to the first language by name.
    """
    context = documents.sparkSession.sparkContext
    row = whole_row(documents)
    if not langs:
        return documents.select(row, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = documents.select(row, "text").mapInArrow(
        _predict(context.broadcast(pieces), langs, context.broadcast(chances)),
        beside_row(documents, "lang_pred string, score double"),
    )
    lettered = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    return rows.select(
        "row",
        F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, F.col("score")).otherwise(0.0).alias("score"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language by a model that has not seen the held-out quarter of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    langs, chances = learn_languages(documents.where(~held_out), pieces)
    found = predict_language(documents.select("doc_id", "text"), pieces, langs, chances)
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
