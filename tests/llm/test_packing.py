import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from answerable.llm.packing import pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    texts = ["", None, " a  b\n\n c", "é à 　 b c", "it's  ok 12 ab3 !?", "word " * 900, "x" * 3000, "\n", "a b ", "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext|> c"] + ["the same text"] * 40
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(3)
    got = pack_documents(documents, VOCABULARY, capacity=256, pieces_per_task=20).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for number, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in got if r.doc_id == number), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 256)))
        assert all(r.length == 256 for r in pieces[1:]) and sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            part = np.array(ids[r.start : r.start + r.length], "<u4")
            assert zlib.crc32(part.tobytes()) == r.ids_crc32
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_sequences_are_nearly_full(spark):
    random = np.random.default_rng(3)
    texts = ["a " * int(n) for n in random.integers(1, 250, 3000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack_documents(documents, VOCABULARY, capacity=256).select("sequence_id", "length").toPandas()
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / 256 + 1


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
