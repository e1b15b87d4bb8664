import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from answerable.llm.token_counts import count_tokens, document_token_counts

# Texts made up for the test: special strings, combining marks, unusual white space, repeats that differ in spaces alone.
TEXTS = [
    None, "", " ", "Hello  World", " Hello\n\tWorld ", "hello world", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "H̱ ẖ T̈ é ΑΣ ΣΑΣ. İstanbul", "it's we'll I'M 12345 ... 漢字 🙂🙂", "a b c\u0085d\x1ce",
    "supercalifragilistic " * 5_000, "x" * 50_000, *["same text"] * 40,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, -1, "z") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, `content.x-y` string").repartition(4)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cache_rows(spark, cache):
    return spark.read.parquet(cache).count()


@pytest.mark.parametrize("name, spaceless", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_equals_the_tokenizer(documents, scratch, name, spaceless):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    rows = count_tokens(documents, vocabulary(name), f"{scratch}/cache", spaceless).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2048)


def test_sentencepiece_model(documents, scratch):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for row in count_tokens(documents, vocabulary("piece_bpe_32k.model"), f"{scratch}/cache", False).collect():
        assert row.n_tokens == len(processor.encode(TEXTS[row.doc_id] or ""))


def test_cache_encodes_each_content_once(spark, documents, scratch):
    cache, name = f"{scratch}/cache", vocabulary("word_bpe_49k.json")
    distinct = len({" ".join((t or "").replace("\x1c", "\0").split(None if " " not in (t or "") else " ")) for t in TEXTS})
    first = count_tokens(documents.where("doc_id < 5"), name, cache, True)
    assert first.count() == 5 and cache_rows(spark, cache) == 2
    count_tokens(documents, name, cache, True)
    assert cache_rows(spark, cache) == distinct
    # A text that the cache already knows is not encoded again, so a count planted there comes back.
    known = spark.read.parquet(cache)
    planted = known.withColumn("n_tokens", F.col("n_tokens") + 100_000)
    planted.write.partitionBy("tokenizer").parquet(f"{scratch}/planted")
    assert count_tokens(documents, name, f"{scratch}/planted", True).where("n_tokens < 100000").count() == 0
    # Another tokenizer has counts of its own.
    count_tokens(documents, vocabulary("byte_bpe_50k.json"), cache, False)
    assert cache_rows(spark, cache) > distinct


def test_empty_and_repeated_rows(documents, scratch):
    name = vocabulary("word_bpe_49k.json")
    assert count_tokens(documents.where("false"), name, f"{scratch}/a", True).count() == 0
    twice = documents.where("doc_id = 3").union(documents.where("doc_id = 3"))
    assert [tuple(r) for r in count_tokens(twice, name, f"{scratch}/b", True).collect()] == [(3, 12, 2, False)] * 2


def test_table_of_counts(spark, sf0001):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = {(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts}
    assert {tuple(r)[:3] for r in document_token_counts(spark, sf0001).collect()} == expected
