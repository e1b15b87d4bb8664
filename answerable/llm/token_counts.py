"""Count tokens once per distinct content and keep the counts for later runs.

The cache is a Parquet table with one row for each content and tokenizer, both named by
digests.  A run looks all contents up there, encodes only those that are missing, each
once however many documents hold it, and appends their counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.words import BLOCK_BYTES, blocks, byte_class, split_words
from answerable.workspace import new_location, stored

CACHE = "content binary, n_tokens long, tokenizer string"
# A content held by more than one document in this many is looked up apart, so there are fewer such contents than this.
COMMON_SHARE = 1000


class WordCounter:
    """Token counts of texts for a tokenizer that drops white space, by looking up each distinct word.

    No token reaches across white space there, so a text has the tokens of its words.  Up to
    ``remembered`` words keep their counts; then the memory starts anew.
    """

    def __init__(self, tokenizer, remembered: int = 2_000_000):
        self.tokenizer, self.remembered = tokenizer, remembered
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, byte_class("visible"), lower=False)
        distinct, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.remembered:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        new |= at == len(self.hashes)
        raw, spans = words.data.tobytes(), zip(words.starts[where[new]].tolist(), words.ends[where[new]].tolist())
        encoded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)
        self.counts = np.insert(self.counts, at[new], [len(x) for x in encoded])
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        sums = np.append(0, np.cumsum(self.counts[np.searchsorted(self.hashes, distinct)][which]))
        return np.diff(sums[words.first])


def _whole_texts(encode):
    return lambda texts: np.array([len(x) for x in encode([text or "" for text in texts.to_pylist()])], np.int64)


_counters: dict[str, object] = {}


def token_counter(path: str, model: bytes, spaceless: bool):
    """A function from an Arrow column of texts to their token counts, loaded once in each process.

    Files ending in ``.model`` are read with sentencepiece, others with tokenizers.
    """
    key = f"{_version(model)}{spaceless}"
    if key not in _counters:
        if path.endswith(".model"):
            import sentencepiece

            _counters[key] = _whole_texts(sentencepiece.SentencePieceProcessor(model_proto=model).encode)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(model.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            whole = lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            _counters[key] = WordCounter(tokenizer) if spaceless else _whole_texts(whole)
    return _counters[key]


def _version(model: bytes) -> str:
    return hashlib.sha256(model).hexdigest()


def content_digest(text: Column, spaceless: bool) -> Column:
    """What names a text in the cache.  For a tokenizer that drops white space, any stretch of it counts as one
    space and none at either end."""
    whole = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.trim(F.regexp_replace(whole, "[\t-\r ]+", " ")) if spaceless else whole, 256))


def _counting(path: str, model, spaceless: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path, model.value, spaceless)
        for batch in batches:
            for low, high in blocks(batch["text"], BLOCK_BYTES):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part["content"], pa.array(count(part["text"]))], names=["content", "n_tokens"])

    return run


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The cache's counts for one tokenizer.  Runs that add the same content at the same time leave equal rows."""
    rows = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, spaceless: bool, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is a file that the driver can read, ``cache`` a folder in shared storage, made if there is
    none.  ``spaceless`` says that the tokenizer drops white space, so that texts that differ in nothing else
    share one count.  Texts are encoded whole, without added special tokens.

    A null text is empty.  Repeated rows and null ids are kept as they are; an empty table gives no rows.
    Other columns are not read.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = _version(content)
    model = spark.sparkContext.broadcast(content)
    text = documents.select("doc_id", "text", content_digest(F.col("text"), spaceless).alias("content"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = stored(text.select(F.col("doc_id").cast("long"), n_bytes, "content"), "contents")

    # Appending no rows makes the folder where there is none.
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    held = rows.groupBy("content").agg(F.count(F.lit(1)).alias("documents"))
    missing = stored(held.join(_cached(spark, cache, version), "content", "left_anti").select("content"), "missing-contents")
    # One text for each content, chosen before the shuffle; a few missing ones are picked out before that.
    texts = text.groupBy("content").agg(F.first("text").alias("text")).join(missing, "content", "left_semi")
    counted = texts.mapInArrow(_counting(tokenizer, model, spaceless), "content binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = _cached(spark, cache, version)
    common = held.where(F.col("documents") * COMMON_SHARE > rows.count()).select("content")
    few = counts.join(F.broadcast(common), "content").withColumnRenamed("n_tokens", "common")
    looked_up = rows.join(F.broadcast(few), "content", "left")
    rare = looked_up.where("common is null").join(counts, "content")
    result = looked_up.where("common is not null").withColumn("n_tokens", F.col("common")).unionByName(rare)
    return result.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of every document of the table, from a new cache."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(documents, tokenizer, new_location(spark, "token-counts"), spaceless=True)
