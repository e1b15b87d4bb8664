"""Score texts for toxicity with a sparse logistic regression over hashed word n-grams.

A text's features are the hashed words, word stems, word pairs and pairs with
one word between that occur in it.  The model is fitted by follow-the-regularised-leader
steps: every feature has its own learning rate, and an L1 penalty keeps the
weight of most features at exactly zero.  What remains is a short list of
weights that every scoring task receives.

Labels are learned from a bounded sample; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.storage import beside_row, whole_row
from answerable.llm.words import Words, blocks, byte_class, hash_runs, mix, split_words

BUCKET_BITS = 20
# Labelled documents that the model learns from at most, picked by a hash of their ids.
MAX_EXAMPLES = 20_000
EPOCHS = 4
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 3.0, 1.0
# A longer word also counts by its first bytes, so that its inflected forms are learned together.
STEM_BYTES = 5

_ALNUM = byte_class("alnum")


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the bucket of every word, stem, word pair and pair around one word."""
    hashes, texts = words.hashes, words.texts
    next_same = texts[1:] == texts[:-1]
    skip_same = texts[2:] == texts[:-2]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[next_same]
    skips = mix(hashes[:-2] * np.uint64(5) + hashes[2:])[skip_same]
    long = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = mix(hash_runs(words.data, words.starts[long], words.starts[long] + STEM_BYTES) + np.uint64(1))
    buckets = np.concatenate([hashes, pairs, skips, stems]) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate([texts, texts[:-1][next_same], texts[:-2][skip_same], texts[long]]), buckets.astype(np.int64)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in blocks(batch["text"]):
            part = batch.slice(low, high - low)
            text, bucket = features(split_words(part["text"], _ALNUM))
            both = np.unique((text << BUCKET_BITS) | bucket)
            ends = np.searchsorted(both, np.arange(part.num_rows + 1) << BUCKET_BITS)
            buckets = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(both & ((1 << BUCKET_BITS) - 1), pa.int32())
            )
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], buckets], names=["doc_id", "toxic", "buckets"])


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight and their weights; the last bucket number stands for the intercept."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        zs = z[at]
        scale = (SMOOTH + np.sqrt(n[at])) / RATE + L2
        return np.where(np.abs(zs) > L1, (np.sign(zs) * L1 - zs) / scale, 0.0)

    for _ in range(epochs):
        for buckets, label in zip(rows, labels):
            at = np.append(buckets, size - 1)
            weight = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(weight.sum(), -35, 35))) - label
            before = n[at]
            z[at] += slope - (np.sqrt(before + slope * slope) - np.sqrt(before)) / RATE * weight
            n[at] = before + slope * slope
    weight = weights(np.arange(size))
    kept = np.flatnonzero(weight)
    return kept, weight[kept]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, labels, rows = [], [], []
    for batch in batches:
        ids += batch["doc_id"].to_pylist()
        labels += batch["toxic"].to_pylist()
        flat, ends = batch["buckets"].flatten().to_numpy(), np.cumsum([0, *map(len, batch["buckets"])])
        rows += [flat[a:b].copy() for a, b in zip(ends[:-1], ends[1:])]
    # A fixed but arbitrary order, whatever order the rows arrived in.
    order = np.argsort(mix(np.array(ids, np.int64).astype(np.uint64)), kind="stable")
    buckets, weights = fit_weights([rows[i] for i in order], np.array(labels, float)[order])
    yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(weights)], names=["bucket", "weight"])


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Weights (bucket, weight) learned from the documents that ``labels`` marks 0 or 1.

    At most ``max_examples`` labelled ids are used, those with the smallest hashes.  An id
    labelled both ways counts as toxic; of several documents with one id, one is used.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    examples = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    return (
        examples.mapInArrow(_examples, "doc_id long, toxic int, buckets array<int>")
        .dropDuplicates(["doc_id"])
        .repartition(1)
        .mapInArrow(_fit, "bucket int, weight double")
    )


def _score(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, values = weights.value
        table = np.zeros((1 << BUCKET_BITS) + 1)
        table[buckets] = values
        used = table != 0
        for batch in batches:
            for low, high in blocks(batch["text"]):
                part = batch.slice(low, high - low)
                text, bucket = features(split_words(part["text"], _ALNUM))
                known = used[bucket]
                both = np.unique((text[known] << BUCKET_BITS) | bucket[known])
                margin = np.bincount(
                    both >> BUCKET_BITS, table[both & ((1 << BUCKET_BITS) - 1)], minlength=part.num_rows
                )
                score = 1 / (1 + np.exp(-np.clip(margin + table[-1], -35, 35)))
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(score)], names=["row", "score"])

    return run


def score_toxicity(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """``row`` (all columns of a document) and ``score``, the probability that it is toxic.

    A null or empty text has the score of the intercept alone.  Without any weights, as
    when nothing was labelled, every score is one half.
    """
    rows = weights.toArrow()  # at most 2**20 + 1 rows, a few thousand as a rule
    learned = documents.sparkSession.sparkContext.broadcast((rows["bucket"].to_numpy(), rows["weight"].to_numpy()))
    row = whole_row(documents)
    return documents.select(row, "text").mapInArrow(
        _score(learned), beside_row(documents, "score double")
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays under one half, with all their columns."""
    weights = learn_toxicity(documents, labels)
    return score_toxicity(documents, weights).where("score < 0.5").select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score by a model that has not seen the held-out fifth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(documents, learn_toxicity(documents, labels.where(~held_out)))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
