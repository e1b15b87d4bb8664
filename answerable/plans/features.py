"""Jobs that expose the text-feature chain and its vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.functions import text
from answerable.operators import features
from answerable.plans.common import examples, stop_words, train_rows, training_examples, with_tokens
from answerable.workspace import stored


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space tokens of every example."""
    return examples(spark, tables_dir).select("question_id", text.tokenize("question").alias("tokens"))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-only tokens of every example."""
    ex = examples(spark, tables_dir)
    return ex.select("question_id", text.normalize_tokens(text.tokenize("question")).alias("normalized"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tokens without stop words."""
    words = stop_words(spark, tables_dir)
    ex = examples(spark, tables_dir)
    normalized = text.normalize_tokens(text.tokenize("question"))
    return ex.select("question_id", text.remove_stopwords(normalized, words).alias("clean_tokens"))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of the remaining tokens."""
    return with_tokens(examples(spark, tables_dir), spark, tables_dir).select(
        "question_id", F.col("token_features").alias("stems")
    )


def finish_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage of the token chain per example."""
    return with_tokens(examples(spark, tables_dir), spark, tables_dir).select(
        "question_id", "tokens", "normalized", "clean_tokens", "token_features"
    )


def hashing_tf(spark: SparkSession, tables_dir: str, num_features: int = features.NUM_FEATURES) -> DataFrame:
    """Token counts per (example, bucket)."""
    tokens = with_tokens(examples(spark, tables_dir), spark, tables_dir)
    return features.hashing_tf(tokens, num_features=num_features).select(
        "question_id", "bucket", "count"
    )


def _training_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_tokens(training_examples(spark, tables_dir), spark, tables_dir)


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF per bucket fitted on train rows."""
    return features.fit_idf(train_rows(_training_tokens(spark, tables_dir)))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF values of every example with the train-fitted IDF."""
    labelled = training_examples(spark, tables_dir)
    tokens = with_tokens(labelled, spark, tables_dir)
    # Stored, since the IDF and the vectors both read the counts.
    counts = stored(features.hashing_tf(tokens, keys=("question_id", "split")), "bucket-counts")
    doc_freq = train_rows(counts).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    documents = train_rows(labelled).agg(F.lit(-1).alias("bucket"), F.count(F.lit(1)).alias("doc_freq"))
    idf = features.idf_of(doc_freq.unionByName(documents))
    return features.tfidf_vectors(counts, idf).select("question_id", "bucket", "split", "value")


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model token of train rows: document frequency and occurrences."""
    return features.term_document_frequency(train_rows(_training_tokens(spark, tables_dir)))


def bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: distinct tokens sharing it and their occurrences."""
    return features.bucket_collisions(_training_tokens(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct model tokens (HyperLogLog++)."""
    tokens = _training_tokens(spark, tables_dir).select(F.explode("token_features").alias("t"))
    return tokens.agg(F.approx_count_distinct("t", rsd).cast("double").alias("distinct_tokens"))


def approx_length_quantiles(spark: SparkSession, tables_dir: str,
                            probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of example length in model tokens."""
    lengths = _training_tokens(spark, tables_dir).select(F.size("token_features").alias("len"))
    q = lengths.agg(F.percentile_approx("len", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("tokens"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("tokens").cast("long"))


def embed_text(spark: SparkSession, tables_dir: str, dim: int = features.EMBEDDING_DIM) -> DataFrame:
    """Hashed, unit-length embedding of every example."""
    return features.embed_text(examples(spark, tables_dir), "question", dim).select("question_id", "embedding")
