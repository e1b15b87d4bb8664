"""Text features: model tokens, hashed term counts, IDF, TF-IDF and a hashed embedding.

Token chains are array expressions evaluated row by row (no shuffle).  The
long-form tables (question, bucket, count) and vocabulary statistics explode
tokens and aggregate with map-side partial aggregation, so a token used by a
third of all documents collapses to one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerable.functions.hashing import signed_feature, token_bucket, token_buckets
from answerable.functions.text import normalize_tokens, token_features, tokenize

NUM_FEATURES = 1000
MIN_DOC_FREQ = 5
EMBEDDING_DIM = 512


def finish_tokens(df: DataFrame, stop_words: Iterable[str], text_col: str = "question") -> DataFrame:
    """Add tokens, normalized, clean_tokens and token_features (stems) columns."""
    out = df
    for name, expr in token_features(text_col, list(stop_words)).items():
        out = out.withColumn(name, expr)
    return out


def hashing_tf(df: DataFrame, tokens_col: str = "token_features", num_features: int = NUM_FEATURES,
               keys: tuple[str, ...] = ("question_id",)) -> DataFrame:
    """Long-form term counts: one row per (keys..., bucket) with count > 0."""
    exploded = df.select(*keys, F.explode(token_buckets(tokens_col, num_features)).alias("bucket"))
    return exploded.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("count"))


def fit_idf(train: DataFrame, tokens_col: str = "token_features", num_features: int = NUM_FEATURES,
            min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Per-bucket document frequency and IDF over ``train`` rows.

    Each row contributes its distinct buckets plus a sentinel bucket -1, so one
    aggregation yields both the document frequencies and N (rows without tokens
    included).  The aggregated table has at most ``num_features + 1`` rows.
    """
    marked = train.select(
        F.explode(F.array_union(F.array(F.lit(-1)), F.array_distinct(token_buckets(tokens_col, num_features))))
        .alias("bucket")
    )
    return idf_of(marked.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")), min_doc_freq)


def idf_of(counts: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """IDF from document frequencies per bucket, where bucket -1 counts all documents."""
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(whole)
    idf = F.when(
        F.col("doc_freq") >= F.lit(min_doc_freq),
        F.log((n + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))),
    ).otherwise(F.lit(0.0))
    return counts.select("bucket", "doc_freq", idf.alias("idf")).where(F.col("bucket") >= 0)


def tfidf_vectors(counts: DataFrame, idf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """value = count * idf per (row, bucket); a bucket missing from ``idf`` weighs 0.

    ``idf`` has at most ``num_features`` rows, so it is broadcast.
    """
    weights = idf.select("bucket", "idf").where(F.col("bucket") < num_features)
    joined = counts.join(F.broadcast(weights), "bucket", "left")
    value = F.col("count") * F.coalesce(F.col("idf"), F.lit(0.0))
    return joined.withColumn("value", value).drop("idf", "count").where(F.col("value") != 0)


def term_document_frequency(df: DataFrame, tokens_col: str = "token_features") -> DataFrame:
    """Per token: rows containing it (doc_freq) and total occurrences."""
    per_doc = (
        df.select("question_id", F.explode(tokens_col).alias("token"))
        .groupBy("question_id", "token")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("occurrences")
    )


def bucket_collisions(df: DataFrame, tokens_col: str = "token_features",
                      num_features: int = NUM_FEATURES) -> DataFrame:
    """Per bucket: distinct tokens hashed to it and their total occurrences."""
    vocab = df.select(F.explode(tokens_col).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        vocab.withColumn("bucket", token_bucket("token", num_features))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("tokens"), F.sum("n").alias("occurrences"))
    )


def embedding_words(text_col: str = "question") -> F.Column:
    """Lower-cased letter tokens of the text (null text gives no words)."""
    return F.transform(normalize_tokens(tokenize(F.coalesce(F.col(text_col), F.lit("")))), F.lower)


def embedding_features(words_col: str) -> F.Column:
    """The words plus each adjacent pair joined by one space.

    ``words_col`` must be a column (not an inline expression): it is read
    once per pair, and Spark keeps a multiply-read column computed once.
    """
    words = F.col(words_col)
    pairs = F.when(
        F.size(words) >= 2,
        F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat(words[i - 1], F.lit(" "), words[i])),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(words, pairs)


def embedding_terms(words_col: str, dim: int = EMBEDDING_DIM) -> F.Column:
    """Each feature as the term '<index>' (sign +1) or '-<index>' (sign -1)."""
    feats = F.transform(embedding_features(words_col), lambda f: signed_feature(f, dim))
    return F.transform(
        feats,
        lambda s: F.concat(F.when(s["sign"] < 0, F.lit("-")).otherwise(F.lit("")), s["index"].cast("string")),
    )


def embedding_vocabulary(dim: int = EMBEDDING_DIM) -> list[str]:
    """Terms of :func:`embedding_terms`: indexes 0..dim-1, then their negative forms."""
    return [str(i) for i in range(dim)] + ["-" + str(i) for i in range(dim)]


def unit_signed_counts(df: DataFrame, counts_col: str, out_col: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """From a 2*dim count array (positive terms, then negative) to the unit-length embedding.

    Intermediate arrays are separate columns so each is computed once per row.
    """
    counts = F.col(counts_col)
    diff = df.withColumn("_diff", F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                                              lambda j: counts[j] - counts[j + dim]))
    normed = diff.withColumn("_norm", F.sqrt(F.aggregate("_diff", F.lit(0.0), lambda acc, x: acc + x * x)))
    norm = F.col("_norm")
    return normed.withColumn(
        out_col, F.transform("_diff", lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))
    ).drop("_diff", "_norm")


def embed_text(df: DataFrame, text_col: str = "question", dim: int = EMBEDDING_DIM,
               out_col: str = "embedding") -> DataFrame:
    """Signed feature hashing of words and word pairs, L2-normalised (zeros stay zeros).

    Term counting goes through a fixed-vocabulary ``CountVectorizerModel`` on
    the JVM, so the whole encoder runs without Python and without a shuffle.
    """
    from pyspark.ml.feature import CountVectorizerModel
    from pyspark.ml.functions import vector_to_array

    words = df.withColumn("_words", embedding_words(text_col))
    terms = words.withColumn("_terms", embedding_terms("_words", dim)).drop("_words")
    counter = CountVectorizerModel.from_vocabulary(
        embedding_vocabulary(dim), inputCol="_terms", outputCol="_counts"
    )
    counted = counter.transform(terms).withColumn("_counts", vector_to_array(F.col("_counts")))
    return unit_signed_counts(counted, "_counts", out_col, dim).drop("_terms", "_counts")
