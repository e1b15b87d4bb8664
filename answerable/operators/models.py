"""Fitting and evaluating the two classifiers with MLlib.

* TF-IDF logistic regression: model tokens, MD5 buckets counted into sparse
  vectors, IDF fitted on train rows, L2-regularised logistic regression.
* Neural classifier: a multilayer perceptron over sentence vectors, either the
  default hashed text encoder or vectors supplied by an upstream encoder.

What a text becomes (term counts, a sentence vector) is computed once for all
splits and stored; the solver, the predictions and the metrics read that table.
The saved ``PipelineModel`` still starts from raw question text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import IDF, HashingTF, StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.operators import features
from answerable.operators.scoring import accuracy_by_split
from answerable.operators.stages import (
    ArrayToVector,
    HashedTextEncoder,
    Md5TermBuckets,
    QuestionTokenizer,
    bucket_counter,
)
from answerable.workspace import new_location, stored

REG_PARAM = 0.3
EPOCHS = 150
LEARNING_RATE = 0.005
SEED = 42
MOST_AT_ONCE = 16

T, R = TypeVar("T"), TypeVar("R")


@dataclass
class FittedModel:
    model: PipelineModel
    predictions: DataFrame
    training_log: list[float]


def logistic_regression(reg_param: float = REG_PARAM) -> LogisticRegression:
    """Binary logistic regression with L2 on standardised coefficients.

    The tolerance is tighter than MLlib's default (1e-6), so that every partial
    derivative is near zero at the solution.
    """
    return LogisticRegression(
        featuresCol="features", labelCol="outcome", regParam=reg_param, elasticNetParam=0.0,
        standardization=True, fitIntercept=True, threshold=0.5, maxIter=1000, tol=1e-8,
    )


def term_counter(num_features: int, hashing: str = "md5") -> list:
    """Stages from model tokens to ``rawFeatures`` term counts.

    ``md5`` (default) uses the stable MD5 buckets shared with stored weights;
    ``murmur3`` uses Spark's ``HashingTF``.
    """
    if hashing == "md5":
        return [
            Md5TermBuckets(inputCol="token_features", outputCol="bucket_terms", numFeatures=num_features),
            bucket_counter(num_features),
        ]
    if hashing == "murmur3":
        return [HashingTF(inputCol="token_features", outputCol="rawFeatures", numFeatures=num_features)]
    raise ValueError(f"unknown hashing {hashing!r}")


@dataclass
class CountedExamples:
    """Term counts of labelled examples (column rawFeatures) and the stages that made them."""

    stages: list
    rows: DataFrame


def count_terms(examples: DataFrame, stop_words: list[str], num_features: int = features.NUM_FEATURES,
                hashing: str = "md5") -> CountedExamples:
    """Tokenise, stem and count every example once, whatever is fitted on the counts later."""
    stages = [QuestionTokenizer(inputCol="question", stopWords=stop_words), *term_counter(num_features, hashing)]
    counted = PipelineModel(stages=stages).transform(examples)
    keep = [c for c in examples.columns if c != "question"]
    return CountedExamples(stages, stored(counted.select(*keep, "rawFeatures"), "term-counts"))


def fit_on_counts(counted: CountedExamples, min_doc_freq: int = features.MIN_DOC_FREQ,
                  reg_param: float = REG_PARAM) -> FittedModel:
    """Fit IDF and logistic regression on the train rows, score every row."""
    tail = Pipeline(stages=[
        IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=min_doc_freq),
        logistic_regression(reg_param),
    ]).fit(counted.rows.where(F.col("split") == "train"))
    model = PipelineModel(stages=[*counted.stages, *tail.stages])
    return FittedModel(model, tail.transform(counted.rows), list(tail.stages[-1].summary.objectiveHistory))


def several_at_once(spark: SparkSession, f: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """``f`` of each item, in order, for calls that run small Spark jobs and would leave most cores idle alone."""
    with ThreadPool(min(MOST_AT_ONCE, spark.sparkContext.defaultParallelism)) as pool:
        return pool.map(inheritable_thread_target(spark)(f), items, chunksize=1)


def fit_each(counted: CountedExamples, group_col: str, groups: list[T], use: Callable[[T, FittedModel], R]) -> list[R]:
    """Fit a TF-IDF logistic model on the train rows of each group alone; returns what ``use`` makes of each.

    Every group gets files of its own, so that a fit does not read the rows of the others.
    """
    spark = counted.rows.sparkSession
    path = new_location(spark, "grouped-term-counts")
    counted.rows.repartitionByRange(group_col, "question_id").write.partitionBy(group_col).parquet(path)
    rows = spark.read.schema(counted.rows.schema).parquet(path)

    def fit(group: T) -> R:
        own = CountedExamples(counted.stages, rows.where(F.col(group_col) == F.lit(group)))
        return use(group, fit_on_counts(own))

    return several_at_once(spark, fit, groups)


def fit_tfidf_logistic(examples: DataFrame, stop_words: list[str],
                       num_features: int = features.NUM_FEATURES,
                       min_doc_freq: int = features.MIN_DOC_FREQ,
                       reg_param: float = REG_PARAM, hashing: str = "md5") -> FittedModel:
    """Fit on the train split, score every split; returns the full text-to-prediction model."""
    return fit_on_counts(count_terms(examples, stop_words, num_features, hashing), min_doc_freq, reg_param)


def perceptron(input_dim: int, hidden: tuple[int, ...], epochs: int = EPOCHS,
               learning_rate: float = LEARNING_RATE, solver: str = "l-bfgs",
               seed: int = SEED) -> MultilayerPerceptronClassifier:
    """MLlib's multilayer perceptron.

    ``gd`` makes exactly ``epochs`` passes, the step of pass t being
    ``learning_rate / sqrt(t)``; it needs a hidden layer of some width.
    ``l-bfgs`` finds its own steps and may converge, and stop, earlier.
    """
    return MultilayerPerceptronClassifier(
        featuresCol="scaled", labelCol="outcome", layers=[input_dim, *hidden, 2],
        maxIter=epochs, stepSize=learning_rate, tol=0.0 if solver == "gd" else 1e-6,
        solver=solver, seed=seed,
    )


def fit_neural(examples: DataFrame, encoder, input_dim: int, hidden: tuple[int, ...] = (64,),
               epochs: int = EPOCHS, learning_rate: float = LEARNING_RATE, solver: str = "l-bfgs",
               seed: int = SEED) -> FittedModel:
    """Encode every example once, fit a perceptron on the train rows, score every split.

    ``encoder`` is a stage or a fitted pipeline that adds ``features``.  Vectors are
    standardised first: on the small numbers of a unit-length vector plain gradient
    descent would hardly move in ``epochs`` passes.
    """
    labelled = examples.withColumn("outcome", F.col("outcome").cast("double"))
    keep = [c for c in examples.columns if c not in ("question", "vector")]
    encoded = stored(encoder.transform(labelled).select(*keep, "features"), "sentence-vectors")
    tail = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
        perceptron(input_dim, hidden, epochs, learning_rate, solver, seed),
    ]).fit(encoded.where(F.col("split") == "train"))
    return FittedModel(PipelineModel(stages=[encoder, *tail.stages]), tail.transform(encoded),
                       list(tail.stages[-1].summary().objectiveHistory))


def fit_hashed_embedding_classifier(examples: DataFrame, dim: int = features.EMBEDDING_DIM,
                                    **kwargs) -> FittedModel:
    """The neural classifier on the default hashed text encoder, trained for a fixed number of passes."""
    encoder = HashedTextEncoder(inputCol="question", outputCol="features", dim=dim)
    return fit_neural(examples, encoder, dim, **{"solver": "gd", **kwargs})


def fit_vector_classifier(examples: DataFrame, dim: int, **kwargs) -> FittedModel:
    """The neural classifier on stored encoder vectors (column ``vector``), trained for a fixed number of passes."""
    encoder = ArrayToVector(inputCol="vector", outputCol="features")
    return fit_neural(examples, encoder, dim, **{"solver": "gd", **kwargs})


def split_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """(split, n, accuracy, model) for every split with rows."""
    return accuracy_by_split(predictions).withColumn("model", F.lit(model_name))


def training_log(spark, log: list[float], model_name: str) -> DataFrame:
    """Loss per iteration as a small table (epoch, loss, model)."""
    return spark.createDataFrame(
        [(i, float(v), model_name) for i, v in enumerate(log)], "epoch INT, loss DOUBLE, model STRING"
    )


def logistic_coefficients(model: PipelineModel) -> list[tuple[int, float]]:
    """(bucket, coefficient) per bucket plus (-1, intercept)."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return [(-1, float(lr.intercept))] + [(i, float(c)) for i, c in enumerate(coefs)]
