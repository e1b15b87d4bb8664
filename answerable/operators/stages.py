"""Savable MLlib stages for the text pipelines.

Each stage is a thin ``Transformer`` over the column functions of
:mod:`answerable.functions` and :mod:`answerable.operators.features`, so a
fitted ``PipelineModel`` holds the whole path from raw question text to a
prediction and is saved and loaded with the standard MLlib persistence.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerable.functions.hashing import token_buckets
from answerable.functions.text import token_features
from answerable.operators import features


class QuestionTokenizer(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Text to model tokens: adds tokens, normalized, clean_tokens and token_features."""

    stopWords = Param(Params._dummy(), "stopWords", "words removed before stemming",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "question", stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="question", stopWords=[])
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for name, expr in token_features(self.getInputCol(), self.getOrDefault(self.stopWords)).items():
            out = out.withColumn(name, expr)
        return out


class Md5TermBuckets(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Tokens to their MD5 bucket numbers written as strings, ready for a fixed-vocabulary counter."""

    numFeatures = Param(Params._dummy(), "numFeatures", "number of hash buckets",
                        typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "token_features", outputCol: str = "bucket_terms",
                 numFeatures: int = features.NUM_FEATURES):
        super().__init__()
        self._setDefault(inputCol="token_features", outputCol="bucket_terms", numFeatures=features.NUM_FEATURES)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n = self.getOrDefault(self.numFeatures)
        terms = F.transform(token_buckets(self.getInputCol(), n), lambda b: b.cast("string"))
        return dataset.withColumn(self.getOutputCol(), terms)


def bucket_counter(num_features: int, input_col: str = "bucket_terms",
                   output_col: str = "rawFeatures") -> CountVectorizerModel:
    """Sparse term-count vectors over buckets 0..num_features-1 (collisions add up)."""
    return CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(num_features)], inputCol=input_col, outputCol=output_col
    )


class HashedTextEncoder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Default sentence encoder: signed feature hashing of words and word pairs, unit length.

    It is lexical, not semantic; any other encoder producing a vector column
    can replace this stage in the pipeline.
    """

    dim = Param(Params._dummy(), "dim", "embedding width", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "question", outputCol: str = "features",
                 dim: int = features.EMBEDDING_DIM):
        super().__init__()
        self._setDefault(inputCol="question", outputCol="features", dim=features.EMBEDDING_DIM)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        embedded = features.embed_text(dataset, self.getInputCol(), self.getOrDefault(self.dim), out_col="_emb")
        return embedded.withColumn(out, array_to_vector("_emb")).drop("_emb")


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """An array-of-numbers column (a stored encoder vector) as an MLlib dense vector."""

    @keyword_only
    def __init__(self, inputCol: str = "vector", outputCol: str = "features"):
        super().__init__()
        self._setDefault(inputCol="vector", outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = F.transform(F.col(self.getInputCol()), lambda x: x.cast("double"))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(values))


class BatchEncoder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A caller's sentence encoder run as Arrow-batched distributed inference.

    ``encoder`` names a factory ``"package.module:function"`` that returns a
    predict function mapping a NumPy array of texts to an ``(n, dim)`` float
    array.  Each Python worker loads it once and applies it batch by batch
    (``predict_batch_udf``); the saved pipeline stores only the name, so the
    module must be importable on the executors (installed or shipped with
    ``SparkContext.addPyFile``).
    """

    encoder = Param(Params._dummy(), "encoder", "factory of the predict function, 'module:function'",
                    typeConverter=TypeConverters.toString)
    batchSize = Param(Params._dummy(), "batchSize", "texts per inference batch", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "question", outputCol: str = "features", encoder: str | None = None,
                 batchSize: int = 256):
        super().__init__()
        self._setDefault(inputCol="question", outputCol="features", batchSize=256)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import predict_batch_udf
        from pyspark.sql.types import ArrayType, FloatType

        target = self.getOrDefault(self.encoder)

        def make_predict():
            import importlib

            module, name = target.split(":")
            return getattr(importlib.import_module(module), name)()

        encode = predict_batch_udf(make_predict, return_type=ArrayType(FloatType()),
                                   batch_size=self.getOrDefault(self.batchSize))
        text = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        return (
            dataset.withColumn("_vec", encode(text))
            .withColumn(self.getOutputCol(), array_to_vector("_vec"))
            .drop("_vec")
        )
