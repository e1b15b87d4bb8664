"""A text encoder learned from the training questions themselves.

Words that occur in the same questions get similar vectors, although no encoder is
downloaded.  The TF-IDF vectors of the train rows are projected onto the few directions
that keep most of their squared length; what words share beyond their spelling lies
mainly there.

MLlib's ``PCA`` finds these directions around the mean.  Each vector is given to it
together with its negative, so that the mean is zero and the directions are those of
the vectors themselves.  The fit adds up one matrix of ``num_features`` squared numbers
over all tasks, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, PCA, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from answerable.operators import features
from answerable.operators.models import CountedExamples
from answerable.workspace import stored

LATENT_DIM = 32


def fit_latent_encoder(counted: CountedExamples, dim: int = LATENT_DIM, num_features: int = features.NUM_FEATURES,
                       min_doc_freq: int = features.MIN_DOC_FREQ) -> PipelineModel:
    """A savable pipeline from raw ``question`` text to a vector of ``dim`` numbers in ``features``.

    It is learned from the train rows of ``counted`` alone and needs at least one.
    """
    train = counted.rows.where(F.col("split") == "train").select("rawFeatures")
    idf = IDF(inputCol="rawFeatures", outputCol="tfidf", minDocFreq=min_doc_freq).fit(train)
    weighted = stored(idf.transform(train).select("tfidf"), "tfidf-vectors")
    negative = ElementwiseProduct(scalingVec=Vectors.dense([-1.0] * num_features), inputCol="tfidf", outputCol="negative")
    mirrored = weighted.union(negative.transform(weighted).select("negative"))
    projection = PCA(k=dim, inputCol="tfidf", outputCol="features").fit(mirrored)
    return PipelineModel(stages=[*counted.stages, idf, projection])
