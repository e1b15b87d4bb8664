"""Fitted models: optimality of the logistic fit, save/load round trip, separable texts."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from answerable.operators import models
from answerable.plans.common import stop_words, training_examples
from answerable.sources import store


def test_logistic_fit_is_optimal(spark, sf001):
    examples = training_examples(spark, sf001)
    fitted = models.fit_tfidf_logistic(examples, stop_words(spark, sf001))
    train = fitted.predictions.where(F.col("split") == "train")
    rows = train.select(vector_to_array("features").alias("x"), "outcome").collect()
    x = np.array([r.x for r in rows])
    y = np.where(np.array([r.outcome for r in rows]) == 1, 1.0, -1.0)
    lr = fitted.model.stages[-1]
    w = lr.coefficients.toArray()
    b = lr.intercept
    s = x.std(axis=0, ddof=1)
    margin = b + x @ w
    sig = 1.0 / (1.0 + np.exp(y * margin))
    grad_w = -(x * (y * sig)[:, None]).mean(axis=0) + 0.3 * w * s * s
    grad_b = -(y * sig).mean()
    assert np.all(w[s == 0] == 0)
    assert abs(grad_b) < 1e-4 and np.max(np.abs(grad_w[s > 0])) < 1e-4


def test_saved_model_scores_identically(spark, sf001, scratch):
    examples = training_examples(spark, sf001)
    fitted = models.fit_tfidf_logistic(examples, stop_words(spark, sf001))
    path = scratch + "/model"
    store.save_model(fitted.model, path)
    store.save_model(fitted.model, path)
    again = store.load_model(path).transform(examples)
    before = {r.question_id: (r.prediction, tuple(r.probability)) for r in fitted.predictions.collect()}
    after = {r.question_id: (r.prediction, tuple(r.probability)) for r in again.collect()}
    assert before == after


def test_separable_texts_are_learned(spark):
    rows = [(i, "train" if i % 10 >= 2 else ("val" if i % 10 == 1 else "test"),
             "gradient tensor layer" if i % 2 == 0 else "invoice payroll ledger", 1 - i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "question_id BIGINT, split STRING, question STRING, outcome BIGINT")
    for fitted in (models.fit_tfidf_logistic(df, ["the"]), models.fit_hashed_embedding_classifier(df)):
        acc = {r.split: r.accuracy for r in models.split_metrics(fitted.predictions, "m").collect()}
        assert acc == {"train": 1.0, "val": 1.0, "test": 1.0}


def test_train_predictions_ignore_other_splits(spark, sf001):
    examples = training_examples(spark, sf001)
    words = stop_words(spark, sf001)
    a = models.fit_tfidf_logistic(examples, words).predictions
    changed = examples.withColumn(
        "question", F.when(F.col("split") != "train", F.lit("entirely different words")).otherwise(F.col("question"))
    )
    b = models.fit_tfidf_logistic(changed, words).predictions
    pa = {r.question_id: r.prediction for r in a.where("split = 'train'").collect()}
    pb = {r.question_id: r.prediction for r in b.where("split = 'train'").collect()}
    assert pa == pb


def test_hashed_embedding_model_round_trip(spark, scratch):
    rows = [(i, "train" if i % 5 else "test", f"word{i % 7} shared text {i % 3}", i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "question_id BIGINT, split STRING, question STRING, outcome BIGINT")
    fitted = models.fit_hashed_embedding_classifier(df)
    path = scratch + "/dl"
    store.save_model(fitted.model, path)
    again = store.load_model(path).transform(df.withColumn("outcome", F.col("outcome").cast("double")))
    before = {r.question_id: (r.prediction, tuple(r.probability)) for r in fitted.predictions.collect()}
    after = {r.question_id: (r.prediction, tuple(r.probability)) for r in again.collect()}
    assert before == after
    assert len(fitted.training_log) == models.EPOCHS + 1  # the loss before the first pass, then after each


def test_murmur3_counting_learns_and_round_trips(spark, scratch):
    rows = [(i, "train" if i % 10 >= 2 else ("val" if i % 10 == 1 else "test"),
             "gradient tensor layer" if i % 2 == 0 else "invoice payroll ledger", 1 - i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "question_id BIGINT, split STRING, question STRING, outcome BIGINT")
    fitted = models.fit_tfidf_logistic(df, ["the"], hashing="murmur3")
    acc = {r.split: r.accuracy for r in models.split_metrics(fitted.predictions, "m").collect()}
    assert acc == {"train": 1.0, "val": 1.0, "test": 1.0}
    store.save_model(fitted.model, scratch + "/m3")
    again = store.load_model(scratch + "/m3").transform(df)
    assert sorted((r.question_id, r.prediction) for r in again.collect()) == sorted(
        (r.question_id, r.prediction) for r in fitted.predictions.collect())


def test_caller_encoder_runs_batched_and_round_trips(spark, scratch):
    import os

    import numpy as np

    from answerable.operators.stages import BatchEncoder

    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "letter_count_encoder.py"))
    import letter_count_encoder

    rows = [(i, "train" if i % 5 else "test", "aaaa ok" if i % 2 == 0 else "uuuu ii", i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "question_id BIGINT, split STRING, question STRING, outcome BIGINT")
    encoder = BatchEncoder(inputCol="question", outputCol="features", encoder="letter_count_encoder:make_encoder",
                           batchSize=8)
    got = {r.question_id: r.features.toArray() for r in encoder.transform(df).collect()}
    predict = letter_count_encoder.make_encoder()
    for qid, _, text, _ in rows:
        assert np.allclose(got[qid], predict(np.array([text]))[0])
    fitted = models.fit_neural(df, encoder, 5, hidden=(4,))
    assert {r.split: r.accuracy for r in models.split_metrics(fitted.predictions, "x").collect()} == {
        "train": 1.0, "test": 1.0}
    store.save_model(fitted.model, scratch + "/enc")
    again = store.load_model(scratch + "/enc").transform(df.withColumn("outcome", F.col("outcome").cast("double")))
    assert sorted((r.question_id, r.prediction) for r in again.collect()) == sorted(
        (r.question_id, r.prediction) for r in fitted.predictions.collect())
