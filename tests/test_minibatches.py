"""Mini-batch training: its gradient, what it learns, and that shards take every row once."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from answerable.operators import minibatches
from answerable.plans import training
from answerable.sources import store


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(3)
    sizes = [4, 5, 3, 2]
    weights = rng.normal(size=sum(a * b + b for a, b in zip(sizes, sizes[1:])))
    x, y = rng.normal(size=(7, 4)), rng.integers(0, 2, 7)
    slope, _ = minibatches.gradient(weights, sizes, x, y)
    for i in range(len(weights)):
        step = np.eye(len(weights))[i] * 1e-6
        up, down = (minibatches.gradient(weights + s, sizes, x, y)[1] / 7 for s in (step, -step))
        assert slope[i] == pytest.approx((up - down) / 2e-6, abs=1e-6)


@pytest.fixture(scope="module")
def ring(spark):
    """Points made up for the test: inside a circle or outside, which no straight line separates."""
    points = np.random.default_rng(5).normal(size=(500, 2))
    rows = [(i, "val" if i % 5 == 0 else "train", float(p @ p < 1.4), p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "question_id long, split string, outcome double, x array<double>")
    return table.withColumn("scaled", array_to_vector("x")).cache()


@pytest.mark.parametrize("shard_batches, epochs", [(2048, 40), (4, 40)])
def test_learns_a_ring_in_one_or_more_shards(ring, shard_batches, epochs):
    model, log = minibatches.train_in_minibatches(ring, epochs=epochs, learning_rate=0.03, shard_batches=shard_batches)
    assert [(e.epoch, e.n, e.batches) for e in log] == [(i, 400, 13) for i in range(1, epochs + 1)]
    assert log[-1].loss < 0.5 * log[0].loss
    right = model.transform(ring).groupBy("split").agg(F.avg((F.col("prediction") == F.col("outcome")).cast("double")).alias("a"))
    accuracy = {r.split: r.a for r in right.collect()}
    assert accuracy["train"] > 0.9
    # The saved model predicts as the trained weights did.
    assert accuracy["val"] == pytest.approx(log[-1].val_accuracy)


def test_validation_rows_do_not_teach(ring):
    runs = [minibatches.train_in_minibatches(rows, epochs=3)[1] for rows in (ring, ring.where("split = 'train'"))]
    assert [e.loss for e in runs[0]] == [e.loss for e in runs[1]]
    assert runs[1][-1].val_accuracy is None


def test_real_questions_beat_the_majority(spark, sf001, scratch):
    log = training.train_neural_in_minibatches(spark, sf001, f"{scratch}/model", f"{scratch}/metrics").collect()
    assert [r.epoch for r in log] == list(range(1, 151)) and log[-1].loss < log[0].loss
    examples = training._vector_examples(spark, sf001).cache()
    labels = [r.outcome for r in examples.where("split = 'train'").collect()]
    metrics = {r.split: r for r in store.read_metrics(spark, f"{scratch}/metrics").collect()}
    assert metrics["train"].accuracy > max(np.mean(labels), 1 - np.mean(labels))
    scored = store.load_model(f"{scratch}/model").transform(examples.where("split = 'train'"))
    right = scored.where("prediction = outcome").count() / len(labels)
    assert right == pytest.approx(metrics["train"].accuracy)
