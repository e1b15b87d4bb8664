"""Train the neural classifier in small batches, the way such networks learn fastest.

Train rows are dealt once, in a seeded random order, into shards of whole batches that
fit into a task's memory.  In every epoch each task goes through its shard in a new
order and changes the weights after each batch; the weights of all shards are then
averaged.  With one shard that is plain mini-batch training, with more the epochs run in
parallel.  Only the sums of the weights reach the driver.

The result is an MLlib perceptron, saved and applied like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerable.operators.splitting import shuffle_positions
from answerable.workspace import stored

BATCH_SIZE = 32
SHARD_BATCHES = 2048


@dataclass
class Epoch:
    epoch: int
    n: int
    batches: int
    loss: float
    val_accuracy: float | None


def layers_of(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and bias of each layer as views into MLlib's flat weight vector."""
    layers, at = [], 0
    for before, after in zip(sizes, sizes[1:]):
        end = at + before * after
        layers.append((weights[at:end].reshape(before, after), weights[end : end + after]))
        at = end + after
    return layers


def forward(weights: np.ndarray, sizes: list[int], x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The input of every layer and the logarithms of the class probabilities."""
    inputs = [x]
    *hidden, (matrix, bias) = layers_of(weights, sizes)
    for a, b in hidden:
        inputs.append(1 / (1 + np.exp(-np.clip(inputs[-1] @ a + b, -500, 500))))
    scores = inputs[-1] @ matrix + bias
    scores -= scores.max(axis=1, keepdims=True)
    return inputs, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def gradient(weights: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """The gradient of the mean cross-entropy, and its sum over the rows."""
    inputs, logs = forward(weights, sizes, x)
    rows = np.arange(len(y))
    delta = np.exp(logs)
    delta[rows, y] -= 1
    delta /= len(y)
    slope = np.empty_like(weights)
    for (matrix, _), (to_matrix, to_bias), given in reversed(
        list(zip(layers_of(weights, sizes), layers_of(slope, sizes), inputs))
    ):
        to_matrix[:], to_bias[:] = given.T @ delta, delta.sum(axis=0)
        delta = (delta @ matrix.T) * given * (1 - given)
    return slope, float(-logs[rows, y].sum())


class Adam:
    """Steps of a size that adapts to each weight; ``state`` is weights and two running means, one after another."""

    def __init__(self, state: np.ndarray, steps: int, rate: float):
        self.weights, self.mean, self.square = state.reshape(3, -1)
        self.steps, self.rate = steps, rate

    def step(self, slope: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.001 * (slope * slope - self.square)
        size = self.rate * math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        self.weights -= size * self.mean / (np.sqrt(self.square) + 1e-8)


def _epoch(state: np.ndarray, sizes: list[int], epoch: int, last: int, batch_size: int, rate: float, seed: int, steps: int):
    """One pass: train shards learn (but for the pass after the last epoch), validation shards are judged as they were.

    Each task returns sums: rows, loss, validation rows, right ones, and the state times its rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(4 + len(state))
        for batch in batches:
            for split, shard, y, x in zip(*(batch[c].to_pylist() for c in ("split", "shard")), batch["y"], batch["x"]):
                y = y.values.to_numpy()
                x = x.values.to_numpy().reshape(len(y), -1).astype(np.float64)
                if split == "val":
                    sums[2:4] += len(y), (forward(state[: len(state) // 3], sizes, x)[1].argmax(axis=1) == y).sum()
                elif epoch <= last:
                    own = state.copy()
                    adam, loss = Adam(own, steps, rate), 0.0
                    order = np.random.default_rng([seed, epoch, shard]).permutation(len(y))
                    for at in range(0, len(y), batch_size):
                        chosen = order[at : at + batch_size]
                        slope, lost = gradient(adam.weights, sizes, x[chosen], y[chosen])
                        adam.step(slope)
                        loss += lost
                    sums[:2] += len(y), loss
                    sums[4:] += own * len(y)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], names=["sums"])

    return run


def pack_shards(rows: DataFrame, shard_rows: int, seed: int) -> DataFrame:
    """One row per split and shard with the labels and vectors of at most ``shard_rows`` rows."""
    def shards(split: str) -> DataFrame:
        own = rows.where(F.col("split") == split)
        placed = own.join(shuffle_positions(own.select("question_id"), "question_id", seed), "question_id")
        grouped = placed.groupBy(F.floor((F.col("position") - 1) / shard_rows).cast("int").alias("shard"))
        packed = grouped.agg(F.array_sort(F.collect_list(F.struct("position", "y", "x"))).alias("rows"))
        return packed.select(F.lit(split).alias("split"), "shard", F.col("rows.y").alias("y"), F.flatten("rows.x").alias("x"))

    return stored(shards("train").unionByName(shards("val")), "training-shards")


def train_in_minibatches(rows: DataFrame, hidden: tuple[int, ...] = (64,), epochs: int = 150, learning_rate: float = 0.005,
                         batch_size: int = BATCH_SIZE, shard_batches: int = SHARD_BATCHES, seed: int = 42):
    """Fit a perceptron on the train rows of ``rows`` (question_id, split, outcome and the vector ``scaled``).

    Returns the MLlib model, which adds ``prediction``, and one :class:`Epoch` for each epoch.  There must be
    train rows; ``question_id`` must be unique.
    """
    y, x = F.col("outcome").cast("int").alias("y"), vector_to_array("scaled", "float32").alias("x")
    shards = pack_shards(rows.select("question_id", "split", y, x), batch_size * shard_batches, seed)
    first = shards.where("split = 'train'").select((F.size("x") / F.size("y")).cast("int").alias("width")).first()
    sizes = [first.width, *hidden, 2]
    rng = np.random.default_rng(seed)
    weights = np.concatenate([np.append(rng.normal(0, a**-0.5, a * b), np.zeros(b)) for a, b in zip(sizes, sizes[1:])])
    state, log, steps = np.concatenate([weights, np.zeros(2 * len(weights))]), [], 0
    for epoch in range(1, epochs + 2):
        task = _epoch(state, sizes, epoch, epochs, batch_size, learning_rate, seed, steps)
        sums = np.zeros(4 + len(state))
        parts = shards.mapInArrow(task, "sums ARRAY<DOUBLE>").select(F.posexplode("sums"))
        for place, value in parts.groupBy("pos").agg(F.sum("col")).collect():  # three numbers a weight, whatever the rows
            sums[place] = value
        n, loss, judged, right = sums[:4].tolist()
        if log:
            log[-1].val_accuracy = right / judged if judged else None
        if epoch <= epochs:
            state = sums[4:] / n
            steps += math.ceil(min(n, batch_size * shard_batches) / batch_size)
            log.append(Epoch(epoch, int(n), math.ceil(n / batch_size), loss / n, None))
    # Without a further step, MLlib's classifier keeps the weights it is given.
    holder = MultilayerPerceptronClassifier(
        featuresCol="scaled", labelCol="outcome", layers=sizes, maxIter=0,
        initialWeights=Vectors.dense(state[: len(weights)]),
    )
    return holder.fit(rows.where("split = 'train'")), log
