"""Find the nearest vectors by inner product with learned partitions.

A sample of the vectors is linked to its nearest neighbours, and that graph is cut
into parts of equal size with few links between them.  A small classifier learns
which parts a vector's neighbours lie in.  It files every vector under its most
probable part, and sends each query to the parts that most probably hold its
neighbours, where all vectors are compared with it exactly.

The sample is bounded; all vectors are filed and can be found.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable.llm.storage import kept

# Vectors that the partition is learned from at most.
MAX_SAMPLE = 20_000
PARTS = 32
PROBES = 24
GRAPH_LINKS = 10
# Vectors that one search task holds.
CHUNK_ROWS = 20_000
TOP = 20


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors that take part.

    Null and zero vectors, those with null or non-finite components and those of another
    length than most take no part, nor do rows without an id.  Of rows with one id, the
    smallest vector counts.
    """
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and exists(vector, x -> x != 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    lengths = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n")
    length = [row[0] for row in lengths.collect()] or [0]
    return sound.where(F.size("vector") == length[0]).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def neighbour_graph(points: np.ndarray, links: int) -> np.ndarray:
    """The nearest other points of each one, by inner product."""
    out = np.zeros((len(points), min(links, len(points) - 1)), np.int64)
    for low in range(0, len(points), 1000):
        near = points[low : low + 1000] @ points.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        out[low : low + 1000] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def balanced_parts(graph: np.ndarray, points: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Parts of equal size with few graph links between them.

    Points start in equal slices by repeated halving along random directions.  Then each
    wants to be where most of its neighbours are; the keenest are let in until a part is full.
    """
    rng = np.random.default_rng(7)
    label = np.zeros(len(points), np.int64)
    groups = 1
    while groups < parts:
        for group in range(groups):
            own = np.flatnonzero(label == group)
            two = points[rng.choice(own, 2)] if len(own) else points[:2]
            side = np.argsort(points[own] @ (two[0] - two[-1]), kind="stable")
            label[own[side[len(own) // 2 :]]] = group + groups
        groups *= 2
    room = -(-len(points) * 105 // (100 * groups))
    for _ in range(rounds):
        pull = np.zeros((len(points), groups))
        np.add.at(pull, (np.repeat(np.arange(len(points)), graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(pull, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        want = pull.argmax(1)
        gain = pull.max(1) - pull[np.arange(len(points)), label]
        size = np.bincount(label, minlength=groups)
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[want[i]] < room:
                size[label[i]] -= 1
                size[want[i]] += 1
                label[i] = want[i]
    return label


def fit_router(points: np.ndarray, target: np.ndarray, hidden: int = 64, epochs: int = 30) -> tuple[np.ndarray, ...]:
    """A network with one hidden layer that predicts each point's row of part shares."""
    rng = np.random.default_rng(9)
    scale = np.sqrt((points**2).sum(1).mean()) or 1.0
    weights = [
        rng.normal(0, 1.5 / scale, (points.shape[1], hidden)),
        np.zeros(hidden),
        rng.normal(0, 0.1, (hidden, target.shape[1])),
        np.zeros(target.shape[1]),
    ]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(points))
        for low in range(0, len(points), 256):
            x, y = points[order[low : low + 256]], target[order[low : low + 256]]
            layer = np.maximum(x @ weights[0] + weights[1], 0)
            wrong = (_shares(layer @ weights[2] + weights[3]) - y) / len(x)
            back = (wrong @ weights[2].T) * (layer > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(0), layer.T @ wrong, wrong.sum(0))):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(weights)


def _shares(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def route(weights: tuple[np.ndarray, ...], points: np.ndarray) -> np.ndarray:
    """How probably each part holds the neighbours of each point."""
    return _shares(np.maximum(points @ weights[0] + weights[1], 0) @ weights[2] + weights[3])


def _learn(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = [_matrix(batch["vector"]) for batch in batches if batch.num_rows]
        if points and sum(map(len, points)) > 2 * parts:
            points = np.unique(np.concatenate(points), axis=0)
            graph = neighbour_graph(points, GRAPH_LINKS)
            label = balanced_parts(graph, points, parts)
            target = np.zeros((len(points), label.max() + 1))
            np.add.at(target, (np.repeat(np.arange(len(points)), graph.shape[1]), label[graph].ravel()), 1 / graph.shape[1])
            weights = pickle.dumps(fit_router(points, target))
            yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], names=["weights"])

    return run


def _file(weights, most: int):
    """Adds to each vector the parts it is filed under or sent to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = route(weights.value, _matrix(batch["vector"])) if batch.num_rows else np.zeros((0, 1))
            parts = np.argsort(-chance, axis=1, kind="stable")[:, :most]
            lists = pa.array(parts.tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], lists], names=["vec_id", "vector", "parts"])

    return run


def _search(top: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """The nearest candidates of each query within one chunk of one part."""
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(candidates):
            ids, points = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"].combine_chunks())
            # With equal scores the smaller ids come first.
            order = np.argsort(ids)
            ids, points = ids[order], points[order]
            numbers, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
            some = min(len(ids), 3 * top + 2)
            for low in range(0, len(numbers), 500):
                near = wanted[low : low + 500] @ points.T
                best = np.sort(np.argpartition(-near, some - 1, axis=1)[:, :some], axis=1)
                # The same sums in the same order for equal vectors, so that ties are ties.
                score = (points[best] * wanted[low : low + 500, None]).sum(2)
                score[ids[best] == numbers[low : low + 500, None]] = -np.inf
                first = np.argsort(-score, axis=1, kind="stable")[:, :top]
                score = np.take_along_axis(score, first, 1)
                real = score > -np.inf
                found = [
                    np.append(found[0], np.broadcast_to(numbers[low : low + 500, None], score.shape)[real]),
                    np.append(found[1], ids[np.take_along_axis(best, first, 1)][real]),
                    np.append(found[2], score[real]),
                ]
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    return run


def nearest(vectors: DataFrame, queries: F.Column, top: int = TOP, parts: int = PARTS, probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the nearest vectors of each query.

    ``queries`` is a condition on vec_id that picks the queries; every vector but the query's
    own can be found.  The nearest come first, and of equally near ones those with smaller ids.
    See :func:`usable` for vectors that take no part.  Up to a few dozen vectors are all
    compared with one another.
    """
    context = vectors.sparkSession.sparkContext
    sound = kept(usable(vectors), "vectors")
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).repartition(1)
    learned = sample.mapInArrow(_learn(parts), "weights binary").collect()
    schema = "vec_id long, vector array<double>, parts array<int>"
    # Of equal vectors only the first ones can be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    filed = sound.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= top + 1).drop("nth")
    asked = sound.where(queries)
    if learned:
        weights = context.broadcast(pickle.loads(learned[0][0]))
        filed, asked = filed.mapInArrow(_file(weights, 1), schema), asked.mapInArrow(_file(weights, probes), schema)
    else:
        filed, asked = (x.withColumn("parts", F.array(F.lit(0))) for x in (filed, asked))
    filed = kept(filed.select("vec_id", "vector", F.col("parts")[0].alias("part")), "filed")
    sizes = filed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias("chunks"))
    filed = filed.join(F.broadcast(sizes), "part").select(
        "vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int").alias("chunk")
    )
    asked = (
        asked.select("vec_id", "vector", F.explode("parts").alias("part"))
        .join(F.broadcast(sizes), "part")
        .select("vec_id", "vector", "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    )
    found = (
        asked.groupBy("part", "chunk")
        .cogroup(filed.groupBy("part", "chunk"))
        .applyInArrow(_search(top), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
