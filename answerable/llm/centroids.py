"""Cluster whole-number vectors around centroids, exactly.

Components become whole numbers in two's complement, and each of their bits over all
64 components becomes one 64-bit word: a bit plane.  The dot product of two vectors is
then a weighted sum of how many bits their planes share, so distances have no rounding,
and every run gives the same clusters however the rows are spread.

A round of clustering is one pass over the planes.  Each task sends one row of sums for
each centroid, whatever number of vectors it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.workspace import stored

WIDTH = 64
# Components of more bits could give squared distances beyond 64 bits.
MOST_BITS = 28

PLANES = "vec_id long, planes binary"
MEMBERS = "vec_id long, cluster int, distance long"
SUMS = "cluster int, vectors long, totals array<long>"


def bit_weights(bits: int) -> np.ndarray:
    """What each bit counts in two's complement: the highest is negative."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The ``bits`` planes of each row of whole numbers: an array of shape (bits, rows)."""
    planes = [np.packbits((values >> b) & 1 == 1, axis=1, bitorder="little").view("<u8").ravel() for b in range(bits)]
    return np.stack(planes)


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The exact dot product of each vector with ``other``: one vector's planes, or as many as there are vectors."""
    weights = bit_weights(len(planes))
    total = np.zeros(planes.shape[1], np.int64)
    for plane, weight in zip(planes, weights):
        for against, factor in zip(other, weights):
            total += weight * factor * np.bitwise_count(plane & against).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and the squared distance."""
    lengths = dot_products(planes, planes)
    distances = np.stack([lengths - 2 * dot_products(planes, c) + dot_products(c, c) for c in centroids.transpose(1, 0, 2)])
    chosen = distances.argmin(axis=0)
    return chosen, distances[chosen, np.arange(len(chosen))]


def _read_planes(column: pa.Array, bits: int) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :]
    words = np.frombuffer(column.buffers()[2], "<u8")[offsets[0] // 8 :]
    return words[: len(column) * bits].reshape(-1, bits).T


def _packing(bits: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.floor(batch["embedding"].flatten().to_numpy() * float(scale)).astype(np.int64)
                rows = np.ascontiguousarray(to_planes(values.reshape(-1, WIDTH), bits).T)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * bits), len(rows), [None, pa.py_buffer(rows)])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], packed.cast(pa.binary())], names=["vec_id", "planes"])

    return run


def bit_planes(vectors: DataFrame, scale: int = 1024) -> tuple[DataFrame, int]:
    """The usable vectors as bit planes of floor(scale * component), and the number of planes."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    kept = kept.where((F.size("embedding") == WIDTH) & usable)
    ends = kept.agg(F.min(F.array_min("embedding")).alias("low"), F.max(F.array_max("embedding")).alias("high")).first()
    low, high = (int(np.floor((x or 0.0) * scale)) for x in ends)
    bits = 1 + max(high.bit_length(), (-low - 1).bit_length() if low < 0 else 0)
    if bits > MOST_BITS:
        raise ValueError(f"components of {bits} bits: squared distances would not fit into 64 bits")
    return stored(kept.mapInArrow(_packing(bits, scale), PLANES), "bit-planes"), bits


def _summing(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, clusters, _ = centroids.shape
        counts, totals = np.zeros(clusters, np.int64), np.zeros((clusters, WIDTH), np.int64)
        for batch in batches:
            if batch.num_rows:
                planes = _read_planes(batch["planes"], bits)
                cluster, _ = nearest(planes, centroids)
                member = (cluster == np.arange(clusters)[:, None]).astype(np.float64)
                counts += member.sum(axis=1).astype(np.int64)
                for plane, weight in zip(planes, bit_weights(bits)):
                    ones = np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    totals += weight * (member @ ones).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(clusters, dtype=np.int32)), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))],
            names=["cluster", "vectors", "totals"],
        )

    return run


def _assigning(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_read_planes(batch["planes"], len(centroids)), centroids)
                columns = [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def _values(planes: np.ndarray) -> np.ndarray:
    """The components behind planes of shape (bits, rows)."""
    ones = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return np.tensordot(bit_weights(len(planes)), ones.astype(np.int64), 1)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of every usable vector (vec_id, cluster, distance) and the final centroids.

    A vector is usable if it has exactly 64 components, none of them null or non-finite; others are
    left out.  Centroids start as the vectors whose ids have the smallest hashes with ``seed``, fewer
    if the table has fewer.  Each of ``rounds`` rounds assigns every vector to the nearest centroid,
    ties to the smaller number, and moves each centroid with members to the floor of their mean.
    ``distance`` is squared and in units of 1 / ``scale``.

    Repeated rows count each time.  A null id is kept but never starts a centroid while others can.
    An empty table gives no rows and no centroids.  Other columns are not read.
    """
    planes, bits = bit_planes(vectors, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = planes.orderBy(order.asc_nulls_last(), "planes").select("planes").limit(clusters).collect()
    if not first:
        return planes.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.stack([np.frombuffer(row.planes, "<u8") for row in first], axis=1)[:, :, None]
    for _ in range(rounds):
        sums = planes.mapInArrow(_summing(centroids), SUMS).groupBy("cluster").agg(
            F.sum("vectors").alias("vectors"), F.array(*[F.sum(F.col("totals")[i]) for i in range(WIDTH)]).alias("totals")
        )
        values = _values(centroids[:, :, 0])
        for row in sums.where("vectors > 0").collect():  # one row for each centroid
            values[row.cluster] = [total // row.vectors for total in row.totals]
        centroids = to_planes(values, bits)[:, :, None]
    return planes.mapInArrow(_assigning(centroids), MEMBERS), _values(centroids[:, :, 0]).tolist()


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of the table in one of 8 clusters, with the spread of its cluster and of all."""
    members, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    members = stored(members, "clusters")
    spread = {row.cluster: row.spread for row in members.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    report = spark.createDataFrame(
        [(i, spread[i], sum(spread.values()), ",".join(map(str, centroids[i]))) for i in sorted(spread)],
        "cluster int, cluster_inertia long, inertia long, components string",
    )
    return members.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
