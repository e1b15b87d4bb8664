"""Nearest neighbours between two growing tables of unit vectors.

Candidates are filed under the nearest of some centres.  A query is compared
with the candidates of its nearest centres only, in blocks of vectors, so that
work grows far slower than with the product of both tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerable.workspace import stored

# Vectors that are compared at once, on either side.
BLOCK_ROWS = 2048
# Candidates per centre, on average.
CELL_ROWS = 20_000
# A query looks through this many cells, or through as many as it needs for enough candidates.
PROBES = 12
# Up to so many candidates are read to place the centres.
SAMPLE_ROWS = 100_000
MAX_CENTRES = 4096

_FOUND = "query_id long, id long, similarity double"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def place_centres(vectors: DataFrame, n: int) -> np.ndarray:
    """Centres of ``n`` groups of vectors, by a few rounds of k-means over a bounded sample."""
    order = F.xxhash64("id")
    rows = vectors.select("vector", order.alias("at")).orderBy("at").limit(SAMPLE_ROWS).select("vector").toPandas()
    points = _matrix(rows["vector"])
    centres = points[:n].copy()
    for _ in range(8):
        near = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(points, 1 + len(points) // 4096)])
        for i in np.unique(near):
            centre = points[near == i].sum(0)
            centres[i] = centre / max(np.linalg.norm(centre), 1e-12)
    return centres


def _file(centres: np.ndarray):
    """The cell of each candidate: that of its nearest centre."""

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series((_matrix(vectors) @ centres.T).argmax(1).astype(np.int32)) if len(vectors) else pd.Series([], dtype="int32")

    return cell


def _route(centres: np.ndarray, sizes: dict[str, np.ndarray], k: int, probes: int):
    """The cells that each query looks through, with at least ``k`` candidates where there are as many."""

    @F.pandas_udf("array<int>")
    def cells(groups: pd.Series, vectors: pd.Series) -> pd.Series:
        routes = []
        if len(vectors):
            nearest = np.argsort(-(_matrix(vectors) @ centres.T), axis=1, kind="stable")
            for group, order in zip(groups, nearest):
                n = sizes.get(group)
                order = order[n[order] > 0] if n is not None else order[:0]
                enough = int(np.searchsorted(np.cumsum(n[order]), k)) + 1 if len(order) else 0
                routes.append(order[: max(probes, enough)].astype(np.int32))
        return pd.Series(routes, dtype=object)

    return cells


def best_of_each(close: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``k`` greatest values in each row, ties to the first column.

    Equal vectors must tie exactly, whatever block they stand in, so values are rounded to 12
    digits.  Only those near a row's k-th greatest value or above it are rounded and sorted.
    """
    k = min(k, close.shape[1])
    least = np.partition(close, -k, axis=1)[:, -k] - 1e-11
    row, column = np.nonzero(close >= least[:, None])
    value = np.round(close[row, column], 12)
    order = np.lexsort((column, -value, row))
    row, column, value = row[order], column[order], value[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], value[best]


def _compare(k: int):
    """The ``k`` best candidates of each query, for each pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = lambda block: block.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(block), -1)
        for batch in batches:
            for asked, answers in zip(batch["queries"], batch["candidates"]):
                asked, answers = asked.values, answers.values
                ids = answers.field("id").to_numpy()
                order = np.argsort(ids)
                a, b = matrix(asked), matrix(answers)[order]
                lengths = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
                row, column, close = best_of_each(a @ b.T / lengths, k)
                columns = [asked.field("id").to_numpy()[row], ids[order][column], close]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "id", "similarity"])

    return run


def most_similar(queries: DataFrame, candidates: DataFrame, k: int = 5, probes: int = PROBES,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` candidates of each query's group with the greatest cosine similarity.

    Both tables have id (unique), group and vector (of one length, not zero).  Returns query_id,
    rank, id and similarity; ties go to the lower id.  The result is exact while there are no
    more than ``probes`` cells, and misses few neighbours beyond.  Few groups are expected.
    """
    queries, candidates = queries.select("id", "group", "vector"), candidates.select("id", "group", "vector")
    total = candidates.count()
    if not total:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, similarity double")
    centres = place_centres(candidates, min(MAX_CENTRES, -(-total // cell_rows)))
    filed = stored(candidates.withColumn("cell", _file(centres)("vector")), "filed-vectors")
    sizes = {}
    for r in filed.groupBy("group", "cell").count().collect():
        sizes.setdefault(r.group, np.zeros(len(centres), np.int64))[r.cell] = r["count"]
    routed = queries.withColumn("cell", F.explode(_route(centres, sizes, k, probes)("group", "vector")))

    routed_sizes = routed.groupBy("group", "cell").count()
    # Eight blocks of queries go to one task; each such set gets its own copy of the cell's candidates.
    sets = (1 + F.col("count") / (8 * BLOCK_ROWS)).cast("int")
    asked = _blocks(routed, routed_sizes, "queries").withColumn("set", F.pmod("block", "sets"))
    answers = _blocks(filed, filed.groupBy("group", "cell").count(), "candidates").drop("sets")
    copies = answers.join(F.broadcast(routed_sizes.select("group", "cell", F.explode(F.sequence(F.lit(0), sets - 1)).alias("set"))), ["group", "cell"])
    pairs = asked.join(copies, ["group", "cell", "set"]).select("queries", "candidates")
    order = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "id")
    ranked = pairs.mapInArrow(_compare(k), _FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "similarity")


def _blocks(table: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """The rows of each cell in blocks.  ``sizes`` has one row per group and cell, so it is small."""
    n = sizes.select(
        "group", "cell",
        (1 + F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"),
        (1 + F.col("count") / (8 * BLOCK_ROWS)).cast("int").alias("sets"),
    )
    numbered = table.join(F.broadcast(n), ["group", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return numbered.groupBy("group", "cell", "sets", "block").agg(F.collect_list(F.struct("id", "vector")).alias(name))
