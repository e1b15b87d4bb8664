import hashlib
import math

import numpy as np
import pytest

from answerable.llm.centroids import cluster_vectors, clustered_vectors, dot_products, to_planes


def plain_version(rows, clusters=8, rounds=10):
    """Clusters by nested loops over (vec_id, components)."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:clusters]]
    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, distances.index(min(distances)), min(distances)))
        return out
    for _ in range(rounds):
        members = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, chosen, _) in zip(kept, members) if chosen == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def test_dot_products_are_exact():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-(1 << 27), 1 << 27, (50, 64)) for _ in range(2))
    a[0], b[0] = -(1 << 27), -(1 << 27)
    assert (dot_products(to_planes(a, 28), to_planes(b, 28)) == (a * b).sum(axis=1)).all()


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 5, 1.5, 64).tolist()) for i in range(120)]
    rows += [(200, None), (201, [1.0] * 63), (202, [1.0] * 63 + [None]), (203, [1.0] * 63 + [float("nan")]),
             (204, [float("-inf")] + [1.0] * 63), (205, []), (206, [0.0] * 64), (207, [-0.0] * 64)]
    return rows + rows[:30] + [(i, rows[3][1]) for i in range(300, 340)]


def test_equals_plain_python(spark, odd_rows):
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in odd_rows], "vec_id long, embedding array<double>, cluster int, `a.b` int")
    members, centroids = cluster_vectors(table.repartition(5))
    expected, plain_centroids = plain_version(odd_rows)
    assert sorted(map(tuple, members.collect())) == sorted(expected)
    assert centroids == plain_centroids


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [0.5] * 64), (None, [-0.25] * 64)]
    members, centroids = cluster_vectors(spark.createDataFrame(rows, schema))
    assert sorted(r.distance for r in members.collect()) == [0, 0] and centroids == [[512] * 64, [-256] * 64]
    members, centroids = cluster_vectors(spark.createDataFrame([], schema))
    assert members.count() == 0 and centroids == []


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<float>"))


def test_table_of_clusters(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    expected, centroids = plain_version([(r.vec_id, r.embedding) for r in table], rounds=10)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = [sum(d for _, c, d in expected if c == i) for i in range(8)]
    rows = sorted(map(tuple, clustered_vectors(spark, sf0001).collect()))
    assert rows == sorted((i, c, d, own[c], sum(own), sha[c]) for i, c, d in expected)
