"""Seeded order and exact splits against a plain Python computation."""

import hashlib

import pytest

from answerable.operators import splitting


def _ids_frame(spark, ids, partitions=3):
    return spark.createDataFrame([(i,) for i in ids], "question_id BIGINT").repartition(partitions)


def _python_positions(ids, seed=42):
    keyed = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    return {qid: pos for pos, qid in enumerate(keyed, start=1)}


def test_positions_match_python_sort(spark):
    ids = list(range(-5, 400, 3)) + [10**12 + 7]
    got = {r.question_id: r.position for r in splitting.shuffle_positions(_ids_frame(spark, ids)).collect()}
    assert got == _python_positions(ids)


def test_positions_do_not_depend_on_partitioning(spark):
    ids = list(range(1000, 1300))
    a = {r.question_id: r.position for r in splitting.shuffle_positions(_ids_frame(spark, ids, 1)).collect()}
    b = {r.question_id: r.position for r in splitting.shuffle_positions(_ids_frame(spark, ids, 7)).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("n,test,val,train", [(5, 0, 0, 5), (15, 2, 2, 11), (25, 2, 2, 21), (35, 4, 4, 27),
                                              (300, 30, 30, 240), (0, 0, 0, 0), (1, 0, 0, 1)])
def test_split_sizes(spark, n, test, val, train):
    df = splitting.split_exact(_ids_frame(spark, list(range(n))))
    sizes = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert (sizes.get("test", 0), sizes.get("val", 0), sizes.get("train", 0)) == (test, val, train)


def test_split_follows_positions(spark):
    ids = list(range(50))
    pos = _python_positions(ids)
    got = {r.question_id: r.split for r in splitting.split_exact(_ids_frame(spark, ids)).collect()}
    for qid, p in pos.items():
        assert got[qid] == ("test" if p <= 5 else "val" if p <= 10 else "train")


def test_bad_ratios_are_rejected(spark):
    df = _ids_frame(spark, [1, 2])
    with pytest.raises(ValueError):
        splitting.split_exact(df, test_ratio=-0.1)
    with pytest.raises(ValueError):
        splitting.split_exact(df, test_ratio=0.6, val_ratio=0.5)


def test_approximate_split_is_repeatable_and_near_ratios(spark):
    ids = list(range(4000))
    a = splitting.split_approximate(_ids_frame(spark, ids, 2))
    b = splitting.split_approximate(_ids_frame(spark, ids, 5))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(sizes.values()) == 4000
    for split, r in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        assert abs(sizes[split] - r * 4000) <= 4 * (4000 * r * (1 - r)) ** 0.5 + 1


def test_splitting_shuffles_no_text(spark):
    df = _ids_frame(spark, list(range(100))).selectExpr("question_id", "'some text' as question")
    plan = splitting.split_exact(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "question" in plan
