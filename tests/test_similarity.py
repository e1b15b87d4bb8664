"""Nearest vectors against a plain search."""

import numpy as np
import pytest

from answerable.operators import similarity
from answerable.plans import vectors
from answerable.plans.common import current_questions
from answerable.sources.tables import read_table


def plain(queries, candidates, k=5):
    """The best candidates of each query by comparing all of its group."""
    found = {}
    for number, group, vector in queries:
        a = np.asarray(vector, np.float64)
        scored = []
        for other, own, b in candidates:
            if own == group:
                b = np.asarray(b, np.float64)
                scored.append((-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 10), other))
        found[number] = sorted(scored)[:k]
    return found


def test_similar_answered_questions_equal_a_plain_search(spark, sf001):
    answered = {r.question_id: r.is_answered for r in current_questions(spark, sf001).collect()}
    usable = read_table(spark, sf001, "post_vectors").where(vectors.vector_problem().isNull()).collect()
    side = lambda flag: [(r.question_id, r.encoder, r.vector) for r in usable if answered.get(r.question_id) is flag]
    expected = {q: own for q, own in plain(side(False), side(True)).items() if own}
    got = {}
    for r in vectors.similar_answered_questions(spark, sf001).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append((r["rank"], r.similar_question_id, r.similarity))
    assert got.keys() == expected.keys() and len(got) > 20
    for question, own in expected.items():
        assert [r[:2] for r in got[question]] == [(i, other) for i, (_, other) in enumerate(own, 1)]
        assert [r[2] for r in got[question]] == pytest.approx([-far for far, _ in own])


def test_many_cells_miss_few_neighbours_and_always_fill_up(spark, monkeypatch):
    rng = np.random.default_rng(3)
    topics = rng.normal(size=(30, 32))
    make = lambda first, n, group: [(first + i, group, (topics[i % 30] + 0.5 * rng.normal(size=32)).tolist()) for i in range(n)]
    candidates = make(0, 3000, "a") + make(5000, 3, "b")
    # One vector has many copies.
    candidates += [(10_000 + i, "a", candidates[0][2]) for i in range(700)]
    queries = make(20_000, 200, "a") + make(30_000, 20, "b") + make(40_000, 2, "without candidates")
    schema = "id long, `group` string, vector array<double>"
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 16)
    asked, answers = spark.createDataFrame(queries, schema), spark.createDataFrame(candidates, schema)
    rows = similarity.most_similar(asked, answers, cell_rows=60).collect()
    expected = plain(queries, candidates)
    got = {}
    for r in rows:
        got.setdefault(r.query_id, set()).add(r.id)
    assert len(rows) == 200 * 5 + 20 * 3
    hits = sum(len({other for _, other in own} & got.get(query, set())) for query, own in expected.items())
    assert hits >= 0.95 * len(rows)
    assert similarity.most_similar(asked, answers.limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 5, 300])
def test_best_values_equal_those_of_a_full_sort(k):
    close = np.random.default_rng(4).integers(-9, 10, (40, 200)) / 9
    close[:, ::3] += 1e-15
    row, column, value = similarity.best_of_each(close, k)
    order = np.argsort(-np.round(close, 12), axis=1, kind="stable")[:, :k]
    assert (column.reshape(order.shape) == order).all() and (row == np.repeat(np.arange(40), order.shape[1])).all()
    assert (value == np.round(close, 12)[row, column]).all()
