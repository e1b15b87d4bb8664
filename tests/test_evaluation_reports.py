"""Tag rules, accuracy intervals, calibration and mergeable daily counts against plain calculations."""

import os
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest

from answerable.operators.associations import tag_rules
from answerable.operators.intervals import accuracy_intervals, resampled_interval
from answerable.plans import evaluation, reports
from answerable.plans.common import current_questions, posts
from answerable.plans.scoring import predict_with_weights, write_metrics
from answerable.sources import store


def _plain_rules(baskets):
    sets = [frozenset(t for t in b or [] if t is not None) for b in baskets]
    sets = [s for s in sets if s]
    counts = Counter(frozenset(c) for s in sets for k in range(1, len(s) + 1) for c in combinations(sorted(s), k))
    n, rules = len(sets), {}
    for items, k in counts.items():
        if len(items) > 1 and k >= 5 and 100 * k >= n:
            for tag in items:
                held = counts[items - {tag}]
                if 2 * k >= held:
                    rules[tuple(sorted(items - {tag})), tag] = (k, k / n, k / held, k / held / (counts[frozenset([tag])] / n))
    return rules


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_rules_equal_brute_force_counts(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = _plain_rules([r.tags for r in current_questions(spark, tables_dir).select("tags").collect()])
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in reports.tag_association_rules(spark, tables_dir).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_tag_rules_at_the_limits(spark):
    # Tag lists made up for the test: 500 questions, sets at and just below 1%, confidence of exactly one half.
    baskets = [["a", "b"]] * 5 + [["a"]] * 5 + [["c", "d", "c", None]] * 4 + [["Z", "a b", "é"]] * 6 + [["x"]] * 480
    table = spark.createDataFrame([(b,) for b in baskets + [None, [], [None]]], "tags array<string>")
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in tag_rules(table).collect()}
    expected = _plain_rules(baskets)
    assert (("a",), "b") in got and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert tag_rules(table.limit(0)).count() == 0


def test_interval_equals_the_exact_binomial_quantiles():
    for n in (1, 2, 7, 30, 200):
        for right in range(n + 1):
            reached = np.cumsum([comb(n, i) * (right / n) ** i * (1 - right / n) ** (n - i) for i in range(n + 1)])
            low, high = (int(np.argmax(reached >= q - 1e-12)) / n for q in (0.025, 0.975))
            assert resampled_interval(right, n) == (low, high)
            assert low <= right / n <= high
    low, high = resampled_interval(8 * 10**8, 10**9)
    assert (low - 0.8, high - 0.8) == pytest.approx((-2.479e-5, 2.479e-5), rel=1e-3)


def test_interval_covers_the_true_accuracy(spark):
    # 400 made-up test sets of 100 rows from a model that is right 85% of the time.
    right = np.random.default_rng(11).random((400, 100)) < 0.85
    rows = [(i, bool(x)) for i, row in enumerate(right) for x in row]
    bounds = accuracy_intervals(spark.createDataFrame(rows, "sample int, right boolean"), ["sample"]).collect()
    assert 0.90 <= np.mean([r.low <= 0.85 <= r.high for r in bounds]) <= 0.99


def test_intervals_of_stored_models(spark, sf001):
    got = evaluation.accuracy_intervals(spark, sf001).collect()
    names = {r.model_id: r.name for r in spark.read.parquet(f"{sf001}/models.parquet").collect()}
    metrics = {(r.model, r.split): (r.n, r.accuracy) for r in write_metrics(spark, sf001).collect()}
    assert {(names[r.model_id], r.split): (r.n, pytest.approx(r.accuracy)) for r in got} == metrics
    assert all(0 <= r.low <= r.accuracy <= r.high <= 1 for r in got)


def _pool(points):
    """Isotonic regression by pooling neighbours: value per distinct probability."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        own = [y for q, y in points if q == p]
        blocks.append([sum(own), len(own), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, at = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + at]
    return {p: total / n for total, n, at in blocks for p in at}


def test_calibration_equals_pooled_neighbours(spark, sf001, scratch):
    rows = evaluation.calibrated_probabilities(spark, sf001, f"{scratch}/model", f"{scratch}/errors").collect()
    raw = {r.question_id: r for r in predict_with_weights(spark, sf001).collect()}
    assert len(rows) == len(raw)
    val = _pool([(r.probability, r.outcome) for r in rows if r.split == "val"])
    at = sorted(val)
    for r in rows:
        assert r.probability == pytest.approx(raw[r.question_id].probability, abs=5.1e-7)
        assert r.calibrated == pytest.approx(np.interp(r.probability, at, [val[p] for p in at]))
    errors = {r.probability: r for r in spark.read.parquet(f"{scratch}/errors").collect()}
    test = [r for r in rows if r.split == "test"]
    for column in ("probability", "calibrated"):
        assert errors[column].n == len(test)
        assert errors[column].squared_error == pytest.approx(np.mean([(r[column] - r.outcome) ** 2 for r in test]))
    again = store.load_model(f"{scratch}/model").transform(spark.createDataFrame([(0.0,), (1.0,)], "probability double"))
    assert [r.calibrated for r in again.collect()] == pytest.approx([val[at[0]], val[at[-1]]])


def test_daily_summaries_merge_and_are_replaced_day_by_day(spark, sf001, scratch):
    rows = posts(spark, sf001)
    days = {}
    for r in rows.select("question_id", "ingested_at").collect():
        days.setdefault(r.ingested_at.date(), set()).add(r.question_id)
    expected = {("day", day): len(ids) for day, ids in days.items()}
    for month in {d.replace(day=1) for d in days}:
        expected["month", month] = len(set().union(*[ids for d, ids in days.items() if d.replace(day=1) == month]))
    first = reports.daily_question_sketches(spark, sf001, scratch + "/s")
    assert {(r.span, r.start): r.questions for r in first.collect()} == expected
    day = max(days)
    other = rows.where(f"date(ingested_at) = '{day}'").selectExpr("question_id + 1000000000 as question_id", "ingested_at")
    other = other.union(rows.where(f"date(ingested_at) = '{day}'").select("question_id", "ingested_at"))
    reports.write_daily_sketches(other, scratch + "/s")
    again = {(r.span, r.start): r.questions for r in reports.questions_per_span(spark, scratch + "/s", "day").collect()}
    assert again.pop(("day", day)) == 2 * expected["day", day]
    assert all(expected[k] == n for k, n in again.items())


def test_large_counts_are_within_two_percent(spark, scratch):
    landed = "timestamp('2020-03-01') + make_interval(0, 0, 0, int(id % 40))"
    rows = spark.range(2_000_000).selectExpr("id % 1500000 as question_id", f"{landed} as ingested_at")
    reports.write_daily_sketches(rows, scratch + "/s")
    got = {r.start.month: r.questions for r in reports.questions_per_span(spark, scratch + "/s", "month").collect()}
    distinct = rows.selectExpr("month(ingested_at) as m", "question_id").distinct().groupBy("m").count().collect()
    assert len(distinct) == len(got) == 2
    for r in distinct:
        assert abs(got[r.m] / r["count"] - 1) < 0.02
