"""Question history under late, repeated and frequent snapshots; waits worked out by hand."""

from datetime import datetime, timedelta

import pytest

from answerable.operators.waiting import survival, watched_waits
from answerable.plans import history

SCHEMA = (
    "question_id BIGINT, snapshot_id BIGINT, snapshot_at TIMESTAMP, title STRING, body STRING, tags ARRAY<STRING>, "
    "is_answered BOOLEAN"
)
START = datetime(2020, 3, 1, 23, 0)


def snapshot(question, number, minutes, title="t", body="b", tags=("x", "y"), answered=False):
    return question, number, START + timedelta(minutes=minutes), title, body, tags if tags is None else list(tags), answered


def plain_history(rows):
    """Versions by a loop over each question's snapshots."""
    out = []
    for question in {r[0] for r in rows}:
        latest = {}
        for r in sorted((r for r in rows if r[0] == question), key=lambda r: r[1]):
            latest[r[2]] = r[3:]
        versions = []
        for at in sorted(latest):
            if versions and versions[-1][1] == latest[at]:
                versions[-1][2] += 1
            else:
                versions.append([at, latest[at], 1])
        ends = [v[0] for v in versions[1:]] + [None]
        out += [(question, i + 1, *state, at, end, n) for i, ((at, state, n), end) in enumerate(zip(versions, ends))]
    return sorted(out, key=lambda r: r[:2])


@pytest.fixture()
def add(spark, scratch):
    def run(rows, number):
        history.add_snapshots(spark.createDataFrame(rows, SCHEMA), scratch, number)
        return sorted(map(tuple, history.read_history(spark, scratch).collect()), key=lambda r: r[:2])
    return run


def test_late_snapshots_split_join_and_extend_versions(add):
    # Snapshots made up for the test.
    first = [snapshot(1, 1, 0), snapshot(1, 2, 120), snapshot(1, 3, 240, body="new"), snapshot(2, 4, 0, None, "", None, None)]
    assert [r[1:2] + r[-1:] for r in add(first, 0)] == [(1, 2), (2, 1), (1, 1)]
    split = [snapshot(1, 5, 60, title="between"), first[0]]
    assert add(split, 1) == plain_history(first + split)
    more = [snapshot(1, 6, 300), snapshot(1, 7, 180, body="new"), snapshot(2, 8, 30, "", None, (), None)]
    expected = plain_history(first + split + more)
    assert add(more, 2) == expected
    assert add(more, 2) == expected  # applied again after a failure


def test_many_snapshots_of_one_question(add):
    # States come back after others, within an hour, across hours and after days without any.
    rows = [snapshot(1, i, 7 * i + 4000 * (i > 200), body=str(i // 3 % 5 // 2)) for i in range(400)]
    rows += [snapshot(1, 1000 + i, 7 * i, body="same time") for i in range(0, 400, 50)]
    assert add(rows[::2], 0) == plain_history(rows[::2])
    assert add(rows[1::2], 1) == plain_history(rows)


def test_waits_by_hand(spark):
    created = datetime(2020, 1, 1)
    def seen(question, *days):
        return [(question, 10 * question + i, created + timedelta(days=abs(d), hours=5), ["tag"], d < 0, created) for i, d in enumerate(days)]
    # A negative day is a snapshot that shows an answer.
    rows = seen(1, 0, -3) + seen(2, 1, 5) + seen(3, 4, -6, 8) + seen(4, -2) + seen(5, 2, -3, -9)
    posts = spark.createDataFrame(
        rows, "question_id long, snapshot_id long, snapshot_at timestamp, tags array<string>, is_answered boolean, creation_date timestamp"
    )
    waits = watched_waits(posts.union(posts)).selectExpr("*", "tags[0] as tag")
    got = [tuple(r) for r in survival(waits, "tag").orderBy("age_days").collect()]
    # Day 3: questions 1, 2 and 5 wait and two are answered.  Day 6: only question 3 is still watched.
    assert got == [("tag", 3, 3, 2, pytest.approx(1 / 3)), ("tag", 6, 1, 1, 0.0)]
