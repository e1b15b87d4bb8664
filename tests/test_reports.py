"""Operational reports against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from answerable.plans import reports, scoring


def test_client_request_volume(spark, scratch):
    at = dt.datetime(2020, 4, 1)
    # Made-up requests: a retry repeats its whole row, and one body is cut off.
    rows = [
        (1, "bulk", at, at, '{"data": "four"}'),
        (1, "bulk", at, at, '{"data": "four"}'),
        (2, "bulk", at, at, '{"data": "eighteen"}'),
        (3, "bulk", at, at, '{"data": "cut'),
        (4, "other", at, at, None),
    ]
    schema = "request_id long, client_id string, received_at timestamp, logged_at timestamp, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/predict_requests.parquet")
    got = {r.client_id: tuple(r)[1:] for r in reports.client_request_volume(spark, scratch).collect()}
    assert got == {"bulk": (3, 1, pytest.approx(1 / 3), 6.0), "other": (1, 1, 1.0, None)}


def test_model_drift_by_week(spark, sf001):
    weeks = defaultdict(list)
    for r in scoring.score_request_batch(spark, sf001).select("received_at", "prediction", "probability").collect():
        day = r.received_at.date()
        weeks[day - dt.timedelta(days=day.weekday())].append((r.prediction, r.probability))
    got = {r.week: r for r in reports.model_drift_by_week(spark, sf001).collect()}
    assert got.keys() == weeks.keys() and len(weeks) > 1
    for week, scored in weeks.items():
        assert got[week].scored == len(scored)
        assert got[week].positive_rate == pytest.approx(sum(p for p, _ in scored) / len(scored))
        assert got[week].mean_probability == pytest.approx(sum(p for _, p in scored) / len(scored))
