"""Request parsing and quarantine on the real request log against Python's json module."""

import json
import os

import pytest

from answerable.plans import scoring


def _reason(payload):
    text = (payload or "").strip()
    if not text:
        return "missing"
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    if doc.get("data") is None:
        return "no_data"
    if not isinstance(doc["data"], str):
        return "not_text"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_python(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = {r.request_id: r.payload for r in spark.read.parquet(f"{tables_dir}/predict_requests.parquet").collect()}
    parsed = {r.request_id: (r.question, r.valid) for r in scoring.parse_requests(spark, tables_dir).collect()}
    want = {}
    for rid, payload in raw.items():
        reason = _reason(payload)
        want[rid] = (json.loads(payload.strip())["data"] if reason is None else None, reason is None)
    assert parsed == want
    bad = {r.request_id: r.reason for r in scoring.quarantine_bad_requests(spark, tables_dir).collect()}
    assert bad == {rid: _reason(p) for rid, p in raw.items() if _reason(p)}
    replies = {r.request_id for r in scoring.score_request_batch(spark, tables_dir).collect()}
    assert replies == {rid for rid, (_, ok) in want.items() if ok}
