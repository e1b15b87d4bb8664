"""Page ingest and quarantine on the real landed pages against Python's json module."""

import datetime as dt
import json
import os

import pytest

from answerable.plans import crawl


def _usable(row):
    if row["http_status"] != 200:
        return "http_status"
    text = (row["payload"] or "").strip()
    if not text:
        return "empty"
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    if not isinstance(doc.get("items"), list):
        return "no_items"
    return None


def _typed(value, kind):
    if kind is bool:
        return value if isinstance(value, bool) else None
    if kind is int:
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    return value if isinstance(value, kind) else None


def _ts(seconds):
    return None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_ingest_matches_python(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = {r.fetch_id: r.asDict() for r in spark.read.parquet(f"{tables_dir}/api_pages.parquet").collect()}
    bad = {fid: _usable(r) for fid, r in raw.items() if _usable(r)}
    got_bad = {r.fetch_id: r.reason for r in crawl.quarantine_bad_pages(spark, tables_dir).collect()}
    assert got_bad == bad

    chosen = {}
    for fid, r in raw.items():
        if fid in bad:
            continue
        key = (r["run_id"], r["page"])
        if key not in chosen or (r["fetched_at"], fid) > (chosen[key]["fetched_at"], chosen[key]["fetch_id"]):
            chosen[key] = r
    want = set()
    for (run, page), r in chosen.items():
        if page > 3:
            continue
        for pos, item in enumerate(json.loads(r["payload"].strip())["items"]):
            item = item if isinstance(item, dict) else {}
            tags = item.get("tags")
            tags = tuple(t if isinstance(t, str) else None for t in tags) if isinstance(tags, list) else None
            want.add((run, page, pos, _typed(item.get("question_id"), int), _typed(item.get("title"), str),
                      _typed(item.get("body"), str), tags, _typed(item.get("is_answered"), bool),
                      _ts(_typed(item.get("creation_date"), int)), _ts(_typed(item.get("last_activity_date"), int))))
    got = {
        (r.run_id, r.page, r.position, r.question_id, r.title, r.body, None if r.tags is None else tuple(r.tags),
         r.is_answered, r.creation_date, r.last_activity_date)
        for r in crawl.ingest_question_pages(spark, tables_dir).collect()
    }
    assert got == want
