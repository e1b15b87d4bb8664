"""Landed pages and logged requests: usability reasons, chosen landings, the page chain.

All payloads below are made up for the tests.
"""

import datetime as dt
import json

from answerable.operators import crawl
from answerable.sources import pages, requests
from answerable.sources.tables import API_PAGES, PREDICT_REQUESTS

T0 = dt.datetime(2020, 1, 1)


def _item(qid, **kw):
    base = {"question_id": qid, "title": f"t{qid}", "body": "<p>b</p>", "tags": ["machine-learning"],
            "is_answered": True, "creation_date": 1500000000, "last_activity_date": 1500000100}
    base.update(kw)
    return base


def _page(items, has_more=True, quota=100):
    return json.dumps({"items": items, "has_more": has_more, "quota_remaining": quota})


def _landings(spark, rows):
    full = [
        (fid, run, dt.date(2020, 1, 1), "stackoverflow", "machine-learning", 1585699200, page, 100,
         T0 + dt.timedelta(minutes=minute), status, "https://api.example.invalid/q", payload)
        for fid, run, page, minute, status, payload in rows
    ]
    return spark.createDataFrame(full, API_PAGES)


def test_reasons_and_usable_landings(spark):
    df = _landings(spark, [
        (1, 10, 1, 0, 200, _page([_item(1)])),
        (2, 10, 2, 1, 429, '{"error_id": 502}'),
        (3, 10, 3, 2, 200, "   "),
        (4, 10, 4, 3, 200, '{"items": [{"question_id": 1'),
        (5, 10, 5, 4, 200, '{"has_more": false}'),
        (6, 11, 1, 5, 200, '{"items": {"a": 1}}'),
        (7, 11, 2, 6, 200, None),
        (8, 11, 3, 7, 200, '[1, 2]'),
        (8, 11, 3, 7, 200, '[1, 2]'),
    ])
    bad = {r.fetch_id: r.reason for r in pages.quarantine_bad_pages(pages.parse_landings(df)).collect()}
    assert bad == {2: "http_status", 3: "empty", 4: "malformed", 5: "no_items", 6: "no_items",
                   7: "empty", 8: "malformed"}


def test_latest_landing_wins_and_items_keep_positions(spark):
    df = _landings(spark, [
        (1, 10, 1, 0, 200, _page([_item(1), _item(2)])),
        (2, 10, 1, 9, 200, _page([_item(3)])),
        (3, 10, 2, 1, 200, _page([_item(4, title=42, is_answered="yes", body=None), _item(4)])),
        (4, 10, 4, 2, 200, _page([_item(5)])),
    ])
    items = pages.ingest_question_pages(df).collect()
    got = sorted((r.page, r.position, r.question_id, r.title, r.is_answered, r.body) for r in items)
    assert got == [(1, 0, 3, "t3", True, "<p>b</p>"), (2, 0, 4, None, None, None), (2, 1, 4, "t4", True, "<p>b</p>")]
    assert items[0].creation_date == dt.datetime(2017, 7, 14, 2, 40)


def _chain(spark, rows):
    chosen = pages.chosen_landings(pages.parse_landings(_landings(spark, rows)))
    return sorted((r.run_id, r.page, r.items) for r in crawl.follow_page_chain(chosen).collect())


def test_page_chain_cases(spark):
    full = [_item(i) for i in range(100)]
    five = [(p, 1, p, p, 200, _page(full)) for p in range(1, 6)]
    assert _chain(spark, five) == [(1, 1, 100), (1, 2, 100), (1, 3, 100)]
    two = [(11, 2, 1, 0, 200, _page(full)), (12, 2, 2, 1, 200, _page(full[:40], has_more=False))]
    assert _chain(spark, two) == [(2, 1, 100), (2, 2, 40)]
    lone = [(21, 3, 1, 0, 200, _page(full[:40], has_more=False))]
    assert _chain(spark, lone) == [(3, 1, 40)]
    quota = [(31, 4, 1, 0, 200, _page(full, quota=0)), (32, 4, 2, 1, 200, _page(full))]
    assert _chain(spark, quota) == [(4, 1, 100)]
    gap = [(41, 5, 1, 0, 200, _page(full)), (42, 5, 3, 1, 200, _page(full))]
    assert _chain(spark, gap) == [(5, 1, 100)]


def test_request_reasons(spark):
    payloads = [
        '{"data": "i dunno"}', '  {"data": "caf\\u00e9", "lang": "fr"}  ', None, "", "   ",
        '{"data": "cut', '{"data": null}', '{"data": 42}', '{"text": "x"}', '{"data": ["a"]}', '["data"]',
        '{"data": "a"}{"data": "b"}', '{"data": "a"}] x',
    ]
    rows = [(i, "c", T0, T0, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows + rows[:2], PREDICT_REQUESTS)
    parsed = {r.request_id: (r.question, r.valid) for r in requests.parse_requests(df).collect()}
    assert parsed[0] == ("i dunno", True) and parsed[1] == ("café", True)
    assert all(not parsed[i][1] and parsed[i][0] is None for i in range(2, len(payloads)))
    bad = {r.request_id: r.reason for r in requests.quarantine_bad_requests(df).collect()}
    assert bad == {2: "missing", 3: "missing", 4: "missing", 5: "malformed", 6: "no_data", 7: "not_text",
                   8: "no_data", 9: "not_text", 10: "malformed", 11: "malformed", 12: "malformed"}


def test_completeness_report(spark):
    full = [_item(i) for i in range(3)]
    df = _landings(spark, [
        (1, 7, 1, 0, 200, _page(full)),
        (2, 7, 2, 1, 200, _page([_item(9, title=None), _item(9, is_answered=None)], has_more=False, quota=0)),
        (3, 7, 2, 0, 200, _page(full)),
        (4, 7, 4, 2, 200, _page(full)),
        (5, 7, 3, 3, 502, None),
        (6, 8, 1, 0, 429, '{"error_id": 502}'),
    ])
    landings = pages.parse_landings(df)
    chosen = pages.chosen_landings(landings)
    report = {r.run_id: r for r in crawl.ingest_completeness_report(df, chosen).collect()}
    r = report[7]
    assert (r.landings, r.usable_pages, r.kept_pages, r.items) == (5, 3, 2, 5)
    assert (r.items_with_title, r.items_with_body, r.items_with_label, r.distinct_questions) == (4, 5, 4, 4)
    assert r.last_has_more is False and r.min_quota_remaining == 0
    e = report[8]
    assert (e.landings, e.usable_pages, e.kept_pages, e.items, e.distinct_questions) == (1, 0, 0, 0, 0)
    assert e.last_has_more is None and e.min_quota_remaining is None


def test_completeness_report_agrees_with_item_table(spark):
    import os

    from pyspark.sql import functions as F

    from answerable.plans import crawl as crawl_plans

    for scale in ("sf0.01", "odd"):
        tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        items = crawl_plans.ingest_question_pages(spark, tables_dir)
        want = {
            r.run_id: (r.items, r.t, r.b, r.l, r.q)
            for r in items.groupBy("run_id").agg(
                F.count(F.lit(1)).alias("items"), F.count("title").alias("t"), F.count("body").alias("b"),
                F.count("is_answered").alias("l"), F.count_distinct("question_id").alias("q"),
            ).collect()
        }
        report = crawl_plans.ingest_completeness_report(spark, tables_dir).collect()
        for r in report:
            assert (r.items, r.items_with_title, r.items_with_body, r.items_with_label,
                    r.distinct_questions) == want.get(r.run_id, (0, 0, 0, 0, 0))
        raw = spark.read.parquet(os.path.join(tables_dir, "api_pages.parquet"))
        landings = {r.run_id: r.n for r in raw.groupBy("run_id").agg(F.count_distinct("fetch_id").alias("n")).collect()}
        assert {r.run_id: r.landings for r in report} == landings
