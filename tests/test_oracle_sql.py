"""Reports compared with their reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from answerable.plans import crawl, history, posts, reports

TABLES = ("posts", "api_pages", "predict_requests", "post_vectors", "stop_words", "models", "model_weights")

CASES = [
    (posts.filter_by_tag, posts.FILTER_BY_TAG_SQL),
    (posts.filter_by_date, posts.FILTER_BY_DATE_SQL),
    (posts.encode_label, posts.ENCODE_LABEL_SQL),
    (posts.join_tags, posts.JOIN_TAGS_SQL),
    (posts.project_questions, posts.PROJECT_QUESTIONS_SQL),
    (posts.drop_repeated_snapshots, posts.DROP_REPEATED_SNAPSHOTS_SQL),
    (posts.merge_question_snapshots, posts.MERGE_QUESTION_SNAPSHOTS_SQL),
    (posts.tag_question_counts, posts.TAG_QUESTION_COUNTS_SQL),
    (posts.top_by_activity, posts.TOP_BY_ACTIVITY_SQL),
    (posts.strip_hyphens, posts.STRIP_HYPHENS_SQL),
    (posts.strip_newlines, posts.STRIP_NEWLINES_SQL),
    (posts.strip_symbols, posts.STRIP_SYMBOLS_SQL),
    (posts.mask_code, posts.MASK_CODE_SQL),
    (posts.strip_attribute_tags, posts.STRIP_ATTRIBUTE_TAGS_SQL),
    (posts.strip_bare_tags, posts.STRIP_BARE_TAGS_SQL),
    (crawl.limit_pages, crawl.LIMIT_PAGES_SQL),
    (posts.filter_by_site, posts.FILTER_BY_SITE_SQL),
    (posts.daily_top_active_questions, posts.DAILY_TOP_ACTIVE_QUESTIONS_SQL),
    (reports.tag_answer_rate_by_month, reports.TAG_ANSWER_RATE_BY_MONTH_SQL),
    (history.time_to_answer, history.TIME_TO_ANSWER_SQL),
    (history.question_history, history.QUESTION_HISTORY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duckdb(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, fn, sql, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = _rows(tuple(r) for r in fn(spark, tables_dir).collect())
    want = _rows(_duckdb(tables_dir, sql))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_distinct_questions_estimate_within_two_percent(spark, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(_duckdb(tables_dir, posts.DISTINCT_QUESTIONS_BY_SITE_SQL))
    got = {r.site: r.questions for r in posts.approx_distinct_questions(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert abs(got[site] - n) <= 0.02 * n


def test_tag_filter_with_site(spark, sf001):
    from answerable.operators import snapshots

    raw = spark.read.parquet(f"{sf001}/posts.parquet")
    got = {r.snapshot_id for r in snapshots.filter_by_tag(raw, "machine-learning", site="stackoverflow").collect()}
    want = {r[0] for r in _duckdb(sf001, posts.FILTER_BY_TAG_SQL)} & {r[0] for r in _duckdb(sf001, posts.FILTER_BY_SITE_SQL)}
    assert got == want
