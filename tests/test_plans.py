"""Physical plans keep the properties large inputs need."""

from answerable.plans import crawl, examples, posts, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_two_columns_and_runs_no_python(spark, sf001):
    plan = _plan(posts.clean_html(spark, sf001))
    assert "ReadSchema: struct<snapshot_id:bigint,body:string>" in plan
    assert "EvalPython" not in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(posts.filter_by_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(creation_date), LessThanOrEqual(creation_date" in plan


def test_merge_aggregates_partially_before_shuffling(spark, sf001):
    plan = _plan(posts.merge_question_snapshots(spark, sf001))
    assert "partial_max(struct(" in plan
    assert "Window" not in plan


def test_scoring_joins_no_weights(spark, sf001):
    plan = _plan(scoring.predict_with_weights(spark, sf001))
    assert "Join" not in plan
    assert "ArrowEvalPython" in plan  # the stemmer is the only Python step


def test_pages_are_capped_at_the_scan_and_parsed_in_one_operator(spark, sf001):
    plan = _plan(crawl.ingest_question_pages(spark, sf001))
    assert "LessThanOrEqual(page,3)" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_requests_are_parsed_in_one_operator(spark, sf001):
    plan = _plan(scoring.score_request_batch(spark, sf001))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_seeded_rank_is_windowed_per_bucket(spark, sf001):
    plan = _plan(examples.shuffle_rows(spark, sf001))
    assert "windowspecdefinition(_bucket" in plan
