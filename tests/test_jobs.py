"""Jobs that write tables: partitioned outputs, reruns and quarantines."""

import os

from pyspark.sql import functions as F

from answerable.operators import models
from answerable.plans import crawl, examples, posts, reports, scoring, training, vectors
from answerable.plans.common import stop_words, training_examples
from answerable.sources import store


def test_item_table_rerun_replaces_only_present_days(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    items_path, bad_path = scratch + "/items", scratch + "/bad"
    crawl.ingest_question_pages_job(spark, tables_dir, items_path, bad_path)
    first = spark.read.parquet(items_path)
    days = sorted(r.run_date for r in first.select("run_date").distinct().collect())
    assert len(days) >= 2
    expected = crawl.ingest_question_pages(spark, tables_dir)
    assert first.count() == expected.count()
    # Rewrite one day with only part of its rows: the other days stay as they were.
    one_day = expected.where(F.col("run_date") == F.lit(days[0])).limit(1)
    from answerable.sources.pages import write_items

    write_items(one_day, items_path)
    again = spark.read.parquet(items_path)
    assert again.where(F.col("run_date") == F.lit(days[0])).count() == 1
    for day in days[1:]:
        assert again.where(F.col("run_date") == F.lit(day)).count() == first.where(F.col("run_date") == F.lit(day)).count()
    quarantined = spark.read.parquet(bad_path)
    assert quarantined.count() == crawl.quarantine_bad_pages(spark, tables_dir).count()


def test_split_dataset_rerun_and_partition_read(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    path = scratch + "/examples"
    examples.prepare_training_splits_job(spark, tables_dir, path)
    examples.prepare_training_splits_job(spark, tables_dir, path)
    written = store.read_splits(spark, path)
    assert written.count() == written.select("question_id").distinct().count()
    val = store.read_splits(spark, path, "val")
    plan = val._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan
    assert {r.split for r in val.collect()} == {"val"}


def test_metrics_rewrite_keeps_other_models(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    path = scratch + "/metrics"
    scoring.write_metrics_job(spark, tables_dir, path)
    before = sorted(map(tuple, store.read_metrics(spark, path).collect()))
    scoring.write_metrics_job(spark, tables_dir, path, model_ids=[41002])
    after = sorted(map(tuple, store.read_metrics(spark, path).collect()))
    assert before == after and len({r[3] for r in after}) == 3


def test_replies_and_quarantines_are_replaced_by_a_rerun(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for _ in range(2):
        scoring.score_request_batch_job(spark, tables_dir, scratch + "/replies", scratch + "/bad")
        vectors.validate_post_vectors_job(spark, tables_dir, scratch + "/vectors")
    requests = {r.request_id: r.valid for r in scoring.parse_requests(spark, tables_dir).collect()}
    for path, valid in (("/replies", True), ("/bad", False)):
        ids = [r.request_id for r in spark.read.parquet(scratch + path).collect()]
        assert sorted(ids) == sorted(i for i, v in requests.items() if v is valid)
    written = spark.read.parquet(scratch + "/vectors")
    assert written.count() == written.select("question_id").distinct().count() > 0


def test_days_and_counts_do_not_depend_on_session_settings(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

    def results():
        return [sorted(map(repr, f(spark, tables_dir).drop("last_activity_date").collect()))
                for f in (posts.daily_top_active_questions, crawl.ingest_completeness_report,
                          reports.tag_answer_rate_by_month, reports.model_drift_by_week)]

    want = results()
    changed = {"spark.sql.session.timeZone": "America/New_York", "spark.sql.ansi.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        assert results() == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_daily_rerun_without_questions_clears_the_day(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{source}/daily_pages.parquet")
    day = str(pages.selectExpr("min(run_date)").first()[0])
    spark.read.parquet(f"{source}/stop_words.parquet").write.parquet(scratch + "/stop_words.parquet")
    landed = pages.where(F.col("run_date") == F.lit(day).cast("date"))
    landed.write.parquet(scratch + "/api_pages.parquet")
    first = training.daily_train_and_report(spark, scratch, day, scratch + "/out").collect()
    again = training.daily_train_and_report(spark, scratch, day, scratch + "/out").collect()
    assert {r.split for r in first} == {"train", "val", "test"} and sorted(first) == sorted(again)
    landed.withColumn("http_status", F.lit(502)).write.mode("overwrite").parquet(scratch + "/api_pages.parquet")
    assert training.daily_train_and_report(spark, scratch, day, scratch + "/out").collect() == []
    assert spark.read.parquet(scratch + "/out/examples").count() == 0


def test_requests_scored_with_a_fitted_pipeline(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fitted = models.fit_tfidf_logistic(training_examples(spark, tables_dir), stop_words(spark, tables_dir))
    store.save_model(fitted.model, scratch + "/lr")
    model = store.load_model(scratch + "/lr")
    requests = spark.read.parquet(f"{tables_dir}/predict_requests.parquet").dropDuplicates(["request_id"])
    rows = scoring.score_requests_with_model(model, requests).collect()
    assert len(rows) == scoring.score_request_batch(spark, tables_dir).count()
    assert all(r.reply == '{"prediction":"%s"}' % r.prediction for r in rows)
