"""Requests scored by the daily model in force, compared with a plain search and with MLlib's own scoring."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from answerable.plans import serving
from answerable.plans.common import stop_words
from answerable.plans.scoring import score_requests_with_model
from answerable.sources import requests as request_source
from answerable.sources import store
from answerable.sources.tables import read_table


@pytest.fixture(scope="module")
def served(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("models"))
    rows = serving.score_with_model_in_force(spark, sf001, root).collect()
    return root, rows


def test_each_request_has_the_newest_earlier_model(spark, sf001, served):
    root, rows = served
    days = serving.model_days(spark, root)
    assert len(days) >= 2
    valid = request_source.parse_requests(read_table(spark, sf001, "predict_requests")).where("valid").collect()
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in valid)
    for row in rows:
        earlier = [d for d in days if d < row.received_at.date()]
        assert row.model_date == (max(earlier) if earlier else None)
        assert (row.reply is None) == (row.probability is None) == (row.model_date is None)


def test_scores_equal_those_of_the_saved_pipelines(spark, sf001, served):
    root, rows = served
    requests = request_source.distinct_requests(read_table(spark, sf001, "predict_requests")).cache()
    for day in {r.model_date for r in rows} - {None}:
        model = store.load_model(serving._model_path(root, day))
        expected = {r.request_id: r for r in score_requests_with_model(model, requests).collect()}
        for row in rows:
            if row.model_date == day:
                plain = expected[row.request_id]
                assert abs(row.probability - plain.probability) < 1e-9
                assert (row.prediction, row.reply) == (plain.prediction, plain.reply)
    requests.unpersist()


def test_rerun_and_requests_before_the_first_model(spark, sf001, served, scratch):
    root, _ = served
    pages = read_table(spark, sf001, "daily_pages")
    words = stop_words(spark, sf001)
    first, second = serving.model_days(spark, root)[:2]
    both = pages.where(F.col("run_date").isin(first, second))
    serving.fit_daily_models(both, words, scratch)
    # Rerun without usable pages: the day's earlier model must no longer be served.
    serving.fit_daily_models(pages.where(F.col("run_date") == second).withColumn("payload", F.lit("")), words, scratch)
    assert serving.model_days(spark, scratch) == [first]
    when = lambda day: F.lit(str(day) + " 12:00:00").cast("timestamp")
    row = lambda i, day: spark.range(1).select(
        F.lit(i).alias("request_id"), F.lit("c").alias("client_id"), when(day).alias("received_at"),
        F.lit('{"data": "how to fit a model"}').alias("payload"),
    )
    requests = row(1, first).union(row(2, first + timedelta(1))).union(row(3, date(2031, 1, 1)))
    got = {r.request_id: r for r in serving.score_with_models_of(requests, words, scratch).collect()}
    assert (got[1].model_date, got[1].probability, got[1].prediction, got[1].reply) == (None,) * 4
    assert got[2].model_date == got[3].model_date == first and got[2].probability == got[3].probability
