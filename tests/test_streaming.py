"""Streaming jobs against their batch counterparts, across a stop and restart."""

import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from answerable.operators import models
from answerable.plans import scoring
from answerable.plans.common import stop_words, training_examples
from answerable.sources import store
from answerable.sources.requests import parse_requests
from answerable.sources.tables import SCHEMAS, read_table
from answerable.streaming import jobs
from answerable.streaming.changelog import run_available


def _land(df, path, cond):
    df.where(cond).coalesce(1).write.parquet(path)


def test_stream_scoring_with_a_saved_pipeline(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fitted = models.fit_tfidf_logistic(training_examples(spark, tables_dir), stop_words(spark, tables_dir))
    store.save_model(fitted.model, scratch + "/lr")
    requests = spark.read.parquet(f"{tables_dir}/predict_requests.parquet")
    cut = requests.selectExpr("percentile_approx(logged_at, 0.5)").first()[0]
    landing = scratch + "/landing"

    def run():
        return jobs.score_request_stream_with_model(
            spark, landing + "/*", scratch + "/lr", scratch + "/replies", scratch + "/cp")

    _land(requests, landing + "/part-0", F.col("logged_at") <= F.lit(cut))
    run()
    _land(requests, landing + "/part-1", F.col("logged_at") > F.lit(cut))
    streamed = run()
    batch = scoring.score_requests_with_model(store.load_model(scratch + "/lr"), requests.dropDuplicates(["request_id"]))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_running_stream_keeps_the_weights_it_started_with(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name in ("models", "model_weights", "stop_words"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    requests = read_table(spark, tables_dir, "predict_requests").dropDuplicates(["request_id"])
    requests.repartition(2).write.parquet(scratch + "/landing")
    want = sorted(map(tuple, scoring.score_requests(requests, spark, scratch).collect()))
    changed = read_table(spark, tables_dir, "model_weights").withColumn("coefficient", F.lit(9.0))
    batches = []

    def collect_then_change_weights(batch, _):
        batches.append(list(map(tuple, batch.collect())))
        changed.write.mode("overwrite").parquet(f"{scratch}/model_weights.parquet")

    stream = spark.readStream.schema(SCHEMAS["predict_requests"]).option("maxFilesPerTrigger", 1)
    scored = scoring.score_requests(stream.parquet(scratch + "/landing"), spark, scratch)
    run_available(scored.writeStream.foreachBatch(collect_then_change_weights), scratch + "/cp")
    assert len(batches) == 2 and sorted(batches[0] + batches[1]) == want
    assert sorted(map(tuple, scoring.score_requests(requests, spark, scratch).collect())) != want


def _plain_sessions(requests):
    """Sessions by a loop over each caller's requests."""
    sessions = []
    for client in {r.client_id for r in requests}:
        end = None
        for r in sorted((r for r in requests if r.client_id == client), key=lambda r: r.received_at):
            if end is None or r.received_at - end >= timedelta(minutes=30):
                sessions.append([client, r.received_at, None, 0, 0])
            end = r.received_at
            sessions[-1][2:] = end, sessions[-1][3] + 1, sessions[-1][4] + (not r.valid)
    return sorted(map(tuple, sessions))


def test_sessions_with_late_rows_equal_a_plain_loop(spark, scratch):
    # Requests made up for the test: a gap of exactly half an hour, a late row that joins two sessions, repeats.
    start = datetime(2020, 4, 1, 23, 10)
    rows = [(i, "a", start + timedelta(minutes=m), start, '{"data": "x"}') for i, m in enumerate([0, 20, 50, 79, 120, 145, 200])]
    rows += [(100 + i, "b", start + timedelta(seconds=40 * i), start, "broken") for i in range(120)]
    late = [(50, "a", start + timedelta(minutes=99), start, None), (51, "c", start, start, "{}"), rows[0], rows[100]]
    schema = SCHEMAS["predict_requests"]

    def run():
        table = jobs.client_sessions(spark, scratch + "/landing/*", scratch + "/table", scratch + "/cp", 1)
        return sorted(tuple(r) for r in table.select("client_id", "session_start", "session_end", "requests", "invalid").collect())

    landed = []
    for part, chunk in enumerate([rows[::2], rows[1::2], late]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{scratch}/landing/part-{part}")
        landed += chunk
        parsed = parse_requests(spark.createDataFrame(landed, schema)).collect()
        assert run() == _plain_sessions(parsed)
    assert run() == _plain_sessions(parsed)


def test_state_has_no_more_partitions_than_cores_can_use(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(100).write.parquet(f"{scratch}/landing")
    counts = spark.readStream.schema("id long").parquet(f"{scratch}/landing").groupBy("id").count()
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        run_available(counts.writeStream.outputMode("update").foreachBatch(lambda batch, _: batch.collect()), f"{scratch}/cp")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = [f for f in os.listdir(f"{scratch}/cp/state/0") if f.isdigit()]
    assert len(state) == 2 * spark.sparkContext.defaultParallelism


def test_queries_started_side_by_side_leave_the_settings_alone(spark):
    seen = []

    class SlowQuery:
        """Takes a while to start, as a query with a large checkpoint does."""

        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            time.sleep(0.2 * (1 + len(seen)))
            seen.append(spark.conf.get("spark.sql.shuffle.partitions"))
            return self

        def awaitTermination(self):
            pass

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        models.several_at_once(spark, lambda i: time.sleep(i / 20) or run_available(SlowQuery(), "unused", spark), range(3))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen == [str(2 * spark.sparkContext.defaultParallelism)] * 3
