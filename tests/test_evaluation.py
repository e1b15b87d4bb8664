"""The current-questions table, and jobs that compare models and splits over time."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from answerable.operators import splitting
from answerable.plans import current, evaluation, posts, training


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_batches_in_any_order_give_the_merged_table(spark, scratch):
    tables_dir = _dir("odd")
    snapshots = posts.posts(spark, tables_dir)
    late = F.unix_micros("ingested_at") / 86_400_000_000 >= 18_340
    whole = F.floor(F.unix_micros("ingested_at") / 86_400_000_000) >= 18_340
    assert snapshots.where(late).count() and snapshots.where(~late).count()
    for part in (snapshots.where(whole), snapshots.where(~whole), snapshots.where(whole)):
        table = current.apply_batches(part, scratch + "/table")
    want = posts.merge_question_snapshots(spark, tables_dir)
    assert sorted(map(repr, table.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_batch_report_matches_applying_batches_one_by_one(spark):
    tables_dir = _dir("sf0.01")
    import pyarrow.parquet as pq

    days = {}
    columns = ["question_id", "snapshot_id", "snapshot_at", "ingested_at"]
    for r in pq.read_table(f"{tables_dir}/posts.parquet", columns=columns).to_pylist():
        days.setdefault(r["ingested_at"].date(), set()).add((r["question_id"], r["snapshot_at"], r["snapshot_id"]))
    held, want = {}, []
    for day in sorted(days):
        counts = {"inserted": 0, "updated": 0, "unchanged": 0}
        for q in {row[0] for row in days[day]}:
            newest = max(row[1:] for row in days[day] if row[0] == q)
            what = "inserted" if q not in held else "updated" if newest > held[q] else "unchanged"
            counts[what] += 1
            held[q] = max(newest, held.get(q, newest))
        want.append((day, len({row[2] for row in days[day]}), *counts.values(), len(held)))
    assert sorted(map(tuple, current.upsert_current_questions(spark, tables_dir).collect())) == want


def test_group_splits_equal_each_group_alone(spark):
    rows = [(g, i) for g in range(3) for i in range(g * 7, 40 + g * 25)]
    df = spark.createDataFrame(rows, "day INT, question_id BIGINT")
    together = {(r.day, r.question_id): r.split for r in splitting.split_exact_by_group(df, "day").collect()}
    for g in range(3):
        alone = splitting.split_exact(df.where(F.col("day") == g)).collect()
        assert {r.question_id: r.split for r in alone} == {q: s for (day, q), s in together.items() if day == g}


def test_split_stability_counts_add_up(spark):
    rows = evaluation.split_stability_across_days(spark, _dir("sf0.01")).collect()
    assert len(rows) >= 2
    for r in rows:
        assert r.previous_date < r.run_date and r.kept <= r.shared <= r.questions
        assert r.kept_share == r.kept / r.shared and r.kept_share > 0.8


def test_tuning_chooses_the_best_on_validation_rows(spark, scratch):
    rows = evaluation.tune_regularisation(spark, _dir("sf0.01"), (0.1, 1.0), scratch + "/model").collect()
    best = max(rows, key=lambda r: (r.val_accuracy, r.reg_param))
    assert [r.reg_param for r in rows if r.chosen] == [best.reg_param]
    assert all((r.test_accuracy is not None) == r.chosen for r in rows)
    assert os.path.isdir(scratch + "/model")


def test_backtest_trains_on_the_past_only(spark, scratch):
    # Made-up questions: one word decides the answer; the last year's questions turn it round.
    start, rows = datetime(2015, 6, 1), []
    for i in range(90):
        year, answered = i // 30, i % 3 > 0
        words = "gradient tensor layer" if answered != (year == 2) else "invoice payroll ledger"
        at = start + timedelta(days=365 * year)
        rows.append((i, i, "stackoverflow", "", words, ["machine-learning"], answered, 0, 0, 0, None, at, at, at, at))
    from answerable.sources.tables import SCHEMAS

    spark.createDataFrame(rows, SCHEMAS["posts"]).write.parquet(scratch + "/posts.parquet")
    spark.createDataFrame([("the", "en")], SCHEMAS["stop_words"]).write.parquet(scratch + "/stop_words.parquet")
    got = {r.year: tuple(r)[1:] for r in evaluation.backtest_by_year(spark, scratch).collect()}
    assert got == {2016: (30, 30, 1.0, 20 / 30), 2017: (60, 30, 0.0, 20 / 30)}


def test_fitted_model_gives_equal_texts_equal_scores(spark):
    from answerable.plans import scoring

    tables_dir = _dir("sf0.01")
    replies = {r.request_id: r for r in training.score_with_fitted_model(spark, tables_dir).collect()}
    requests = [r for r in scoring.parse_requests(spark, tables_dir).collect() if r.valid]
    assert set(replies) == {r.request_id for r in requests}
    by_text = {}
    for r in requests:
        by_text.setdefault(r.question, set()).add(replies[r.request_id].probability)
    assert all(len(p) == 1 for p in by_text.values())
    assert all(r.prediction == float(r.probability > 0.5) for r in replies.values())
