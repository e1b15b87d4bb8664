"""Scoring with stored weights against a plain Python computation of the margin."""

import hashlib
import math

import duckdb

from answerable.plans import scoring
from conftest import data_dir


def test_predict_with_weights_matches_python(spark, sf001):
    from answerable.plans.common import training_examples, with_tokens

    tokens = {r.question_id: r.token_features
              for r in with_tokens(training_examples(spark, sf001), spark, sf001).collect()}
    con = duckdb.connect()
    model = con.execute(f"SELECT intercept, threshold, num_features FROM '{sf001}/models.parquet' "
                        "WHERE model_id = 41002").fetchone()
    w = dict(con.execute(f"SELECT bucket, idf * coefficient FROM '{sf001}/model_weights.parquet' "
                         "WHERE model_id = 41002").fetchall())
    got = {r.question_id: r for r in scoring.predict_with_weights(spark, sf001).collect()}
    assert set(got) == set(tokens)
    for qid, toks in tokens.items():
        margin = model[0] + sum(w.get(int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % model[2], 0.0) for t in toks)
        p = 1 / (1 + math.exp(-margin))
        assert abs(got[qid].margin - margin) < 1e-9
        assert got[qid].prediction == (1.0 if p > model[1] else 0.0)


def test_accuracy_laws(spark, sf001):
    by_split = {r.split: r for r in scoring.accuracy_by_split(spark, sf001).collect()}
    confusion = {r.split: r for r in scoring.confusion_counts_by_split(spark, sf001).collect()}
    total = scoring.accuracy(spark, sf001).first()
    assert sum(r.n for r in by_split.values()) == total.n
    for split, r in by_split.items():
        c = confusion[split]
        assert c.tp + c.fp + c.tn + c.fn == r.n
        assert abs((c.tp + c.tn) / r.n - r.accuracy) < 1e-12


def test_replies_and_blank_text(spark):
    replies = scoring.score_request_batch(spark, data_dir("odd"))
    rows = replies.collect()
    assert rows and all(r.reply in ('{"prediction":"1.0"}', '{"prediction":"0.0"}') for r in rows)
    assert len({r.request_id for r in rows}) == len(rows)


def test_explanations_add_up_to_the_margin(spark, sf001):
    from answerable.functions.cleaning import clean_html
    from answerable.plans.common import with_tokens

    con = duckdb.connect()
    intercept, width = con.execute(f"SELECT intercept, num_features FROM '{sf001}/models.parquet' WHERE model_id = 41002").fetchone()
    weights = dict(con.execute(f"SELECT bucket, idf * coefficient FROM '{sf001}/model_weights.parquet' WHERE model_id = 41002").fetchall())
    valid = scoring.parse_requests(spark, sf001).where("valid").select("request_id", clean_html("question").alias("question"))
    expected = {}
    for row in with_tokens(valid, spark, sf001).select("request_id", "token_features").collect():
        buckets = {}
        for token in row.token_features:
            buckets.setdefault(int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % width, []).append(token)
        for bucket, words in buckets.items():
            if moved := len(words) * weights.get(bucket, 0.0):
                expected.setdefault(row.request_id, []).append((-abs(moved), bucket, moved, sorted(set(words))))
    shown = {(r.request_id, r["rank"]): r for r in scoring.explain_predictions(spark, sf001).collect()}
    assert len(shown) == sum(min(5, len(own)) for own in expected.values()) > 0
    for request, own in expected.items():
        for rank, (_, bucket, moved, words) in enumerate(sorted(own)[:5], 1):
            got = shown[request, rank]
            assert (got.bucket, got.words) == (bucket, words) and math.isclose(got.contribution, moved)
    whole = scoring.explain_predictions(spark, sf001, top=width).groupBy("request_id").agg({"contribution": "sum"}).collect()
    chance = {r.request_id: r.probability for r in scoring.score_request_batch(spark, sf001).collect()}
    assert all(math.isclose(1 / (1 + math.exp(-intercept - total)), chance[request]) for request, total in whole)
