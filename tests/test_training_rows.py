"""Which questions are trained on, their splits, and reports built on them, against plain Python."""

import hashlib
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from answerable.operators.snapshots import DEFAULT_TO_DATE
from answerable.plans import evaluation, examples, features, posts, scoring, vectors
from answerable.plans.common import with_tokens

CUT_OFF = datetime.fromtimestamp(DEFAULT_TO_DATE, timezone.utc).replace(tzinfo=None)


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _current(rows):
    """The newest snapshot of every question."""
    newest = {}
    for r in rows:
        held = newest.get(r.question_id)
        if held is None or (r.snapshot_at, r.snapshot_id) > (held.snapshot_at, held.snapshot_id):
            newest[r.question_id] = r
    return newest


def _selected(spark, tables_dir, rows):
    """(question, outcome) of every question that qualifies for training."""
    kept = {r.snapshot_id for r in posts.drop_marked(spark, tables_dir).collect()}
    cleaned = {r.snapshot_id: r.body for r in posts.clean_html(spark, tables_dir).collect()}
    return {
        q: ((r.title or "") + cleaned[r.snapshot_id], int(r.is_answered))
        for q, r in _current(rows).items()
        if r.site.strip().lower() == "stackoverflow" and "machine-learning" in (r.tags or [])
        and r.creation_date <= CUT_OFF and r.is_answered is not None and r.snapshot_id in kept
    }


def _splits(ids):
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    k = round(0.1 * len(order))
    return {q: "test" if i < k else "val" if i < 2 * k else "train" for i, q in enumerate(order)}


def _snapshots(tables_dir):
    """All snapshots, with time stamps as stored, whatever zone this machine is in."""
    import pyarrow.parquet as pq
    from types import SimpleNamespace

    return [SimpleNamespace(**r) for r in pq.read_table(f"{tables_dir}/posts.parquet").to_pylist()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_splits_match_python(spark, scale):
    tables_dir = _dir(scale)
    rows = _snapshots(tables_dir)
    want = _selected(spark, tables_dir, rows)
    splits = _splits(want)
    got = examples.prepare_training_splits(spark, tables_dir).collect()
    assert {r.question_id: (r.question, r.outcome, r.split) for r in got} == {q: (*v, splits[q]) for q, v in want.items()}
    assert len(got) == len(want)
    balance = {(r.split, r.outcome): r.n for r in examples.label_balance_by_split(spark, tables_dir).collect()}
    assert balance == Counter((splits[q], v[1]) for q, v in want.items())
    preview = [r.question_id for r in examples.preview_rows(spark, tables_dir).collect()]
    assert preview == sorted(q for q, s in splits.items() if s == "train")[:4]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_term_reports_match_python(spark, scale):
    tables_dir = _dir(scale)
    rows = with_tokens(examples.prepare_training_splits(spark, tables_dir), spark, tables_dir).collect()
    train = [r.token_features for r in rows if r.split == "train"]
    doc_freq = Counter(t for tokens in train for t in set(tokens))
    occurrences = Counter(t for tokens in train for t in tokens)
    got = {r.token: (r.doc_freq, r.occurrences) for r in features.term_document_frequency(spark, tables_dir).collect()}
    assert got == {t: (doc_freq[t], occurrences[t]) for t in doc_freq}

    def bucket(token):
        return int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 1000

    terms, total = defaultdict(set), Counter()
    for r in rows:
        for t in r.token_features:
            terms[bucket(t)].add(t)
            total[bucket(t)] += 1
    got = {r.bucket: (r.tokens, r.occurrences) for r in features.bucket_collisions(spark, tables_dir).collect()}
    assert got == {b: (len(terms[b]), total[b]) for b in terms}

    import math

    df = Counter(b for tokens in train for b in {bucket(t) for t in tokens})
    want = {}
    for r in rows:
        for b, n in Counter(map(bucket, r.token_features)).items():
            value = n * math.log((len(train) + 1) / (df[b] + 1)) if df[b] >= 5 else 0.0
            if value:
                want[r.question_id, b, r.split] = value
    got = {(r.question_id, r.bucket, r.split): r.value for r in features.tfidf_vectors(spark, tables_dir).collect()}
    assert got == pytest.approx(want)


def test_metrics_of_every_model_match_its_predictions(spark):
    tables_dir = _dir("sf0.01")
    got = {(r.model, r.split): (r.n, r.accuracy) for r in scoring.write_metrics(spark, tables_dir).collect()}
    want = {}
    for model in spark.read.parquet(f"{tables_dir}/models.parquet").collect():
        hits = defaultdict(list)
        for r in scoring.predict_with_weights(spark, tables_dir, model.model_id).collect():
            hits[r.split].append(r.prediction == r.outcome)
        want.update({(model.name, s): (len(h), sum(h) / len(h)) for s, h in hits.items()})
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_unusable_vectors_match_python(spark):
    import math

    import pyarrow.parquet as pq

    want = {}
    for r in pq.read_table(f"{_dir('sf0.01')}/post_vectors.parquet").to_pylist():
        v = r["vector"]
        if v is None:
            want[r["question_id"]] = "missing"
        elif len(v) != 32:
            want[r["question_id"]] = "wrong_length"
        elif any(x is None or not math.isfinite(x) for x in v):
            want[r["question_id"]] = "not_finite"
        elif abs(math.sqrt(sum(x * x for x in v)) - 1) > 1e-3:
            want[r["question_id"]] = "not_unit"
    assert want
    assert {r.question_id: r.reason for r in vectors.validate_post_vectors(spark, _dir("sf0.01")).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_labels_match_python(spark, scale):
    import pyarrow.parquet as pq

    tables_dir = _dir(scale)
    rows = _snapshots(tables_dir)
    now = _current(rows)
    want = {}
    for m in pq.read_table(f"{tables_dir}/models.parquet").to_pylist():
        known = _selected(spark, tables_dir, [r for r in rows if r.ingested_at <= m["trained_at"]])
        up = sum(v[1] == 0 and now[q].is_answered is True for q, v in known.items())
        down = sum(v[1] == 1 and now[q].is_answered is False for q, v in known.items())
        want[m["model_id"]] = (len(known), up, down, (up + down) / len(known) if known else None)
    assert {r[0]: tuple(r)[1:] for r in evaluation.stale_labels_by_model(spark, tables_dir).collect()} == want
