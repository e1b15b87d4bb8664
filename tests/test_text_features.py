"""Tokens, hashing and IDF on small made-up rows, checked by hand or by plain Python."""

import hashlib
import math


from answerable.functions import hashing, text
from answerable.operators import features


def test_tokenize_uses_the_full_white_space_set(spark):
    df = spark.createDataFrame([("a b c\u001cd e​f",), ("   ",)], "s STRING")
    rows = df.select(text.tokenize("s").alias("t")).collect()
    assert rows[0].t == ["a", "b", "c", "d", "e​f"]
    assert rows[1].t == []


def test_normalize_keeps_letters_only(spark):
    df = spark.createDataFrame([(["don't", "x_train,", "données", "42", "🙂", "Straße"],)], "t ARRAY<STRING>")
    assert df.select(text.normalize_tokens("t").alias("n")).first().n == ["dont", "xtrain", "données", "Straße"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["The", "cat", "the", "cat", "AND", "dog"],)], "t ARRAY<STRING>")
    out = df.select(text.remove_stopwords("t", ["the", "and"]).alias("c")).first().c
    assert out == ["cat", "cat", "dog"]


def test_md5_bucket(spark):
    df = spark.createDataFrame([("learn",), ("data",)], "t STRING")
    got = [r.b for r in df.select(hashing.token_bucket("t", 1000).alias("b")).collect()]
    want = [int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 1000 for w in ("learn", "data")]
    assert got == want and got[0] == 284


def test_idf_six_documents(spark):
    docs = [["aa", "bb", "cc"]] * 4 + [["aa", "bb"], ["aa"]]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "question_id BIGINT, token_features ARRAY<STRING>")
    idf = {r.bucket: (r.doc_freq, r.idf) for r in features.fit_idf(df).collect()}
    b = {w: int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 1000 for w in ("aa", "bb", "cc")}
    assert idf[b["aa"]] == (6, 0.0)
    assert idf[b["bb"]][0] == 5 and abs(idf[b["bb"]][1] - math.log(7 / 6)) < 1e-12
    assert idf[b["cc"]] == (4, 0.0)


def test_idf_counts_documents_without_tokens(spark):
    docs = [["aa"]] * 5 + [[]] * 3
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "question_id BIGINT, token_features ARRAY<STRING>")
    row = features.fit_idf(df).first()
    assert row.doc_freq == 5 and abs(row.idf - math.log(9 / 6)) < 1e-12


def _python_embedding(text_value, dim=512):
    import re
    import unicodedata

    words = [
        "".join(ch for ch in tok if unicodedata.category(ch).startswith("L")).lower()
        for tok in re.split(r"[\t-\r\x1c-\x20\x85\xa0  -     　]+", text_value)
    ]
    words = [w for w in words if w]
    feats = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    v = [0.0] * dim
    for f in feats:
        h = hashlib.md5(f.encode()).hexdigest()
        v[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    n = math.sqrt(sum(x * x for x in v))
    return [x / n if n else 0.0 for x in v]


def test_embedding_matches_python(spark):
    texts = ["Gradient tensor layer, gradient!", "", "one", "Ünïcode wörds données 学习 x-y"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "question_id BIGINT, question STRING")
    got = {r.question_id: r.embedding for r in features.embed_text(df).collect()}
    for i, t in enumerate(texts):
        want = _python_embedding(t)
        assert len(got[i]) == 512
        assert max(abs(a - b) for a, b in zip(got[i], want)) < 1e-12


def test_hashing_tf_counts_collisions(spark):
    df = spark.createDataFrame([(1, ["aa", "aa", "bb"]), (2, [])], "question_id BIGINT, token_features ARRAY<STRING>")
    rows = {(r.question_id, r.bucket): r["count"] for r in features.hashing_tf(df, num_features=1).collect()}
    assert rows == {(1, 0): 3}
