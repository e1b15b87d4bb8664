"""Golden cases of the HTML cleaner and its steps."""

import pytest
from pyspark.sql import functions as F

from answerable.functions import cleaning

CLEAN_CASES = [
    ("<p>Use <code>fit()</code> now</p>", "Use  code shown here  now"),
    ('<pre class="x"><code>a\nb</code></pre>', " code shown here "),
    ("<code>a</code>x<code>b</code>", " code shown here x code shown here "),
    ("<code>open", "<code>open"),
    ("see https://example.org/x now", "see  now"),
    ("httpd and http", " and http"),
    ("http://example.org\u00a0next", "\u00a0next"),
    ('<a href="https://example.org" rel="nofollow">doc</a>', "doc"),
    ('<a href="https://example.org">doc</a> lost <b>kept</b>', "kept"),
    ('<img src="x.png" alt="y">z', "z"),
    ("one\r\ntwo\nthree", "one\rtwothree"),
    ("k-means -- fast", "kmeans  fast"),
    ("$x = #1", "x  1"),
    ("it&#39;s &amp; ok", "it&39;s &amp; ok"),
    ("<P>a<br/>b<h4>c</h4>", "<P>a<br/>b<h4>c</h4>"),
    ("<<a>b>", ""),
    ("<<b>a>", "<a>"),
    ("i dunno", "i dunno"),
    ("", ""),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_clean_html_golden_cases(spark):
    got = _apply(spark, cleaning.clean_html, [c[0] for c in CLEAN_CASES])
    assert got == [c[1] for c in CLEAN_CASES]


def test_null_body_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s STRING")
    row = df.select(cleaning.clean_html("s").alias("o"), cleaning.mask_code("s").alias("m")).first()
    assert row.o is None and row.m is None


@pytest.mark.parametrize(
    "fn,src,want",
    [
        (cleaning.mask_code, "<code>a</code>x<code>b</code>", " code shown here x code shown here "),
        (cleaning.strip_attribute_tags, '<a href="u" rel="nofollow">doc</a>', "doc</a>"),
        (cleaning.strip_attribute_tags, "<a href no close", "<a href no close"),
        (cleaning.strip_newlines, "one\r\ntwo\nthree", "one\rtwothree"),
        (cleaning.strip_hyphens, "k-means – x", "kmeans – x"),
        (cleaning.strip_symbols, "$x = #1 ＄", "x  1 ＄"),
        (cleaning.strip_bare_tags, "<p class=x><P><br/><h4><p>", "<p class=x><P><br/><h4>"),
        (cleaning.strip_urls, "a http\tb", "a http\tb"),
    ],
)
def test_single_steps(spark, fn, src, want):
    assert _apply(spark, fn, [src]) == [want]


def test_placeholder_with_regex_specials_is_literal(spark):
    got = _apply(spark, lambda c: cleaning.mask_code(c, placeholder=" $1 \\x "), ["<code>z</code>"])
    assert got == [" $1 \\x "]


def test_cleaning_is_identity_without_special_characters(spark):
    texts = ["plain words only", "ünïcödé text 学习 🙂", "numbers 12 and dots..."]
    assert _apply(spark, cleaning.clean_html, texts) == texts


def test_concat_title_body_and_join_tags(spark):
    df = spark.createDataFrame(
        [("k-NN?", "<p>k-NN</p>", ["a", None, "b"]), (None, None, []), ("t", None, None)],
        "title STRING, body STRING, tags ARRAY<STRING>",
    )
    rows = df.select(
        cleaning.concat_title_body("title", "body").alias("q"), cleaning.join_tags("tags").alias("t")
    ).collect()
    assert [r.q for r in rows] == ["k-NN?kNN", "", "t"]
    assert [r.t for r in rows] == ["a,b", "", None]
