import pytest
from pyspark.sql import functions as F

from answerable.operators.crawl import follow_page_chain
from answerable.sources.jsonio import parse_sealed, whole_object
from answerable.sources.pages import chosen_landings, parse_landings
from answerable.sources.requests import with_request_parts
from answerable.sources.tables import API_PAGES


def test_only_one_whole_json_object_counts(spark):
    # Deliberately broken payloads, made up for this test.
    good = ['{"data":"x"}', '{"a":{"b":[1,2]},"c":null}', "{}", '{"data":"x","k":1,"k":{"a":1,"a":2}}']
    bad = ["{'data':'single'}", '{"data":"x","n":NaN}', '{"data":"x"}]{"data":"b"}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[{}]", "", '{"a":', None,
           '{"a":1}, {}] [{}', '{"a":1},{"_seal":"0"}] [{}', '{"a":1}]', "null", "5", '"{}"', '{"a":1} x', '{"a":1},']
    parsed = whole_object(parse_sealed(F.col("text"), "data variant"), F.md5("text"))
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string").select("text", parsed.isNotNull().alias("ok"))
    assert {r.text: r.ok for r in rows.collect()} == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_repeated_keys_that_nobody_reads_are_ignored(spark):
    # Payloads made up for the test.
    payloads = ['{"data":"x","k":1,"k":2}', '{"k":{"data":"y"},"data":"x"}', '{"k":1,"k":2}', '{"data":[1],"k":1,"k":2}']
    rows = with_request_parts(spark.createDataFrame([(p,) for p in payloads], "payload string"))
    assert [(r.question, r.reason) for r in rows.collect()] == [("x", None), ("x", None), (None, "no_data"), (None, "not_text")]


@pytest.mark.parametrize("quota, pages", [("5.0", 2), ("0.5", 2), ("1e2", 2), ("7", 2), ("0", 1), ("0.0", 1), ('"5"', 1), ("null", 1)])
def test_any_number_above_zero_is_quota(spark, quota, pages):
    payload = '{"items":[],"has_more":true,"quota_remaining":' + quota + "}"
    rows = [(i, 1, None, "s", "t", 0, i, 100, None, 200, "u", payload) for i in (1, 2)]
    chosen = chosen_landings(parse_landings(spark.createDataFrame(rows, API_PAGES)))
    assert follow_page_chain(chosen).count() == pages
