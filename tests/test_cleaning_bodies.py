"""The cleaner and the example builder on every real body against plain Python."""

import os
import re

import pytest

from answerable.functions.cleaning import BARE_TAGS
from answerable.plans import examples, posts


def _python_clean(body):
    if body is None:
        return None
    out = re.sub("<code>.*?</code>", " code shown here ", body, flags=re.DOTALL)
    out = re.sub(r"http\S+", "", out, flags=re.DOTALL)
    for start in ("<a href", "<img src", "<pre class"):
        out = re.sub(re.escape(start) + ".*?>", "", out, flags=re.DOTALL)
    out = out.replace("\n", "").replace("-", "")
    for tag in BARE_TAGS:
        out = out.replace(f"<{tag}>", "").replace(f"</{tag}>", "")
    return out.replace("$", "").replace("#", "").replace("=", "")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_html_matches_python(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    bodies = {r.snapshot_id: r.body for r in posts.project_questions(spark, tables_dir).collect()}
    got = {r.snapshot_id: r.body for r in posts.clean_html(spark, tables_dir).collect()}
    assert got == {k: _python_clean(v) for k, v in bodies.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_examples_matches_python(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    current = posts.merge_question_snapshots(spark, tables_dir).collect()
    want = {}
    for r in current:
        if r.is_answered is None or r.body is None:
            continue
        cleaned = _python_clean(r.body)
        if "Error" in cleaned:
            continue
        want[r.question_id] = ((r.title or "") + cleaned, 1 if r.is_answered else 0)
    got = {r.question_id: (r.question, r.outcome) for r in examples.build_examples(spark, tables_dir).collect()}
    assert got == want
