"""The token chain on real examples against a plain Python version of each step."""

import os
import unicodedata

import pytest

from answerable.functions.porter import stem
from answerable.plans import features
from answerable.plans.common import stop_words


def _python_chain(text, words):
    tokens = text.split()
    normalized = ["".join(ch for ch in t if unicodedata.category(ch).startswith("L")) for t in tokens]
    normalized = [t for t in normalized if t]
    clean = [t for t in normalized if t.lower() not in words]
    return tokens, normalized, clean, [stem(t.lower()) for t in clean]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_token_chain_matches_python(spark, scale):
    from answerable.plans.common import examples

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    words = {w.lower() for w in stop_words(spark, tables_dir)}
    texts = {r.question_id: r.question for r in examples(spark, tables_dir).collect()}
    got = features.finish_tokens(spark, tables_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        want = _python_chain(texts[r.question_id], words)
        assert (r.tokens, r.normalized, r.clean_tokens, r.token_features) == tuple(map(list, want))
