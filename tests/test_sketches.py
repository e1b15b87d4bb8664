"""Approximate reports against exact values computed from the same rows."""

import os

import pytest

from answerable.plans import features
from answerable.plans.common import training_examples, with_tokens


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vocabulary_and_length_sketches(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tokens = [r.token_features for r in with_tokens(training_examples(spark, tables_dir), spark, tables_dir)
              .select("token_features").collect()]
    exact_vocab = len({t for ts in tokens for t in ts})
    est = features.approx_vocabulary_size(spark, tables_dir).first().distinct_tokens
    assert abs(est - exact_vocab) <= 0.05 * exact_vocab

    lengths = sorted(len(ts) for ts in tokens)
    n = len(lengths)
    for r in features.approx_length_quantiles(spark, tables_dir).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.tokens]
        assert ranks, r
        assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1
