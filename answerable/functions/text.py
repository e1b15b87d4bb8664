"""Token-level text functions as Spark column expressions.

Tokenising, letter normalisation and stop-word removal are built-in
higher-order array functions, so they stay on the JVM.  Stemming runs the
small Porter helper in Python through an Arrow-batched pandas UDF; it is the
only Python step of the feature chain and memoises words, so its cost follows
the vocabulary rather than the token count.
"""

from __future__ import annotations

from collections.abc import Iterable

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerable.functions import porter
from answerable.functions.patterns import NONSPACE, NON_LETTER

# Ship the stemmer with the UDF so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assemble_document(c: Column | str) -> Column:
    """Text presented to the pipeline: null becomes the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def tokenize(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(c), F.lit(NONSPACE + "+"), 0)


def normalize_tokens(c: Column | str) -> Column:
    """Keep only Unicode letters in each token (case kept); drop tokens left empty."""
    letters = F.transform(_col(c), lambda t: F.regexp_replace(t, NON_LETTER, ""))
    return F.filter(letters, lambda t: t != F.lit(""))


def remove_stopwords(c: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens whose lower-case form is a stop word; order and repeats kept.

    ``words`` is a bounded reference list (the stop-word table), turned into an
    ``InSet`` predicate evaluated per token without any join or shuffle.
    """
    lowered = sorted({w.lower() for w in words})
    if not lowered:
        return _col(c)
    return F.filter(_col(c), lambda t: ~F.lower(t).isin(lowered))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_arrays(tokens: pd.Series) -> pd.Series:
    stem = porter.stem
    seen: dict[str, str] = {}

    def one(token):
        if token is None:
            return None
        out = seen.get(token)
        if out is None:
            out = stem(token.lower())
            seen[token] = out
        return out

    return tokens.map(lambda arr: None if arr is None else [one(t) for t in arr])


def stem_tokens(c: Column | str) -> Column:
    """Lower-case each token and reduce it to its Porter (1980) stem."""
    return _stem_arrays(_col(c))


def token_features(text: Column | str, stop_words: Iterable[str]) -> dict[str, Column]:
    """The whole token chain as named columns: tokens, normalized, clean_tokens, token_features."""
    tokens = tokenize(assemble_document(text))
    normalized = normalize_tokens(F.col("tokens"))
    clean = remove_stopwords(F.col("normalized"), stop_words)
    return {
        "tokens": tokens,
        "normalized": normalized,
        "clean_tokens": clean,
        "token_features": stem_tokens(F.col("clean_tokens")),
    }
