import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from answerable.llm.infilling import fill_in_middle, reordered_documents, restore, restore_texts

# Texts made up for the test: empty, non-ASCII, marker strings and their halves, very long.
TEXTS = [
    None, "", "a", "Hello, wörld! 漢字 and 🙂 end", "x<P>y", "x<S", ">y<M>", "<", "P>", "ab cd ef gh ij", "  \n\t ", "é", "<M",
    "one two three four five six " * 20_000, *[f"sentence number {i}, with Ünïcode <{i}>" for i in range(150)],
]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(units)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, `a.b-c` int").repartition(3)


def test_equals_plain_python_and_restores(documents):
    rows = restore_texts(fill_in_middle(documents)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = plain_version(row.doc_id, TEXTS[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.restored == (TEXTS[row.doc_id] or "")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_repeated_and_missing_rows(documents, spark):
    twice = documents.where("doc_id = 3").union(documents.where("doc_id = 3"))
    assert fill_in_middle(twice).distinct().count() == 1 and fill_in_middle(twice).count() == 2
    assert restore_texts(fill_in_middle(documents.where("false"))).count() == 0
    odd = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert restore_texts(fill_in_middle(odd)).first().restored == "some text"


def test_output_without_its_markers_has_no_text():
    outputs = pa.array(["<P>a<S>c<M>b", "<S>c<P>a<M>b", "<P>a<S>c", "plain", "<M>b<P>a<S>c", "<S>c<P>a<M>b"])
    forms = np.array(["psm", "spm", "psm", "plain", "psm", "psm"], object)
    assert restore(outputs, forms).to_pylist() == ["abc", "abc", None, "plain", None, None]


def test_table_of_checksums(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = reordered_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, form, prefix, middle, output = plain_version(row.doc_id, texts[row.doc_id])
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert (row.output_sha256, row.restored_sha256) == (sha(output), sha(texts[row.doc_id] or ""))
