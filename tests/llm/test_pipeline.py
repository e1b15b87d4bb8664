"""Each stage of the corpus pipeline on documents whose fate is known."""

import random

import pytest

import corpus_pipeline

rng = random.Random(11)


def prose(n, seed="abcdefghijklmnop"):
    return " ".join("".join(rng.choices(seed, k=7)) for _ in range(n))


COPIED, PASSAGE, ITEM = prose(60), prose(55), prose(14)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: 0-39 clean, 40-59 with an insult, then copies, a shared passage and a benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(40) for i in range(40)} | {i: f"{prose(20)} grumbus snarfel {prose(20)} grumbus" for i in range(40, 60)}
    texts |= {60: COPIED, 61: COPIED, 62: COPIED.rsplit(" ", 1)[0] + " changed"}
    texts |= {70: f"{prose(80)}\n{PASSAGE}", 71: f"{prose(80)}\n{PASSAGE}", 80: f"{prose(20)} {ITEM} {prose(20)}", 90: None, 91: ""}
    rows = [(i, text, len(text or ""), i, "x", "y") for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, `my-col` int, `a.b` string, `row` string")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i >= 40)) for i in range(60) if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def after(spark, tables, stage):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    left = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables[0])
    assert left.columns == docs.columns
    return {r.doc_id: r for r in left.collect()}


@pytest.mark.parametrize(
    ("stage", "gone"),
    [("toxicity", set(range(40, 60))), ("near_duplicates", {61, 62}), ("decontamination", {80}), ("line_deduplication", set())],
)
def test_a_stage_drops_what_it_should_and_keeps_all_columns(spark, tables, stage, gone):
    left, texts = after(spark, tables, stage), tables[1]
    assert texts.keys() - left.keys() == gone
    for i, row in left.items():
        assert (row["my-col"], row["a.b"], row["row"]) == (i, "x", "y")
        assert row.text == (texts[i].split("\n")[0] if stage == "line_deduplication" and i == 71 else texts[i])


def test_recurring_lines_are_dropped_where_the_last_text_ends_in_a_single_word(spark, tables):
    rows = [(i, f"{PASSAGE}\n{prose(30)}\nend", 1) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").coalesce(1)
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_recurring_lines(spark, docs, tables[0]).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1].split("\n", 1)[1]}


def test_stages_take_empty_tables(spark, tables):
    none = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables[0]).count() == 0


def test_all_stages_pack_each_kept_document_once(spark, tables):
    pieces = corpus_pipeline.run(spark, tables[0]).collect()
    assert sorted(p.doc_id for p in pieces) == sorted([*range(40), 60, 70, 71, 90, 91])
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 2048
