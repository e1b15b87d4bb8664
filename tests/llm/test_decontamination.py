import random
import re

import pytest

from answerable.llm.decontamination import drop_contaminated, find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for number, item in items:
        target = words(item)
        n = min(window, len(target))
        windows = {tuple(target[i : i + n]) for i in range(len(target) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(number)
    return len(own), sorted(hit), sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("pattern_bytes", [1 << 24, 60])
def test_hits_equal_those_of_a_plain_search(spark, pattern_bytes):
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "été", "x1", "9"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 14))) for i in range(25)] + [(3, "repeated id b b"), (None, "a x1 x1 9 9"), (90, None), (91, " -- ")]
    rows = [(i, text(rng.choice([0, 3, 40, 1500])), "kept") for i in range(60)] + [(7, None, "kept"), (None, items[0][1], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, hits string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark(documents, benchmark, window=4, pattern_bytes=pattern_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.hits, r["items"]) == expected(r.row.text, items, 4)


def test_clean_documents_stay_whole(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"so {passage} there", "a"), (2, passage.replace("six", "6"), "b"), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(map(tuple, drop_contaminated(documents, benchmark).collect())) == rows[1:]
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 3
    assert drop_contaminated(documents.limit(0), benchmark).count() == 0
