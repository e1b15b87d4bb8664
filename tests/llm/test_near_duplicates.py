import random
import re

import numpy as np

from answerable.llm.graph import components
from answerable.llm.near_duplicates import DEPTH, TRIES, candidate_links, join_near_duplicates, keep_one_of_each, prefix_length


def shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_documents():
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " .. ", "two words", "Two, words!"]
    for _ in range(12):
        base = fresh(rng.choice([30, 200]))
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_links_equal_those_of_comparing_all_pairs(spark):
    rows = made_up_documents()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, rows[7][1], "x")], "doc_id long, text string, class string")
    got = {r.doc_id: r for r in join_near_duplicates(table.repartition(3)).collect()}
    assert len(got) == len(rows) + 1 and got[None].n_links == 0 and got[None].class_id is None
    sets = {i: shingles(t) for i, t in rows}
    head = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((head[a], head[b]))
                head = {i: low if h == high else h for i, h in head.items()}
    assert {i: (got[i].class_id, got[i].n_links) for i in sets} == {i: (head[i], links[i]) for i in sets}


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(3, text), (3, text), (5, text.upper()), (7, "quite another text stands here alone"), (None, text), (8, None)]
    left = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == sorted([(3, text), rows[3], rows[4], rows[5]], key=repr)


def test_different_texts_with_one_id_are_told_apart(spark):
    first, other, third = "a b c d e f g h i j", "quite another text stands here alone", "and a third one that nobody else has"
    rows = [(1, first), (2, first.upper()), (2, other), (2, third), (2, third)]
    left = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted([(1, first), (2, other), (2, third)])


def test_sorted_tries_connect_all_that_share_a_prefix(spark):
    rng = np.random.default_rng(6)
    keys = rng.integers(0, 9, (3000, TRIES, DEPTH)).astype(">u2")
    keys[::3, 2] = keys[0, 2]  # one prefix that a third of all rows share
    rows = [(i.to_bytes(16, "big"), [k.tobytes() for k in row]) for i, row in enumerate(keys)]
    classes = spark.createDataFrame(rows, "class binary, keys array<binary>").repartition(5)
    got = {int.from_bytes(r.node, "big"): r.component for r in components(candidate_links(classes)).collect()}
    head = list(range(len(rows)))

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    for trie in range(TRIES):
        first = {}
        for i, row in enumerate(rows):
            one, other = sorted((top(i), top(first.setdefault(row[1][trie][:10], i))))
            head[other] = one
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(i)
    expected = {i: min(g).to_bytes(16, "big") for g in groups.values() if len(g) > 1 for i in g}
    assert got == expected


def test_prefixes_are_shortened_until_few_pairs_are_missed():
    assert prefix_length({8: 1000, 7: 4}, 5, 0.995) == 8
    assert prefix_length({8: 1000, 7: 4, 6: 500}, 5, 0.995) == 6
    assert prefix_length({8: 1000, 7: 40, 6: 3}, 5, 0.995) == 7
    assert prefix_length({8: 1000, 7: 40, 6: 30, 5: 20}, 5, 0.995) == 5
    assert prefix_length({5: 3}, 5, 0.995) == 5 and prefix_length({}, 5, 0.995) == 8
