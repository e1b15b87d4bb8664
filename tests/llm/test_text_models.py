import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerable.llm.language import Pieces, forward, learn_languages, predict_language, read_pieces
from answerable.llm.neighbours import nearest
from answerable.llm.perplexity import _PACKET, _encode, alone, reseat, score_texts
from answerable.llm.templates import drop_recurring_lines
from answerable.llm.toxicity import learn_toxicity, score_toxicity


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark):
    rng = random.Random(1)
    # Made-up insults.
    text = lambda bad: " ".join([f"w{rng.randrange(300)}" for _ in range(30)] + [rng.choice(["grumbus", "snarfel"])] * bad)
    rows = [(i, text(i % 4 == 0), 0.5) for i in range(1200)]
    documents = spark.createDataFrame(rows + [(None, None, None), (5000, "", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = score_toxicity(documents, learn_toxicity(documents, labels)).select("row.doc_id", "score").collect()
    assert len(got) == len(rows) + 2
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and 900 <= r.doc_id < 1200)
    untaught = score_toxicity(documents, learn_toxicity(documents, labels.limit(0)))
    assert {r.score for r in untaught.select("score").collect()} == {0.5}


def test_a_words_probability_sums_over_all_segmentations():
    pieces = [b" a", b"a", b"ab", b"b", b" ", b"bab"]
    chances = np.array([0.1, 0.2, 0.15, 0.05, 0.3, 0.07, 0.01])
    data = np.frombuffer(b"ababb", np.uint8)
    lattice = Pieces(pieces).lattice(data, np.array([0, 3]), np.array([3, 5]))

    def total(rest):
        if not rest:
            return 1.0
        found = sum(chances[i] * total(rest[len(p) :]) for i, p in enumerate(pieces) if rest.startswith(p))
        return found + chances[-1] * total(rest[1:])

    assert forward(lattice, chances[lattice.piece])[lattice.last] == pytest.approx([total(b" aba"), total(b" bb")])


def test_languages_are_told_apart(spark):
    words = {"en": "the of and that with from this house water".split(), "de": "der und nicht mit haus wasser auch über schön".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 …!", None), (902, "x" * 500, None)], "doc_id long, text string, lang string")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    langs, chances = learn_languages(table.where("doc_id < 80"), pieces)
    got = {r.doc_id: r for r in predict_language(table, pieces, langs, chances).select("row.doc_id", "lang_pred", "score").collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and 0 <= got[902].score <= 1
    assert predict_language(table, pieces, [], chances).where("lang_pred != 'und'").count() == 0


def test_word_frequencies_are_exact_and_the_model_beats_them(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"W{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(60)))) for i in range(300)] + [(None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i is not None and i % 5 != 1 for w in own)
    n = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert got[i].base_score == pytest.approx(base)
    unseen = [got[i] for i in tokens if i is not None and i % 5 == 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_each_context_learns_for_itself(spark):
    # Every word is followed by one of its own; there are more of them than a 16-bit hash can tell apart.
    pairs = [f"a{i} b{i}" for i in range(100_000)]
    rows = [(i, " ".join(pairs[i * 500 : i * 500 + 500] * 3)) for i in range(200)]
    asked = [(1000 + i, " ".join(pairs[i::200])) for i in range(200)]
    table = spark.createDataFrame(rows + asked, "doc_id long, text string").repartition(4)
    got = score_texts(table, F.col("doc_id") < 1000).where("doc_id >= 1000").agg(F.sum("score"), F.sum("n_tokens")).first()
    # Contexts have three customers at one table and the discount is 0.5; in the shared restaurant it is 0.95.
    first, second = (1 + 0.5) / (1 + 3) * (1 - 0.95) / 200_000, (3 - 0.5) / (1 + 3)
    assert got[0] / got[1] == pytest.approx(math.log10(first * second) / 2, rel=0.01)


def test_a_frequent_word_moves_as_few_cells(spark):
    table = spark.createDataFrame([(i, "the " * 5000, True) for i in range(40)], "doc_id long, text string, taught boolean").coalesce(1)
    # The word after itself and after an end, and the end after the word.
    assert [r.size for r in table.mapInArrow(_encode, _PACKET).collect()] == [3]


def test_reseating_follows_the_exact_distribution_of_tables():
    discount, weight, n = 0.4, 0.8, 5
    # All ways to seat the customers one after another, with the weight of each.
    ways = {(1,): weight}
    for _ in range(n - 1):
        more = Counter()
        for sizes, chance in ways.items():
            more[(*sizes, 1)] += chance * weight
            for i, size in enumerate(sizes):
                more[(*sizes[:i], size + 1, *sizes[i + 1 :])] += chance * (size - discount)
        ways = more
    exact = np.bincount([len(s) for s in ways], list(ways.values()))
    three = {s: c for s, c in ways.items() if len(s) == 3}
    expected = sum(c * s.count(1) / n for s, c in three.items()) / sum(three.values())
    assert alone(discount)[n, 3] == pytest.approx(expected)
    rng, tables = np.random.default_rng(4), np.ones(200_000, np.int64)
    for _ in range(20):
        tables = reseat(rng, np.full(len(tables), n), tables, np.full(len(tables), weight), discount)
    assert np.bincount(tables) / len(tables) == pytest.approx(exact / exact.sum(), abs=0.006)


def test_many_groups_score_like_one(spark, monkeypatch):
    from answerable.llm import perplexity

    rng = random.Random(9)
    # The word "the" comes before a third of all others.
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    rows = [(i, " ".join(("the " if rng.random() < 0.5 else "") + word() for _ in range(200))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    taught = F.col("doc_id") % 5 != 1
    one = {r.doc_id: r for r in score_texts(table, taught).collect()}
    monkeypatch.setattr(perplexity, "GROUP_CELLS", 4000)
    many = {r.doc_id: r for r in score_texts(table, taught).collect()}
    assert one.keys() == many.keys()
    for i, row in one.items():
        assert many[i].base_score == pytest.approx(row.base_score) and many[i].n_known == row.n_known
        assert many[i].score == pytest.approx(row.score, rel=0.02)
    assert score_texts(table.limit(0), taught).count() == 0


def test_recurring_lines_stay_in_one_document(spark):
    line = "Order 17 was sent to the customer on Monday by the early train from town"
    own = lambda i: f"only text{chr(97 + i)} has words{chr(97 + i)} like these{chr(97 + i)}"
    rows = [(i, f"{own(i)}\n{line.replace('17', str(i))}\nand then{chr(97 + i)} came{chr(97 + i)} the end", "x") for i in range(6)]
    copies = [(10, "one first line here\nand a second line here\nand a third one", "x"), (11, "one first line here\nand a second line here\nand a third one", "x")]
    table = spark.createDataFrame(rows + copies + [(20, None, None), (21, "", None)], "doc_id long, text string, dropped string")
    got = {r.row.doc_id: r for r in drop_recurring_lines(table).collect()}
    assert got[0].kept_text == rows[0][1]
    for i in range(1, 6):
        first, _, last = rows[i][1].split("\n")
        assert got[i].kept_text == f"{first}\n{last}" and got[i].n_dropped == 1
    assert got[10].n_dropped == got[11].n_dropped == 0
    assert got[20].kept_text is None and got[21].kept_text == ""


def test_shared_passages_go_and_edited_copies_stay_whole(spark):
    rng = random.Random(5)
    lines = lambda n: [" ".join(f"w{rng.choice('abcdefghij')}{rng.choice('klmnopqrst')}{rng.choice('uvwxyz')}" for _ in range(20)) for _ in range(n)]
    passage = lines(4)
    texts = [lines(3) + passage + lines(i) for i in range(1, 5)] + [passage + lines(6)]
    copied = lines(12)
    edited = [*copied[:5], copied[5].replace(copied[5].split()[9], "changed"), *copied[6:]]
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate([*texts, copied, edited])], "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text.split("\n") for r in drop_recurring_lines(table).collect()}
    assert got[0] == texts[0] and got[5] == copied and got[6] == edited
    for i in range(1, 5):
        assert got[i] == [line for line in texts[i] if line not in passage]


def test_a_shared_line_stays_only_in_near_duplicates_of_its_keeper(spark):
    rng = random.Random(7)
    lines = lambda n: [" ".join(f"w{rng.randrange(10**6):06d}x".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(20)) for _ in range(n)]
    texts, expected = [], []
    for _ in range(20):
        base = lines(20)
        # Of 20 lines, 17 are shared for a similarity of about 0.74, and 19 for one of about 0.9.
        related, copy = base[:17] + lines(3), base[:19] + lines(1)
        texts += [base, related, copy]
        expected += [base, related[17:], copy]
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text.split("\n") for r in drop_recurring_lines(table).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_rows_of_numbers_recur_only_if_the_numbers_do(spark):
    rng = random.Random(8)
    row = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    tables = [[row(5), f"Total {row(4)}", row(14), f"mean of all {row(12)}"] for _ in range(6)]
    same = row(6)
    table = spark.createDataFrame([(i, "\n".join([*t, same])) for i, t in enumerate(tables)], "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text.split("\n") for r in drop_recurring_lines(table).collect()}
    assert got == {i: t + [same] * (i == 0) for i, t in enumerate(tables)}


@pytest.mark.parametrize("ending", ["end", "the end", "it is the end"])
def test_texts_may_end_in_a_short_line(spark, ending):
    line = "this line of seven words comes twice"
    table = spark.createDataFrame([(i, f"{line}\nonly text{i}\n{ending}") for i in "12"], "doc_id string, text string").coalesce(1)
    got = {r.row.doc_id: r.n_lines for r in drop_recurring_lines(table).collect()}
    assert got == {"1": 3, "2": 3}


def test_most_of_the_nearest_vectors_are_found(spark):
    points = np.random.default_rng(6).normal(size=(1500, 16))
    points[100:140] = points[0]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [(2000, None, 0), (2020, [0.0] * 16, 0), (2040, [math.nan] * 16, 0), (2060, [1.0], 0), (None, rows[1][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    assert got.query_id.nunique() == 75 and (got.groupby("query_id").size() == 20).all()
    hits = 0
    for number, own in got.groupby("query_id"):
        score = (points * points[number]).sum(1)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != number][:20]
        hits += len(set(order) & set(own.vec_id))
        assert own.sort_values("rank").score.is_monotonic_decreasing
        assert np.allclose(own.score, score[own.vec_id])
    assert hits >= 0.9 * 20 * 75
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
