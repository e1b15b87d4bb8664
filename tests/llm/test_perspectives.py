from answerable.llm.perspectives import rotate_perspectives


def test_each_participant_is_once_the_assistant(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "be kind", "x"),
        (1, 1, "ann", "hi", "x"),
        (1, 2, "bob", None, "x"),
        (1, 2, "bob", None, "x"),
        (1, 300, "ann", "née", "x"),
        (2, 0, "system", "alone", "x"),
        (None, 0, "ann", "lost", "x"),
        (3, 1, None, "lost", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, part string")
    got = {(r.conv_id, r.perspective, r.part): r for r in rotate_perspectives(table).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1)}
    learned = lambda r: [r.text[m.start : m.end] for m in r["mask"]]
    assert got[1, "ann", 0].text == "<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<|end|>\n<|user name=bob|>\n<|end|>\n"
    assert learned(got[1, "ann", 0]) == ["hi<|end|>\n"]
    assert learned(got[1, "bob", 0]) == ["<|end|>\n"]
    assert learned(got[1, "ann", 1]) == ["née<|end|>\n"]
    assert learned(got[1, "bob", 1]) == []
    assert rotate_perspectives(table.limit(0)).count() == 0
