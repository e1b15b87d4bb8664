"""Compaction of keyed logs: same table before and after, at every point where it may stop."""

import pytest
from pyspark.sql import DataFrameWriter

from answerable.streaming.changelog import batch_writer, compact, generation, latest_group, latest_rows, read_changelog

SCHEMA = "key INT, value STRING"


@pytest.fixture()
def log(spark, scratch):
    path = f"{scratch}/table"

    class Log:
        def write(self, number, *rows):
            batch_writer(path)(spark.createDataFrame(rows, SCHEMA), number)

        def table(self, newest=latest_rows):
            return sorted(map(tuple, newest(read_changelog(spark, path, SCHEMA), ["key"]).collect()))

        def rows(self):
            return read_changelog(spark, path, SCHEMA).count()

        def compact(self, newest=latest_rows):
            compact(spark, path, SCHEMA, lambda rows: newest(rows, ["key"]))

        def generation(self):
            return generation(spark, path)

    return Log()


def test_batches_go_on_after_compactions(log):
    log.write(0, (1, "a"), (2, "a"))
    log.write(1, (2, "b"), (3, None))
    expected = [(1, "a"), (2, "b"), (3, None)]
    for n in range(1, 4):
        log.compact()
        assert (log.table(), log.rows(), log.generation()) == (expected, 3, n)
    log.write(1, (2, "b"), (3, None))  # replayed, as its checkpoint had not been written
    assert log.table() == expected
    log.write(2, (1, "c"), (4, "d"))
    expected = [(1, "c"), (2, "b"), (3, None), (4, "d")]
    assert log.table() == expected
    log.compact()
    assert (log.table(), log.rows()) == (expected, 4)


def test_groups_are_replaced_as_a_whole(log):
    log.write(0, (1, "a"), (1, "b"), (2, "a"))
    log.compact(latest_group)
    log.write(0, (1, "a"), (1, "b"), (2, "a"))
    assert log.table(latest_group) == [(1, "a"), (1, "b"), (2, "a")]
    log.write(1, (1, "z"))
    log.compact(latest_group)
    assert log.table(latest_group) == [(1, "z"), (2, "a")]


@pytest.mark.parametrize("writes", [0, 1, 2])
@pytest.mark.parametrize("earlier", [0, 1, 2])
def test_stop_at_any_point_changes_nothing(log, monkeypatch, writes, earlier):
    log.write(0, (1, "a"), (2, "a"))
    for n in range(earlier):
        log.compact()
        log.write(n + 1, (2, f"b{n}"), (3 + n, "c"))
    expected = log.table()
    done, parquet = [], DataFrameWriter.parquet

    def stopping(writer, path, *args, **kwargs):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(path)
        parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        log.compact()
    monkeypatch.undo()
    assert (log.table(), log.generation()) == (expected, earlier)
    log.write(9, (1, "later"))
    log.compact()
    assert log.table() == [(1, "later")] + expected[1:] and log.rows() == len(expected)
