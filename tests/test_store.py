"""The keyed store: what readers see while keys are replaced, and what is written."""

import os

import pytest

from chatterlens.sources.store import KeyedStore

SCHEMA = "k string, v long"


def table(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def content(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def store(spark, scratch_dir):
    return KeyedStore(spark, f"{scratch_dir}/store", ["k"], SCHEMA)


def test_keys_are_replaced_whole(spark, store):
    assert content(store.read()) == []
    store.overwrite(table(spark, *((k, n) for k in "abcdefgh" for n in (1, 1))))
    store.replace(table(spark, ("a", 2)), table(spark, ("a", 0), ("b", 0)))
    store.replace(table(spark, ("z", 3), ("z", 3)), table(spark, ("z", 0)))
    assert content(store.read()) == [("a", 2), *((k, 1) for k in "cdefgh" for _ in "12"), ("z", 3), ("z", 3)]
    store.overwrite(table(spark, ("q", 1)))
    assert content(store.read()) == [("q", 1)]
    assert len(store.unused_parts()) >= 3


def test_readers_see_the_table_before_or_after_a_change(spark, store):
    store.overwrite(table(spark, ("a", 1), ("b", 1)))
    before, commit = store.read(), store._commit
    store._commit = lambda number, state: None  # the writer is lost just before its commit
    store.replace(table(spark, ("a", 2), ("b", 2)), table(spark, ("a", 0), ("b", 0)))
    assert content(store.read()) == [("a", 1), ("b", 1)]
    store._commit = commit
    store.replace(table(spark, ("a", 3)), table(spark, ("a", 0)))
    assert content(before) == [("a", 1), ("b", 1)] and content(store.read()) == [("a", 3), ("b", 1)]


def test_a_commit_that_was_cut_short_does_not_count(spark, store):
    store.overwrite(table(spark, ("a", 1)))
    with open(f"{store.path}/commits/000000000002.json", "w") as file:
        file.write('{"batch": 0, "par')
    assert content(store.read()) == [("a", 1)]
    store.replace(table(spark, ("a", 2)), table(spark, ("a", 0)))
    assert content(store.read()) == [("a", 2)]


def test_two_writers_cannot_commit_the_same_state(spark, store):
    store.overwrite(table(spark, ("a", 1)))
    number, state = store._state()
    store.replace(table(spark, ("a", 2)), table(spark, ("a", 0)))
    with pytest.raises(Exception, match="exist"):
        store._commit(number + 1, state)
    assert content(store.read()) == [("a", 2)]


def test_batches_write_their_own_keys_and_count_once(spark, store):
    store.overwrite(table(spark, *((str(k), 0) for k in range(100))))
    base = set(os.listdir(f"{store.path}/parts"))
    for batch in (0, 1, 1, 0, 2):
        store.replace(table(spark, (str(batch), batch + 1)), table(spark, (str(batch), 0)), batch)
    assert content(store.read()) == sorted((str(k), k + 1 if k < 3 else 0) for k in range(100))
    new = set(os.listdir(f"{store.path}/parts")) - base
    assert all(spark.read.parquet(f"{store.path}/parts/{name}/rows").count() <= 3 for name in new)
