"""Keyed state: small writes, lookups that skip files, merges, and retries."""

from __future__ import annotations

import random

import pytest

from tallystream.sources.keyed_state import HASH, KeyedTable, with_key_hash
from tallystream.sources.store import VersionedStore, list_names, new_run_dir


def _rows(spark, pairs):
    return with_key_hash(spark.createDataFrame(pairs, "name string, value long"), "name")


def _started(spark, pairs, exact=False):
    store = VersionedStore(spark, new_run_dir(spark, "test_keyed"))
    table = KeyedTable(store, "t", "name", exact)
    store.commit(0, {"keyed": table.start(_rows(spark, pairs))})
    return store, table


def _scanned_rows(df) -> int:
    """Rows that the scans of a query returned, before any filter above them."""
    df.collect()

    def walk(plan) -> int:
        name = plan.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return walk(plan.executedPlan())
        if "QueryStage" in name:
            return walk(plan.plan())
        own = plan.metrics().apply("numOutputRows").value() if name.startswith("Scan parquet") else 0
        return own + sum(walk(plan.children().apply(i)) for i in range(plan.children().size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_spellings_of_one_key_share_a_hash(spark):
    found = {r.name: r[HASH] for r in _rows(spark, [(n, 0) for n in ("Acc-\u00c91 ", "acc-e1", "ACC-E1", "acc-e2")]).collect()}
    assert found["Acc-\u00c91 "] == found["acc-e1"] == found["ACC-E1"] != found["acc-e2"]


def test_any_sequence_of_changes_gives_the_last_value_of_each_key(spark):
    draw, expected = random.Random(3), {f"k{i}": i for i in range(30)}
    store, table = _started(spark, list(expected.items()))
    for version in range(1, 19):  # merges twice
        change = {f"k{draw.randrange(40)}": draw.randrange(1000) for _ in range(3)}
        expected |= change
        entry = table.change(version, version - 1, _rows(spark, [(k.upper(), v) for k, v in change.items()]))
        if version in (8, 9):  # an attempt that stopped before its commit, and then once more
            entry = table.change(version, version - 1, _rows(spark, [(k.upper(), v) for k, v in change.items()]))
        store.commit(version, {"keyed": entry})
        assert len(table.parts(version)) <= 9
    assert {r.name.lower(): r.value for r in store.snapshot("t", 18).collect()} == expected
    asked = _rows(spark, [("K1", 0), ("k39", 0), ("none", 0)])
    found = {r.name.lower(): r.value for r in table.lookup(18, asked).collect()}
    assert found == {k: expected[k] for k in ("k1", "k39") if k in expected}
    assert "v=1" not in list_names(spark, f"{store.root}/t")  # merged long ago


def test_a_small_change_to_a_large_table_reads_and_writes_little(spark):
    store, table = _started(spark, [(f"account {i}", i) for i in range(200_000)])
    changed = _rows(spark, [("ACCOUNT 17", -1), ("new account", -2)])
    store.commit(1, {"keyed": table.change(1, 0, changed)})
    assert store.staged("t", 1).count() == 2
    assert _scanned_rows(table.lookup(1, _rows(spark, [("unknown 1", 0), ("unknown 2", 0)]))) == 0
    known = table.lookup(1, _rows(spark, [("account 17", 0)]))
    assert [r.value for r in known.collect()] == [-1]
    assert _scanned_rows(known) < 50_000
    assert table.rows(1).count() == 200_001


@pytest.mark.parametrize("exact", [False, True])
def test_keys_compare_as_asked(spark, exact):
    store, table = _started(spark, [("a", 1)], exact)
    store.commit(1, {"keyed": table.change(1, 0, _rows(spark, [("A", 2)]))})
    assert sorted(r.value for r in table.rows(1).collect()) == ([1, 2] if exact else [2])


def test_more_keys_than_can_be_pushed_down(spark, monkeypatch):
    monkeypatch.setattr("tallystream.sources.keyed_state.LOOKUP_KEYS", 2)
    _, table = _started(spark, [(f"k{i}", i) for i in range(9)])
    found = table.lookup(0, _rows(spark, [(f"k{i}", 0) for i in range(5)])).collect()
    assert sorted(r.name for r in found) == [f"k{i}" for i in range(5)]
