"""The versioned store: commit visibility, retries, adopted tables and append ranges."""

from __future__ import annotations

from tallystream.sources.store import VersionedStore, new_run_dir


def _df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def test_versions_become_visible_only_when_committed(spark):
    store = VersionedStore(spark, new_run_dir(spark, "test_store"))
    store.write(0, snapshots={"s": _df(spark, [1])}, appends={"a": _df(spark, [1])})
    store.write_table(1, "s", _df(spark, [2]))
    store.write_table(1, "a", _df(spark, [2]))
    assert store.last_committed() == 0
    assert sorted(r.id for r in store.appends("a", store.last_committed()).collect()) == [1]
    store.commit(1)
    assert store.last_committed() == 1 and store.last_committed(before=1) == 0
    assert [r.id for r in store.snapshot("s", 1).collect()] == [2]
    assert sorted(r.id for r in store.appends("a", 1).collect()) == [1, 2]
    assert sorted(r.id for r in store.appends("a", 1, since=0).collect()) == [2]


def test_retried_version_replaces_and_committed_version_is_kept(spark):
    store = VersionedStore(spark, new_run_dir(spark, "test_store"))
    store.write(0, appends={"a": _df(spark, [])})
    store.write_table(1, "a", _df(spark, [7, 8, 9]))  # an attempt that stopped before committing
    store.write(1, appends={"a": _df(spark, [7])})
    assert sorted(r.id for r in store.appends("a", 1).collect()) == [7]
    store.write(1, appends={"a": _df(spark, [100])})  # already committed: skipped
    assert sorted(r.id for r in store.appends("a", 1).collect()) == [7]


def test_adopted_tables_are_version_zero(spark, tmp_path):
    src_snapshot, src_appends = str(tmp_path / "snap"), str(tmp_path / "app")
    _df(spark, [1, 2]).write.parquet(src_snapshot)
    _df(spark, [3]).write.parquet(src_appends)
    store = VersionedStore(spark, new_run_dir(spark, "test_store"))
    store.adopt({"s": src_snapshot, "a": src_appends})
    store.write(0)
    assert sorted(r.id for r in store.snapshot("s", 0).collect()) == [1, 2]
    assert sorted(r.id for r in store.appends("a", 0).collect()) == [3]
    store.write(1, snapshots={"s": _df(spark, [5])}, appends={"a": _df(spark, [4])})
    reopened = VersionedStore(spark, store.root)
    assert sorted(r.id for r in reopened.appends("a", 1).collect()) == [3, 4]
    assert sorted(r.id for r in reopened.appends("a", 1, since=0).collect()) == [4]
    assert [r.id for r in reopened.snapshot("s", 1).collect()] == [5]
