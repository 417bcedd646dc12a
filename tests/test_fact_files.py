"""Merging fact files: readers see every row as often as it was appended, whatever happens."""

from collections import Counter
from datetime import datetime

import pytest

from tallystream.sources.fact_files import FactFiles
from tallystream.sources.store import new_run_dir
from tallystream.sources.tables import FACTS

AT = datetime(2026, 1, 1)


def portion(spark, start, rows=4):
    facts = [("spark", f"t{i}", f"a{i % 3}", i, i, i, AT) for i in range(start, start + rows)]
    return spark.createDataFrame([*facts, ("flink", "", None, None, 0, None, AT), facts[0]], FACTS)


def rows_of(table):
    return Counter(tuple(r) for r in table.read().collect())


@pytest.fixture
def table(spark):
    found = FactFiles(spark, new_run_dir(spark, "fact_files_test"))
    for start in range(0, 20, 4):
        found.append(portion(spark, start))
    return found


def test_merge_keeps_every_row(spark, table):
    before, earlier_reader = rows_of(table), table.read()
    assert sum(before.values()) == 30 and max(before.values()) == 5
    assert table.merge() == 5 and len(table.live()) == 1
    assert rows_of(table) == before == Counter(tuple(r) for r in earlier_reader.collect())
    assert table.merge() == 0
    table.append(portion(spark, 20))
    assert table.merge() == 2 and sum(rows_of(table).values()) == 36
    keys = [(r.account_id or "", r.event_seq, r.tx_id) for r in table.read().collect()]
    assert keys == sorted(keys)


def test_appends_and_merges_at_the_same_time(spark, table, monkeypatch):
    publish, other = FactFiles._publish, FactFiles(spark, table.root)

    def meanwhile(self, kind, name, content):
        """Before this merge counts, another one of the same parts is done, and facts arrive."""
        if kind == "merges" and self is table:
            other.merge()
            other.append(portion(spark, 100))
        publish(self, kind, name, content)

    expected = rows_of(table) + Counter(tuple(r) for r in portion(spark, 100).collect())
    monkeypatch.setattr(FactFiles, "_publish", meanwhile)
    table.merge()
    assert rows_of(table) == expected and len(table.live()) == 2
    other.merge()
    assert rows_of(table) == expected and len(table.live()) == 1


def test_broken_off_merge_and_repeated_batch(spark, table, monkeypatch):
    before = rows_of(table)
    with monkeypatch.context() as broken:
        broken.setattr(FactFiles, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge()
    assert rows_of(table) == before and table.merge() == 5 and rows_of(table) == before
    for _ in range(2):
        table.append(portion(spark, 50), batch="stream 7")
    assert sum(rows_of(table).values()) == 36


def test_equal_rows_fill_several_files_and_large_parts_stay(spark, table):
    table.append(spark.range(40_000).selectExpr("'flink' source", "'' tx_id", "'' account_id", "0L amount_cents", "0L event_seq", "0L balance_after", "TIMESTAMP'2026-01-01' ingested_at"))
    assert table.merge(file_bytes=2000) == 6
    assert len(table.read().inputFiles()) > 2
    table.append(portion(spark, 90))
    assert table.merge(file_bytes=10) == 0 and sum(rows_of(table).values()) == 40_036


def test_rows_that_take_little_room_in_files_are_still_spread(spark, table):
    table.append(spark.range(40_000).selectExpr("'flink' source", "'t' tx_id", "'a' account_id", "0L amount_cents", "id event_seq", "0L balance_after", "TIMESTAMP'2026-01-01' ingested_at"))
    before = rows_of(table)
    assert table.merge(task_bytes=1_000_000) == 6
    sizes = [r["count"] for r in table.read().groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 12_000
    assert rows_of(table) == before


def test_empty_table(spark):
    table = FactFiles(spark, new_run_dir(spark, "fact_files_test"))
    assert table.merge() == 0 and table.read().count() == 0
