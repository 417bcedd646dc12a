"""The ledger's history against a plain walk over each line's changes, for any split into batches."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from compare import diff, spark_rows
from tallystream.plans import capture_jobs
from tallystream.sources.store import new_run_dir
from tallystream.sources.tables import RECORDS
from tallystream.streaming.history import history_batch_writer, init_history_store, ledger_history, stream_ledger_history

COLUMNS = ["id", "account_id", "tx_id", "amount_cents", "event_seq", "balance_after", "created_at"]


def made_up_changes(count: int) -> list[tuple[str, int, int, int]]:
    """Made-up changes (op, line, commit time, balance): few lines, times and balances, so ties and repeats are common."""
    draw = random.Random(11)
    return [(draw.choice("crud"), draw.randrange(4), draw.randrange(12), draw.randrange(3)) for _ in range(count)]


def records(spark, changes):
    rows = []
    for offset, (op, line, ts, balance) in enumerate(changes):
        image = {
            "id": line, "account_id": "a", "tx_id": f"t{line}", "amount_cents": 5, "event_seq": 1,
            "balance_after": balance, "created_at": "2026-01-05T05:25:14.233Z",
        }
        value = {"op": op, "before": image if op == "d" else None, "after": None if op == "d" else image, "source": {"ts_ms": ts}}
        rows.append((b"{}", json.dumps(value).encode(), "ledger", 0, offset, None))
    return spark.createDataFrame(rows, RECORDS)


def walked(changes) -> set[tuple]:
    """Line, version, balance, from and to (in milliseconds)."""
    by_line, found = defaultdict(list), set()
    for offset, (op, line, ts, balance) in enumerate(changes):
        by_line[line].append((ts, {"d": 2, "u": 1}.get(op, 0), offset, None if op == "d" else balance))
    for line, own in by_line.items():
        own.sort(key=lambda c: c[:3])
        kept = [c for before, c in zip([None, *own], own) if before is None or before[3] != c[3]]
        version = 0
        for change, following in zip(kept, [*kept[1:], None]):
            if change[3] is not None:
                version += 1
                found.add((line, version, change[3], change[0], following and following[0]))
    return found


@pytest.mark.parametrize("cuts", [[80], [30, 31, 80]])
def test_matches_a_walk_for_any_split(spark, cuts):
    changes = made_up_changes(80)
    topic = records(spark, changes)
    store = init_history_store(spark, new_run_dir(spark, "test_history"))
    write = history_batch_writer(store)
    start = 0
    for batch_id, end in enumerate(cuts):
        write(topic.where(f"offset >= {start} AND offset < {end}"), batch_id)
        start = end
    write(topic, len(cuts) - 1)  # a batch that ran again after its commit
    history = ledger_history(store).selectExpr("id", "version", "balance_after", "unix_millis(valid_from)", "unix_millis(valid_to)")
    found = [tuple(r) for r in history.collect()]
    assert len(found) == len(set(found)) and set(found) == walked(changes)


def test_open_versions_are_the_ledger(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    history = stream_ledger_history(spark, tables_dir, pieces=2, stop_at_batch=1)
    ledger = capture_jobs.rebuild_ledger_as_of(spark, tables_dir)
    missing, extra = diff(spark_rows(history.where("valid_to IS NULL"), COLUMNS), spark_rows(ledger, COLUMNS))
    assert not missing and not extra
