"""The ledger rebuilt from its change topic, and the topic repaired from the ledger."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from compare import diff, spark_rows
from tallystream.operators import topic_ledger as tl
from tallystream.operators.envelope import decode_records
from tallystream.plans import capture_jobs
from tallystream.sources.tables import RECORDS, read_table

TOPIC = "ledger"


def change(op, line=None, ts=1000, balance=5, before=None, **extra):
    """A made-up change value."""
    after = None
    if line is not None and op != "d":
        after = {
            "id": line, "account_id": "a", "tx_id": f"t{line}", "amount_cents": 5, "event_seq": 1,
            "balance_after": balance, "created_at": "2026-01-05T05:25:14.233Z", **extra,
        }
    return json.dumps({"op": op, "before": before, "after": after, "source": {"ts_ms": ts}})


def records(spark, values, partition=0):
    rows = [(b'{"account_id":"a"}', v and v.encode(), TOPIC, partition, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORDS)


def balances(df):
    return {r.id: r.balance_after for r in df.collect()}


def test_the_latest_commit_decides(spark):
    values = [
        change("u", 1, ts=2000, balance=7),
        change("c", 1, ts=1000, balance=5),  # late
        change("c", 2, ts=1000),
        change("d", ts=1000, before={"id": 2}),  # a delete beats an insert of the same time
        change("c", 3, ts=1000, balance=1),
        change("u", 3, ts=1000, balance=2),
        change("u", 3, ts=3000, balance="x"),  # no change: a bad number
        change("u", 3, ts=None, balance=9),  # no change: no commit time
        change("d", ts=4000, before={"id": "x"}),
        None,
    ]
    assert balances(tl.rebuild_ledger(decode_records(records(spark, values)))) == {1: 7, 3: 2}


def test_end_offsets_cut_only_their_partition(spark):
    values = [change("c", 1, ts=1000), change("u", 1, ts=2000, balance=8), change("c", 2)]
    both = records(spark, values).union(records(spark, [change("c", 4), change("c", 5)], partition=1))
    kept = tl.up_to_offsets(both, {(TOPIC, 0): 0})
    assert balances(tl.rebuild_ledger(decode_records(kept))) == {1: 5, 4: 5, 5: 5}


def test_repaired_topic_gives_the_ledger_and_needs_no_more(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        tables_dir, out = str(data_root / folder), str(tmp_path / folder)
        changes = capture_jobs.republish_lost_changes(spark, tables_dir, out)
        assert changes.count() > 0
        topic, lines = read_table(spark, tables_dir, "change_records"), read_table(spark, tables_dir, "ledger_lines")
        added = spark.read.parquet(f"{out}/records")
        assert added.join(topic, ["topic", "partition", "offset"]).count() == 0
        assert added.select("topic", "partition", "offset").distinct().count() == added.count()
        latest = tl.latest_changes(decode_records(topic.unionByName(added)))
        rebuilt = latest.where("image IS NOT NULL").select("id", "image.*")
        missing, extra = diff(spark_rows(rebuilt, lines.columns), spark_rows(lines, lines.columns))
        assert not missing and not extra
        assert tl.lost_changes(latest, lines).count() == 0


def test_an_empty_topic_is_filled_from_the_start(spark):
    at = datetime(2026, 1, 5, tzinfo=timezone.utc)
    lines = spark.createDataFrame(
        [(1, "a", "t1", 5, 1, 5, at), (2, "b", "t2", 5, 1, 5, at)],
        "id long, account_id string, tx_id string, amount_cents long, event_seq long, balance_after long, created_at timestamp",
    )
    empty = records(spark, [])
    lost = tl.lost_changes(tl.latest_changes(decode_records(empty)), lines)
    added = tl.repair_records(lost, empty)
    assert sorted((r.partition, r.offset) for r in added.collect()) == [(0, 0), (0, 1)]
