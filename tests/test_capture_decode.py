"""Decoding change records, encoding change events, and partitioning a topic."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

import sequential_rules as rules
from tallystream.operators import capture as cap
from tallystream.operators import envelope as env
from tallystream.operators import records as rec
from tallystream.plans import capture_jobs, decode_jobs

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
AFTER = {"id": 1, "tx_id": "t1", "account_id": "acc-001", "amount_cents": 500, "event_seq": 1, "balance_after": 500}


def _records(spark, values):
    rows = [(b'{"account_id":"acc-001"}', v, "topic", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _decoded(spark, values):
    return {r.offset: r for r in env.decode_records(_records(spark, values)).collect()}


def test_wrapped_and_bare_envelopes_decode_alike(spark):
    wrapped = json.dumps({"schema": {"type": "struct"}, "payload": {"op": "c", "before": None, "after": AFTER}})
    bare = json.dumps({"op": "c", "before": None, "after": AFTER})
    quoted = json.dumps({"op": "c", "after": {k: str(v) for k, v in AFTER.items()}})
    got = _decoded(spark, [wrapped.encode(), bare.encode(), quoted.encode()])
    fields = ("op", "tx_id", "account_id", "amount_cents", "event_seq", "balance_after")
    rows = [tuple(getattr(got[i], f) for f in fields) for i in range(3)]
    assert rows[0] == rows[1] == rows[2] == ("c", "t1", "acc-001", 500, 1, 500)


def test_decoding_edge_cases(spark):
    # Made-up change values, including deliberately truncated and non-UTF-8 ones.
    values = [
        json.dumps({"op": "u", "after": AFTER}).encode(),
        json.dumps({"op": "C", "after": AFTER}).encode(),
        json.dumps({"after": AFTER}).encode(),
        json.dumps({"op": "c", "after": None}).encode(),
        json.dumps({"op": "c"}).encode(),
        json.dumps({"op": "c", "after": {}}).encode(),
        json.dumps({"op": "c", "after": {**AFTER, "amount_cents": "abc"}}).encode(),
        json.dumps({"op": "c", "after": {**AFTER, "amount_cents": 12.9}}).encode(),
        json.dumps({"op": "c", "after": {**AFTER, "amount_cents": 2**64}}).encode(),
        json.dumps({"op": "c", "after": {**AFTER, "extra": {"x": [1]}}}).encode(),
        None,
        b'{"op": "c", "after": {"tx_id": "t',
        b"\xff\xfe not utf-8",
        b"[1, 2, 3]",
    ]
    got = _decoded(spark, values)
    assert (got[0].op, got[1].op, got[2].op) == ("u", "C", None)
    assert (got[3].has_after, got[4].has_after, got[5].has_after) == (False, False, True)
    assert (got[5].tx_id, got[5].amount_cents) == (None, None)
    assert got[6].amount_cents is None and got[7].amount_cents is None and got[8].amount_cents is None
    assert got[9].amount_cents == 500
    assert got[10].tombstone and not got[10].readable
    assert not any(got[i].readable for i in (11, 12, 13))
    kept = env.require_after(env.filter_inserts(env.decode_records(_records(spark, values))))
    assert sorted(r.offset for r in kept.collect()) == [5, 6, 7, 8, 9]
    zero = {r.offset: r for r in env.extract_facts_zero_fill(kept).collect()}
    assert (zero[5].tx_id, zero[5].amount_cents, zero[6].amount_cents) == ("", 0, 0)


def test_dead_letters_and_rest_hold_every_record_once(spark):
    # Made-up values; "{oops" is deliberately broken JSON.
    values = [json.dumps({"op": "c", "after": AFTER}).encode(), None, b"{oops", b'"text"', b"{}"]
    dead, rest = env.split_dead_letters(_records(spark, values))
    assert sorted(r.offset for r in dead.collect()) == [2, 3]
    assert sorted(r.offset for r in rest.collect()) == [0, 1, 4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, data_root, folder):
    d = data_root / folder
    raw = spark.read.parquet(f"{d}/change_records.parquet").collect()
    got = {(r.topic, r.partition, r.offset): r for r in decode_jobs.decode_envelope(spark, str(d)).collect()}
    seen = set()
    for r in raw:
        k = (r.topic, r.partition, r.offset)
        readable, op, has_after, fields = rules.decode_value(r.value)
        if not readable:
            assert k not in got
            continue
        seen.add(k)
        g = got[k]
        assert (g.op, g.has_after) == (op, has_after)
        for f in ("tx_id", "account_id", "amount_cents", "event_seq", "balance_after"):
            assert getattr(g, f) == fields.get(f), (k, f)
    assert seen == set(got)


@pytest.mark.parametrize("wrapped", [False, True])
def test_encode_then_decode_gives_the_event_back(spark, data_root, wrapped):
    d = str(data_root / "sf0.01")
    events = capture_jobs.change_events(spark, d)
    encoded = cap.encode_envelope(events, wrapped)
    as_records = encoded.selectExpr(
        "cast(key as binary) as key", "cast(value as binary) as value", "'t' as topic",
        "0 as partition", "id as offset", "cast(null as timestamp) as timestamp",
    )
    decoded = {r.offset: r for r in env.decode_records(as_records).collect()}
    for e in events.collect():
        image = e.after if e.after is not None else None
        g = decoded[e.id]
        assert g.op == e.op and g.has_after == (image is not None)
        if image is not None:
            assert (g.tx_id, g.account_id, g.amount_cents, g.event_seq, g.balance_after) == (
                image.tx_id, image.account_id, image.amount_cents, image.event_seq, image.balance_after)
            assert g.created_at == image.created_at.replace(microsecond=image.created_at.microsecond // 1000 * 1000)
    for r in encoded.limit(50).collect():
        value = json.loads(r.value)
        body = value["payload"] if wrapped else value
        assert set(body) >= {"op", "before", "after"}
        assert body["op"] != "c" or body["before"] is None


def test_capture_ledger_changes_laws(spark, data_root):
    d = str(data_root / "sf0.01")
    records = capture_jobs.capture_ledger_changes(spark, d, partitions=4, prefix="books").collect()
    prior = spark.read.parquet(f"{d}/ledger_prior.parquet").count()
    changes = capture_jobs.change_events(spark, d).groupBy("op").count().collect()
    counts = {r.op: r["count"] for r in changes}
    assert len(records) == prior + sum(counts.values()) + counts.get("d", 0)
    assert {r.topic for r in records} == {"books.ledger_db.ledger_transaction"}
    by_partition = defaultdict(list)
    account_partition = {}
    for r in records:
        by_partition[r.partition].append(r)
        account = json.loads(r.key)["account_id"]
        assert account_partition.setdefault(account, r.partition) == r.partition
    for rows in by_partition.values():
        assert sorted(r.offset for r in rows) == list(range(len(rows)))
    per_account = defaultdict(list)
    for r in sorted(records, key=lambda r: (r.partition, r.offset)):
        if r.value is not None:
            v = json.loads(r.value)
            image = v["after"] or v["before"]
            per_account[json.loads(r.key)["account_id"]].append((v["op"] != "r", image["id"]))
    for seq in per_account.values():
        assert seq == sorted(seq)


def test_partition_by_key_laws(spark, data_root):
    d = str(data_root / "odd")
    rows = decode_jobs.partition_by_key(spark, d, partitions=5).collect()
    keys = {(r.topic, r.partition, r.offset): r.key
            for r in spark.read.parquet(f"{d}/change_records.parquet").collect()}
    assert len(rows) == len(keys)
    key_part, per_part = {}, defaultdict(list)
    for r in rows:
        k = bytes(keys[(r.topic, r.partition, r.offset)])
        assert key_part.setdefault(k, r.new_partition) == r.new_partition
        assert 0 <= r.new_partition < 5
        per_part[r.new_partition].append(r)
    for part_rows in per_part.values():
        part_rows.sort(key=lambda r: r.new_offset)
        assert [r.new_offset for r in part_rows] == list(range(len(part_rows)))
        last = {}
        for r in part_rows:
            k = bytes(keys[(r.topic, r.partition, r.offset)])
            assert last.get(k, (-1, -1)) < (r.partition, r.offset)
            last[k] = (r.partition, r.offset)


def test_skew_report_and_quality_classes(spark, data_root):
    d = data_root / "sf0.01"
    skew = decode_jobs.partition_skew_report(spark, str(d)).collect()
    total = spark.read.parquet(f"{d}/change_records.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    assert sum(r.records for r in skew) == total
    classes = {r["class"]: r.records for r in decode_jobs.record_quality_report(spark, str(d)).collect()}
    assert sum(classes.values()) == total
    assert set(classes) <= set(env.RECORD_CLASSES)
    assert rec.DEFAULT_ALLOW == ("ledger_db.ledger_transaction",)


def test_rebuild_table_applies_changes_in_source_order(spark):
    # Made-up change log for two rows: row 1 is inserted, updated, then an old
    # copy of its insert is redelivered at a later offset; row 2 is inserted and deleted.
    def event(op, before, after, ts):
        return json.dumps({"op": op, "before": before, "after": after, "source": {"ts_ms": ts}}).encode()

    row1 = {**AFTER, "created_at": "2026-01-05T10:00:00.000Z"}
    row1_edit = {**row1, "amount_cents": 700, "balance_after": 700}
    row2 = {**row1, "id": 2, "tx_id": "t2"}
    values = [
        event("c", None, row1, 1000),
        event("c", None, row2, 1100),
        event("u", row1, row1_edit, 2000),
        event("d", row2, None, 2100),
        None,
        event("c", None, row1, 1000),
    ]
    rebuilt = {r.id: r for r in cap.rebuild_table(env.decode_records(_records(spark, values))).collect()}
    assert set(rebuilt) == {1}
    assert (rebuilt[1].amount_cents, rebuilt[1].balance_after) == (700, 700)
