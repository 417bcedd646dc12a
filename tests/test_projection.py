"""The projection: duplicate, stale, inserted and updated deliveries, in any batch split."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import sequential_rules as rules
from tallystream.operators import envelope as env
from tallystream.operators import projection as proj
from tallystream.plans import projection_jobs
from tallystream.plans.projection_jobs import apply_batch, init_projection_store
from tallystream.sources.store import new_run_dir
from tallystream.sources.tables import empty

DELIVERY_SCHEMA = "topic string, partition int, offset bigint, tx_id string, account_id string, event_seq bigint, balance_after bigint"

# Deliveries in arrival order: (tx_id, account, event_seq, balance_after, outcome).
GOLDEN = [
    ("t1", "A", 1, 500, "inserted"),
    ("t3", "A", 3, 450, "updated"),
    ("t2", "A", 2, 300, "stale"),
    ("t3", "A", 3, 450, "duplicate"),
    ("t9", "A", 3, 999, "stale"),
    ("t2", "A", 7, 111, "duplicate"),
    ("t4", "B", 0, 0, "inserted"),
    ("t1", "C", 1, 10, "duplicate"),
    ("t5", "B", 1, -70, "updated"),
]


def _golden(spark):
    rows = [("t", 0, i, tx, acc, seq, bal) for i, (tx, acc, seq, bal, _) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_golden_labels(spark):
    labels = proj.classify_deliveries(_golden(spark), empty(spark, "account_projection"), empty(spark, "processed_ids"))
    got = {r.offset: r.outcome for r in labels.collect()}
    assert got == {i: g[4] for i, g in enumerate(GOLDEN)}


def _stored_ids(store, version, by_key):
    """The processed set of a version."""
    return store.snapshot("processed", version) if by_key else store.appends("processed", version)


@pytest.mark.parametrize("by_key", [False, True])
@pytest.mark.parametrize("splits", [[9], [1, 8], [3, 3, 3], [1, 1, 1, 1, 1, 1, 1, 1, 1], [5, 4]])
def test_golden_final_state_for_any_split(spark, splits, by_key):
    store = init_projection_store(
        spark,
        new_run_dir(spark, "test_projection"),
        empty(spark, "account_projection"),
        empty(spark, "processed_ids"),
        by_key=by_key,
    )
    all_rows = _golden(spark)
    start = 0
    for version, size in enumerate(splits, start=1):
        batch = all_rows.where((F.col("offset") >= start) & (F.col("offset") < start + size))
        apply_batch(store, batch, version)
        start += size
    final = {r.account_id: (r.balance_cents, r.last_event_seq, r.last_tx_id)
             for r in store.snapshot("projection", len(splits)).collect()}
    assert final == {"A": (450, 3, "t3"), "B": (-70, 1, "t5")}
    processed = sorted(r.tx_id for r in _stored_ids(store, len(splits), by_key).collect())
    assert processed == ["t1", "t2", "t3", "t4", "t5", "t9"]


@pytest.mark.parametrize("by_key", [False, True])
def test_retried_batch_does_not_see_its_own_ids(spark, by_key):
    store = init_projection_store(
        spark,
        new_run_dir(spark, "test_projection"),
        empty(spark, "account_projection"),
        empty(spark, "processed_ids"),
        by_key=by_key,
    )
    batch = _golden(spark)
    # A first attempt writes the processed ids of version 1 but stops before committing.
    store.write_table(1, "processed", batch.select("tx_id", F.current_timestamp().alias("applied_at")))
    apply_batch(store, batch, 1)
    final = {r.account_id: r.last_event_seq for r in store.snapshot("projection", 1).collect()}
    assert final == {"A": 3, "B": 1}


def test_ids_compare_under_collation(spark):
    rows = [("t", 0, 0, "TX-1", "acc-1", 1, 10), ("t", 0, 1, "tx-1 ", "ACC-1", 2, 20), ("t", 0, 2, "tx-2", "ACC-1 ", 3, 30)]
    labels = proj.classify_deliveries(
        spark.createDataFrame(rows, DELIVERY_SCHEMA), empty(spark, "account_projection"), empty(spark, "processed_ids")
    )
    assert [r.outcome for r in labels.orderBy("offset").collect()] == ["inserted", "duplicate", "updated"]


def _record(offset, value, partition=0):
    return ("k".encode(), None if value is None else value.encode("utf-8", "surrogatepass"),
            "topic", partition, offset, None)


def test_deliveries_from_records(spark):
    # Made-up records; the last two are a deliberately truncated value landed twice.
    after = {"tx_id": "t1", "account_id": "A", "amount_cents": 5, "event_seq": "2", "balance_after": 7}
    rows = [
        _record(0, json.dumps({"payload": {"op": "c", "before": None, "after": after}})),
        _record(1, json.dumps({"op": "r", "after": {**after, "tx_id": "t2", "event_seq": 12.9}})),
        _record(2, json.dumps({"op": "u", "after": after})),
        _record(3, json.dumps({"op": "c", "after": {}})),
        _record(4, json.dumps({"op": "c", "after": None})),
        _record(5, None),
        _record(6, '{"op": "c", "after": {'),
        _record(6, '{"op": "c", "after": {'),
    ]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    got = [(r.offset, r.tx_id, r.event_seq, r.balance_after)
           for r in env.landed_once(env.deliveries(env.decode_records(records))).orderBy("offset").collect()]
    assert got == [(0, "t1", 2, 7), (1, "t2", 0, 7)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sequential_rule(spark, data_root, folder):
    d = data_root / folder
    recs = [(r.topic, r.partition, r.offset, r.value)
            for r in spark.read.parquet(f"{d}/change_records.parquet").collect()]
    deliveries = rules.deliveries_of(recs)
    stored = [(r.account_id, r.balance_cents, r.last_event_seq, r.last_tx_id)
              for r in spark.read.parquet(f"{d}/account_projection.parquet").collect()]
    processed = [r.tx_id for r in spark.read.parquet(f"{d}/processed_ids.parquet").collect()]
    labels, final, _ = rules.project_sequential(deliveries, stored, processed)

    got = {(r.topic, r.partition, r.offset): r.outcome
           for r in projection_jobs.classify_deliveries(spark, str(d)).collect()}
    assert got == dict(labels)

    def state(df):
        return {rules.fold(r.account_id): [r.account_id, r.balance_cents, r.last_event_seq, r.last_tx_id]
                for r in df.collect()}

    assert state(projection_jobs.apply_projection(spark, str(d))) == final
    assert state(projection_jobs.projection_in_offset_batches(spark, str(d), ranges=3)) == final
    _, from_empty, _ = rules.project_sequential(deliveries, [], [])
    assert state(projection_jobs.replay_projection(spark, str(d))) == from_empty


def test_replay_up_to_end_offsets(spark, data_root):
    d = data_root / "sf0.01"
    recs = [(r.topic, r.partition, r.offset, r.value)
            for r in spark.read.parquet(f"{d}/change_records.parquet").collect()]
    ends = {p: 200 for p in range(6)}
    cut = [r for r in recs if r[2] <= ends.get(r[1], -1)]
    _, expected, _ = rules.project_sequential(rules.deliveries_of(cut), [], [])
    got = {rules.fold(r.account_id): [r.account_id, r.balance_cents, r.last_event_seq, r.last_tx_id]
           for r in projection_jobs.replay_projection(spark, str(d), end_offsets=ends).collect()}
    assert got == expected


def _ledger_deliveries(spark, order_seed):
    import random

    # A made-up consistent ledger: three accounts, sequences 1..n, balances chained.
    lines = []
    for acc, n in (("A", 12), ("B", 5), ("C", 1)):
        bal = 0
        for seq in range(1, n + 1):
            bal += seq * 10 - 35
            lines.append((f"{acc}-{seq}", acc, seq, bal))
    rnd = random.Random(order_seed)
    deliveries = lines + rnd.sample(lines, 6)  # some redeliveries
    rnd.shuffle(deliveries)
    rows = [("t", i % 3, i, tx, acc, seq, bal) for i, (tx, acc, seq, bal) in enumerate(deliveries)]
    last = {}
    for tx, acc, seq, bal in lines:
        last[acc] = (bal, seq, tx)
    return spark.createDataFrame(rows, DELIVERY_SCHEMA), last


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_delivery_order_reaches_the_last_line(spark, seed):
    deliveries, last = _ledger_deliveries(spark, seed)
    projection, _ = proj.apply_projection(deliveries, empty(spark, "account_projection"), empty(spark, "processed_ids"))
    got = {r.account_id: (r.balance_cents, r.last_event_seq, r.last_tx_id) for r in projection.collect()}
    assert got == last


@pytest.mark.parametrize("by_key", [False, True])
def test_applying_a_batch_twice_changes_nothing(spark, by_key):
    deliveries, last = _ledger_deliveries(spark, 5)
    store = init_projection_store(
        spark,
        new_run_dir(spark, "test_projection"),
        empty(spark, "account_projection"),
        empty(spark, "processed_ids"),
        by_key=by_key,
    )
    apply_batch(store, deliveries, 1)
    apply_batch(store, deliveries, 2)
    first = {r.account_id: tuple(r) for r in store.snapshot("projection", 1).collect()}
    second = {r.account_id: tuple(r) for r in store.snapshot("projection", 2).collect()}
    assert first == second
    assert _stored_ids(store, 2, by_key).count() == _stored_ids(store, 1, by_key).count()


def test_the_smallest_sequence_is_applied_like_any_other(spark):
    from tallystream.sources.tables import empty

    rows = [("t", 0, 1, "x1", "a", -(2**63), 5), ("t", 0, 2, "x2", "b", -(2**63), 6), ("t", 0, 3, "x3", "b", 1, 7)]
    fresh = proj.fresh_deliveries(spark.createDataFrame(rows, DELIVERY_SCHEMA), empty(spark, "processed_ids"))
    found = {r.account_id: r.balance_after for r in proj.latest_per_account(fresh).collect()}
    assert found == {"a": 5, "b": 7}


def test_partitions_without_an_end_offset_are_kept(spark):
    rows = [("t", p, o, f"x{p}{o}", "a", 1, 1) for p in (0, 1) for o in (1, 2)]
    kept = projection_jobs.end_offset_filter(spark.createDataFrame(rows, DELIVERY_SCHEMA), {0: 1})
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 1), (1, 1), (1, 2)]
