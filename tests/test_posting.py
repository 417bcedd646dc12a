"""Posting: request parsing, sequence numbers, running balances and state."""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException, PySparkException
from pyspark.sql import functions as F

import sequential_rules as rules
from tallystream.operators import posting, requests
from tallystream.plans import posting_jobs

REQ_SCHEMA = "request_id bigint, received_at timestamp, body string"
RUN_SCHEMA = "account_id string, balance_cents bigint, next_seq bigint"


def _requests(spark, rows):
    return spark.createDataFrame(
        [(rid, None, body) for rid, body in rows], REQ_SCHEMA
    ).withColumn("received_at", F.current_timestamp())


def _body(account, amount):
    import json

    return json.dumps({"accountId": account, "amountCents": amount})


def test_golden_posting_case(spark):
    # Prior state holds only account C at balance 1000, last sequence 7.
    running = spark.createDataFrame([("C", 1000, 7)], RUN_SCHEMA)
    reqs = _requests(
        spark,
        [(1, _body("A", 500)), (2, _body("A", -200)), (3, _body("B", -70)),
         (4, _body("C", 25)), (5, _body("A", 150)), (6, _body("A", 0))],
    )
    valid = requests.valid_requests(requests.parse_post_requests(reqs))
    lines = {r.request_id: (r.account_id, r.event_seq, r.balance_after)
             for r in posting.post_lines(valid, running).collect()}
    assert lines == {
        1: ("A", 1, 500), 2: ("A", 2, 300), 3: ("B", 1, -70),
        4: ("C", 8, 1025), 5: ("A", 3, 450), 6: ("A", 4, 450),
    }
    state = {r.account_id: (r.balance_cents, r.next_seq)
             for r in posting.update_running(running, valid).collect()}
    assert state == {"A": (450, 4), "B": (-70, 1), "C": (1025, 8)}


@pytest.mark.parametrize(
    "amount, ok",
    [(500, True), ("500", True), ("+500", True), (-5, True),
     (5.0, False), (" 5", False), ("abc", False), (9223372036854775808, False), (None, False)],
)
def test_amount_validation(spark, amount, ok):
    parsed = requests.parse_post_requests(_requests(spark, [(1, _body("acc-1", amount))])).first()
    assert (parsed.reject_reason is None) == ok
    if not ok:
        assert parsed.reject_reason == "bad_amount"


def test_reject_reasons_in_check_order(spark):
    # Made-up request bodies, some deliberately malformed.
    rows = [
        (1, '{"accountId": "a", "amountCents": 5'),          # truncated
        (2, '[1, 2]'),                                        # JSON, not an object
        (3, '{"amountCents": 5}'),                            # no account
        (4, '{"accountId": "", "amountCents": 5}'),           # empty account
        (5, '{"accountId": 7, "amountCents": 5}'),            # account not text
        (6, '{"accountId": "a", "amountCents": "x"}'),
        (7, '{"amountCents": 5, "accountId": "Acc-1 ", "memo": "extra"}'),
        (7, '{"amountCents": 5, "accountId": "Acc-1 ", "memo": "extra"}'),  # at-least-once copy
        (8, "{'accountId': 'a', 'amountCents': 5}"),          # single quotes are not JSON
    ]
    got = {r.request_id: (r.account_id, r.amount_cents, r.reject_reason)
           for r in requests.parse_post_requests(_requests(spark, rows)).collect()}
    assert got == {
        1: (None, None, "malformed"),
        2: (None, None, "malformed"),
        3: (None, None, "missing_account"),
        4: (None, None, "missing_account"),
        5: (None, None, "missing_account"),
        6: ("a", None, "bad_amount"),
        7: ("Acc-1 ", 5, None),
        8: (None, None, "malformed"),
    }


def test_accounts_match_under_collation(spark):
    running = spark.createDataFrame([("acc-1", 100, 3)], RUN_SCHEMA)
    reqs = _requests(spark, [(1, _body("ACC-1 ", 5)), (2, _body("Àcc-1", 5)), (3, _body("acc-2", 1))])
    valid = requests.valid_requests(requests.parse_post_requests(reqs))
    lines = {r.request_id: (r.account_id, r.event_seq, r.balance_after)
             for r in posting.post_lines(valid, running).collect()}
    assert lines == {1: ("ACC-1 ", 4, 105), 2: ("Àcc-1", 5, 110), 3: ("acc-2", 1, 1)}
    opened = {r.account_id: (r.balance_cents, r.next_seq) for r in posting.open_accounts(running, valid).collect()}
    assert opened == {"acc-1": (100, 3), "acc-2": (0, 0)}


def test_hot_account_split_into_chunks_keeps_order(spark):
    # A chunk width of 3 splits one account's 20 requests over 7 chunks.
    running = spark.createDataFrame([("hot", 10, 2)], RUN_SCHEMA)
    rows = [(i, _body("hot" if i % 4 else "cold", i)) for i in range(1, 41)]
    valid = requests.valid_requests(requests.parse_post_requests(_requests(spark, rows)))
    got = {r.request_id: (r.event_seq, r.balance_after)
           for r in posting.post_lines(valid, running, chunk_width=3).collect()}
    lines, _ = rules.post_sequential(rows, [("hot", 10, 2)])
    assert got == {rid: (seq, bal) for rid, _, _, seq, bal in lines}


def test_overflow_fails_the_job(spark):
    running = spark.createDataFrame([("a", 9223372036854775800, 1)], RUN_SCHEMA)
    valid = requests.valid_requests(requests.parse_post_requests(_requests(spark, [(1, _body("a", 100))])))
    with pytest.raises((ArithmeticException, PySparkException, Exception)):
        posting.post_lines(valid, running).collect()


def test_stamp_lines_ids(spark):
    rows = [(i, _body("a", 1)) for i in (5, 1, 3)]
    valid = requests.valid_requests(requests.parse_post_requests(_requests(spark, rows)))
    first = {r.request_id: r for r in posting.stamp_lines(valid).collect()}
    again = {r.request_id: r for r in posting.stamp_lines(valid).collect()}
    assert {k: v.tx_id for k, v in first.items()} == {k: v.tx_id for k, v in again.items()}
    assert len({r.tx_id for r in first.values()}) == 3
    assert all(len(r.tx_id) <= 128 for r in first.values())
    ids = [first[k].id for k in sorted(first)]
    assert ids == sorted(ids) and len(set(ids)) == 3
    assert all(r.created_at.microsecond % 1000 == 0 for r in first.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_transactions_matches_sequential_rule(spark, data_root, folder):
    d = data_root / folder
    reqs = [(r.request_id, r.body) for r in spark.read.parquet(f"{d}/post_requests.parquet").collect()]
    run = [(r.account_id, r.balance_cents, r.next_seq)
           for r in spark.read.parquet(f"{d}/account_running.parquet").collect()]
    lines, state = rules.post_sequential(reqs, run)
    got = {r.request_id: (r.request_id, r.account_id, r.amount_cents, r.event_seq, r.balance_after)
           for r in posting_jobs.post_transactions(spark, str(d)).collect()}
    assert got == {line[0]: line for line in lines}
    new_state = {rules.fold(r.account_id): (r.account_id, r.balance_cents, r.next_seq)
                 for r in posting_jobs.update_running(spark, str(d)).collect()}
    assert new_state == state


def test_overflow_fails_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        running = spark.createDataFrame([("a", 9223372036854775800, 1)], RUN_SCHEMA)
        valid = requests.valid_requests(requests.parse_post_requests(_requests(spark, [(1, _body("a", 100))])))
        with pytest.raises(Exception, match="exceeds 64 bits"):
            posting.post_lines(valid, running).collect()
        with pytest.raises(Exception, match="exceeds 64 bits"):
            posting.update_running(running, valid).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from tallystream.plans import fact_jobs, ledger_jobs

    d = str(data_root / "sf0.01")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    utc = rows(fact_jobs.rollup_facts(spark, d))
    utc_days = rows(ledger_jobs.ledger_daily_rollup(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows(fact_jobs.rollup_facts(spark, d)) == utc
        assert rows(ledger_jobs.ledger_daily_rollup(spark, d)) == utc_days
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
