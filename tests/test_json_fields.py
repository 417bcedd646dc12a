"""Strict JSON leaf rules: generated values agree with the Python statement of the rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import sequential_rules as rules
from tallystream.operators import envelope as env
from tallystream.operators import requests

LIMIT = 2**63

numbers = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70),
    st.integers(min_value=-LIMIT, max_value=LIMIT - 1),
    st.floats(allow_nan=False, allow_infinity=False),
    st.integers(min_value=-(2**66), max_value=2**66).map(str),
    st.integers(min_value=0, max_value=10**6).map(lambda n: f"+{n}"),
    st.integers(min_value=0, max_value=10**6).map(lambda n: f" {n}"),
    st.text(max_size=6),
    st.booleans(),
    st.none(),
    st.just({"nested": 1}),
    st.just([1, 2]),
)
texts = st.one_of(st.text(max_size=8), st.integers(), st.none(), st.booleans(), st.just({"a": "b"}))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(numbers, texts), min_size=50, max_size=150))
def test_number_and_text_fields_follow_the_rules(spark, values):
    # Made-up change records whose amount and account fields take generated JSON values.
    rows = []
    for i, (amount, account) in enumerate(values):
        after = {"tx_id": "t", "account_id": account, "amount_cents": amount, "event_seq": 1, "balance_after": 1}
        rows.append((b"k", json.dumps({"op": "c", "after": after}).encode(), "t", 0, i, None))
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    got = {r.offset: (r.amount_cents, r.account_id) for r in env.decode_records(records).collect()}
    for i, (amount, account) in enumerate(values):
        assert got[i] == (rules.json_long(amount), rules.json_text(account)), (amount, account)


# Made-up texts: the first list holds one complete object each, the second doesn't.
WHOLE = ['{}', ' {"a": 1}\n', '{"a": {"b": [1, {}]}}', '{"a": "}"}', '{"end": false, "items": []}', '{"_none": 5}']
BROKEN = ['{} {}', '{}}', '{},{}', '{} x}', '{"a": 1', '[{}]', '5', '"{}"', '{},"z":{}', '{}],"end":true', '', '{}\x00}']
BROKEN += ['{"a":1}],"x":[1', '{"a":1}]} {}', '{"a":1},{"b":1}]}', '{"a":[1', '{"a":{"b":[{}', 'null', '{}],"x":{"y":[{}']


def test_only_single_complete_objects_are_readable(spark):
    rows = [(b"k", t.encode(), "t", 0, i, None) for i, t in enumerate(WHOLE + BROKEN)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    expected = {i: i < len(WHOLE) for i in range(len(rows))}
    assert {r.offset: r.readable for r in env.decode_records(records).collect()} == expected
    assert {r.offset: not r.dead_letter for r in env.dead_letter_flag(records).collect()} == expected
    bodies = spark.createDataFrame([(i, None, t) for i, t in enumerate(WHOLE + BROKEN)], "request_id long, received_at timestamp, body string")
    parsed = requests.parse_post_requests(bodies).collect()
    assert {r.request_id: r.reject_reason != "malformed" for r in parsed} == expected


def test_digits_before_a_line_break_are_not_a_number(spark):
    bodies = [(1, None, '{"accountId": "a", "amountCents": "500\\n"}'), (2, None, '{"accountId": "a", "amountCents": "500"}')]
    parsed = requests.parse_post_requests(spark.createDataFrame(bodies, "request_id long, received_at timestamp, body string"))
    assert {r.request_id: r.amount_cents for r in parsed.collect()} == {1: None, 2: 500}
