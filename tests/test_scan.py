"""The chunked keyed scans equal a plain per-key loop, whatever the chunk width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallystream.operators.scan import chunk_of, dense_offsets, keyed_previous, keyed_scan


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    # One hot key with most rows, several cold ones, values including negatives.
    keys = ["hot"] * 6 + ["a", "b", "c"]
    return [(rnd.choice(keys), i * 3 + rnd.randint(0, 2), rnd.randint(-50, 50)) for i in range(n)]


@pytest.mark.parametrize("width", [1, 7, 64, 1 << 20])
def test_running_sum_and_exclusive_max(spark, width):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v long")
    base = spark.createDataFrame([("hot", 1000, 40), ("b", -5, None)], "k string, s0 long, m0 long")
    got = keyed_scan(
        df, ["k"], ["o"], [chunk_of("o", width)],
        {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))},
        inclusive=True, base=base, base_values={"s": "s0", "m": "m0"},
    ).collect()
    prior = keyed_scan(df, ["k"], ["o"], [chunk_of("o", width)], {"p": ("max", F.col("v"))}, inclusive=False).collect()
    exp_s, exp_m, exp_p = {}, {}, {}
    state = {"hot": [1000, 40, None], "b": [-5, None, None]}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        s, m, p = state.setdefault(k, [0, None, None])
        exp_p[o] = p
        s += v
        m = v if m is None else max(m, v)
        p = v if p is None else max(p, v)
        state[k] = [s, m, p]
        exp_s[o], exp_m[o] = s, m
    assert {r.o: r.s for r in got} == exp_s
    assert {r.o: r.m for r in got} == exp_m
    assert {r.o: r.p for r in prior} == exp_p


@pytest.mark.parametrize("width", [1, 5, 1 << 20])
def test_previous_row_and_dense_offsets(spark, width):
    rows = _rows(seed=11, n=300)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    prev = {r.o: (r.prev_v, r.prev_o) for r in keyed_previous(df, ["k"], ["o"], [chunk_of("o", width)], ["v", "o"]).collect()}
    offsets = {r.o: r.offset for r in dense_offsets(df, ["k"], ["o"], [chunk_of("o", width)]).collect()}
    last, count = {}, {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        assert prev[o] == last.get(k, (None, None))
        assert offsets[o] == count.get(k, 0)
        last[k] = (v, o)
        count[k] = count.get(k, 0) + 1
