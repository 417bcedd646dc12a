"""Sharding: exact shard sizes, gapless slots, and counts that follow the right law."""

import math

import numpy as np

from tallystream.llm.sharding import communication_matrix, good_drawn, shuffled_shards


def test_every_row_lands_once(spark):
    rows = [(i % 90, None if i % 7 == 0 else "t", i) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot long").repartition(5)
    found = shuffled_shards(df, shards=4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert shuffled_shards(df.limit(0)).count() == 0
    assert shuffled_shards(df.limit(1), shards=3).collect()[0].slot == 0


def test_order_is_mixed(spark):
    found = shuffled_shards(spark.range(4000).repartition(4), shards=2).where("shard = 0").orderBy("slot").collect()
    ids = np.array([r.id for r in found])
    assert abs(np.corrcoef(np.arange(len(ids)), ids)[0, 1]) < 0.1


def test_counts_have_exact_margins_and_the_hypergeometric_mean():
    sizes = [100, 0, 7, 350]
    drawn = np.array([communication_matrix(sizes, 4, seed) for seed in range(300)])
    assert (drawn.sum(axis=2) == sizes).all()
    assert (np.sort(drawn.sum(axis=1)) == [114, 114, 114, 115]).all()
    assert np.allclose(drawn.mean(axis=0)[3], 87.5, atol=1.5)
    variance = 350 * (115 / 457) * (342 / 457) * (107 / 456)
    assert 0.7 < drawn[:, 3, 0].var() / variance < 1.4


def test_counts_follow_the_hypergeometric_law():
    draw = np.random.default_rng(3)
    for good, bad, taken in ((5, 9, 6), (9, 5, 6), (4, 4, 7), (1, 30, 2), (12, 3, 13)):
        found = np.bincount([good_drawn(draw, good, bad, taken) for _ in range(20_000)], minlength=good + 1) / 20_000
        law = [math.comb(good, k) * math.comb(bad, taken - k) / math.comb(good + bad, taken) if k <= taken else 0 for k in range(good + 1)]
        assert np.abs(found - law).max() < 0.015, (good, bad, taken)


def test_spread_beyond_a_billion_rows():
    rows = 600_000_000
    drawn = np.array([communication_matrix([rows] * 4, 2, seed)[:, 0] for seed in range(1500)])
    assert (drawn.sum(axis=1) == 2 * rows).all()
    spread = math.sqrt(rows * 0.25 * 3 * rows / (4 * rows - 1))
    assert np.allclose(drawn.std(axis=0) / spread, 1, atol=0.08)
    assert np.abs(drawn.mean(axis=0) - rows / 2).max() < 4 * spread / math.sqrt(1500)
