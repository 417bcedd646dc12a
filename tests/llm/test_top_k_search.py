"""Exact search against a full score matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import top_k_search
from tallystream.llm.top_k_search import nearest


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(6)
    vectors = np.where(draw.random((400, 8)) < 0.3, 0, draw.integers(-3, 4, (400, 8)) / 4)
    vectors[10:40] = vectors[10]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    bad = [(400, None, "x"), (410, [None] * 8, "x"), (420, [math.nan] * 8, "x"), (430, [math.inf] * 8, "x"), (None, [1.0] * 8, "x")]
    df = spark.createDataFrame(rows + bad + rows[:5], "vec_id long, embedding array<float>, score string").repartition(4)
    scaled = np.floor(1024 * vectors).astype(int)
    scores = scaled @ scaled.T
    expected = {
        (q, rank + 1, c, int(scores[q, c]))
        for q in range(0, 400, 10)
        for rank, c in enumerate(sorted((c for c in range(400) if c != q), key=lambda c: (-scores[q, c], c))[:10])
    }
    found = nearest(df, F.col("id") % 10 == 0).select("query_id", "rank", "id", "score").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-0.0001])], "vec_id long, embedding array<float>")
    assert [(r.id, r.score) for r in nearest(df, F.col("id") == 0).orderBy("rank").collect()] == [(1, 1024 * 2048), (2, -1024)]
    assert nearest(df.limit(0), F.col("id") == 0).count() == 0
    assert nearest(df.where("vec_id = 0"), F.col("id") == 0).count() == 0


def test_very_large_components(spark):
    rows = [(0, [3e6, 3e6, 1.0]), (1, [3e6, -3e6, 2.0]), (2, [9e5, 9e5, 0.0]), (3, [-1e9, 1e9, -1.0]), (4, [0.5, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    scores = {i: sum(a * b for a, b in zip(whole[0], v)) for i, v in whole.items() if i}
    found = nearest(df, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.id, r.score) for r in found] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))
    for large in ([(5, [1e30])], [(5, [3e12])]):  # a component, or only the score, leaves 64 bits
        with pytest.raises(Exception, match="outside 64 bits|too large|out of bounds|overflow"):
            nearest(df.union(spark.createDataFrame(large, df.schema)), F.col("id") == 0).collect()
