"""Exact deduplication against a plain grouping of the same rows."""

import hashlib
import string
from collections import defaultdict

import pytest

from tallystream.llm.exact_dedup import drop_duplicates, mark_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, digest string, id long"


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", "Same", "sAME", "same ", "É", "é", "x" * 200_000, "X" * 200_000, *(f"text {i % 70}" for i in range(100))]
    return [(i, t, "own", -i) for i, t in enumerate(texts)]


def test_groups_match_a_plain_grouping(spark, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {tuple(r) for r in mark_duplicates(docs).collect()} == expected
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    marked = mark_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in marked if r.kept) == [(0, 0, 2), (1, 1, 3)]
    assert drop_duplicates(docs).count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_duplicates(docs).count() == drop_duplicates(docs).count() == 0
