"""Leaked benchmark passages against a walk over every window of every document."""

import random
import re

import pytest

from tallystream.llm.decontamination import mark_leaks, near_matches, phrases, token_postings

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def walked(docs, items, window=10):
    """By document: its id, number of words, words hit, and the ids of items found."""
    found = []
    for doc_id, text, *_ in docs:
        doc, hit, ids = split(text), set(), set()
        for item_id, item_text in items:
            item = split(item_text)
            size = min(window, len(item))
            for start in range(len(item) - size + 1) if item else ():
                for at in range(len(doc) - size + 1):
                    if doc[at : at + size] == item[start : start + size]:
                        hit.update(range(at, at + size))
                        ids |= {str(item_id)} - {"None"}
        found.append((doc_id, len(doc), len(hit), sorted(ids)))
    return found


@pytest.fixture(scope="module")
def items():
    draw = random.Random(1)
    texts = [" ".join(draw.choice("the of a red blue É漢 x1".split()) for _ in range(n)) for n in (30, 12, 10, 9, 3)]
    return [*enumerate(texts), (5, "The, of."), (6, None), (7, "..."), (7, texts[2] + " again"), (None, "solo word"), (8, texts[1]), (8, texts[1])]


@pytest.fixture(scope="module")
def docs(items):
    draw = random.Random(2)
    texts = [None, "", " .,", "The", "solo WORD", "é漢", "É漢 É漢"]
    for _ in range(60):
        words = [draw.choice("the of a red blue É漢 x1 other".split()) for _ in range(draw.randrange(40))]
        item = split(draw.choice(items)[1])
        cut = draw.randrange(len(item) + 1)
        at = draw.randrange(len(words) + 1)
        texts.append(draw.choice([" ", ", ", "\n\0"]).join(words[:at] + item[cut // 2 :] + words[at:]))
    # The end of one document and the start of the next make no phrase.
    whole = split(items[1][1])
    texts += [" ".join(whole[:6]), " ".join(whole[6:]), " ".join(["filler"] * 100_000 + whole) + "!"]
    return [(i % 50, t, "own") for i, t in enumerate(texts)]


def test_matches_a_walk_over_all_windows(spark, docs, items):
    table = spark.createDataFrame(docs, "doc_id long, text string, term string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (10, 4):
        found = [tuple(r) for r in mark_leaks(table.coalesce(1), benchmark, window).collect()]
        assert sorted(found) == sorted(walked(docs, items, window))
    assert any(r[2] for r in found) and not all(r[2] for r in found)


def test_empty_tables(spark, docs, items):
    table = spark.createDataFrame(docs[:20], "doc_id long, text string, term string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r.n_hit for r in mark_leaks(table, benchmark.limit(0)).collect()} == {0}
    assert mark_leaks(table.limit(0), benchmark).count() == 0


def test_shuffled_windows_are_near(spark):
    item = "one two three four five"
    texts = ["five x four x three x two x one", "one two three four", "one two three four " + "x " * 30 + "five", item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sought = phrases(spark.createDataFrame([(9, item)], "item_id long, text string"))
    found = near_matches(token_postings(docs, sought.terms), sought.items, reach=8)
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(0, "9"), (3, "9")]


def test_only_sql_functions_on_the_way(spark, docs, items):
    table = spark.createDataFrame(docs[:20], "doc_id long, text string, term string")
    plan = mark_leaks(table, spark.createDataFrame(items, "item_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
