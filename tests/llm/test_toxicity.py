"""Toxicity: accuracy on held-out labels of made-up documents, and odd rows."""

import random

import numpy as np

from tallystream.llm.toxicity import drop_toxic, features, held_out, with_toxicity


def corpus(spark, size=1500):
    """Made-up texts; the made-up words blargh and zonkish, and their other forms, make one toxic."""
    draw = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnrst"]
    docs, labels = [], []
    for i in range(size):
        text, toxic = [draw.choice(words) for _ in range(draw.randint(5, 120))], i % 6 == 0
        for _ in range(3 * toxic):
            text[draw.randrange(len(text))] = draw.choice(["blargh", "Blarghs,", "zonkish"])
        docs.append((i, " ".join(text), 0.5))
        labels.append((i, int(toxic)))
    docs += [(None, "a b", 0.5), (size, None, 0.5), (size + 1, "", 0.5), (size + 2, "la " * 100_000, 0.5), (3, docs[3][1], 0.5)]
    labels += [(None, 1), (size + 2, None), (3, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(spark)
    rows = with_toxicity(docs, labels.where(~held_out()), score_column="found").join(labels, "doc_id").where(held_out()).collect()
    right = [(r.found >= 0.5) == bool(r.toxic) for r in rows if r.toxic is not None]
    assert len(right) > 200 and np.mean(right) > 0.97


def test_odd_rows_get_scores_and_clean_rows_stay(spark):
    docs, labels = corpus(spark, 300)
    scored = with_toxicity(docs, labels)
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()}
    assert len(clean - {r.doc_id for r in kept.collect()}) <= 0.02 * len(clean)


def test_no_labels_or_no_documents(spark):
    docs, labels = corpus(spark, 20)
    assert {r.score for r in with_toxicity(docs, labels.limit(0)).select("score").collect()} == {0.5}
    assert with_toxicity(docs.limit(0), labels).count() == 0


def test_features_count_words_stems_pairs_and_skips():
    assert len(features(b"one two, three")) == 3 * 4 + 2 + 1
    assert len(features(b"")) == 0
    assert set(features(b"threatened")) & set(features(b"threatening"))
