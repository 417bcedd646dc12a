"""The corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = lambda: [draw.choice(words) for _ in range(400)]
    rows, labels = [], []
    for i in range(300):
        own = text()
        toxic = i % 5 == 0
        own[5:8] = ["blargh"] * 3 if toxic else own[5:8]
        rows.append((i, " ".join(own), "en", "s", 0))
        labels.append((i, 0, int(toxic)))
    clean = {i for i, _, toxic in labels if not toxic}
    rows += [(1000, rows[1][1].upper(), "en", "s", 0), (1001, rows[2][1] + " end", "en", "s", 0), (1002, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 1000 in found and 1 not in found  # equal but for A-Z: the largest id stays
    assert 1001 not in found or 2 in found
    assert 1002 in found
    assert len(found & clean) >= len(clean) - 6
    assert len(found - clean - {1000, 1001, 1002}) <= 6
