"""Fill-in-middle texts against plain string slicing, and their exact way back."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystream.llm.fill_in_middle import exchanged, original_text, restored, with_middle_last


def sliced(doc_id, text: str) -> tuple:
    """The rule on strings: cut, mark and join."""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text):
        return "plain", len(units), None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_slicing_and_restores(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc\nd", "ends\n", "é漢🙂\r\nzwei\n🙂", "has <S> inside\nx", "<P", "P>\n<", "\0\n\x0b\x85 "]
    texts += ["\n".join(f"line {i} {k}" for i in range(k)) for k in range(40)] + ["word " * 300_000 + "\nend", "\n" * 1_000_000]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(5, "a\nb\nc\nd", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = with_middle_last(docs)
    assert found.columns == [*docs.columns, "fim"]
    back = F.decode(original_text("fim.output", "fim.form"), "utf-8")
    results = found.select("doc_id", "text", "fim.*", back.alias("back")).collect()
    assert len(results) == len(rows)
    for r in results:
        text = r.text or ""
        assert (r.form, r.units, r.prefix_chars, r.middle_chars, r.output.decode()) == sliced(r.doc_id, text)
        assert r.back == text
    assert {r.form for r in results} == {"plain", "psm", "spm"}
    assert with_middle_last(docs.limit(0)).count() == 0


def test_shares_and_null_ids(spark):
    docs = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("a\nb").alias("text"))
    counts = {r.form: r["count"] for r in with_middle_last(docs, 1, 40, 25).groupBy("fim.form").count().collect()}
    assert abs(counts["plain"] - 1200) < 100 and abs(counts["spm"] - 200) < 60


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 40), st.sampled_from(["psm", "spm"]))
def test_rotations_are_undone(text, a, b, form):
    a, b = sorted((min(a, len(text)), min(b, len(text))))
    if not any(mark in text for mark in (b"<P>", b"<S>", b"<M>")):
        assert restored(exchanged(text, a, b, form), form) == text
