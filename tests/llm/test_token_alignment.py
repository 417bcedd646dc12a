"""Token alignment against a plain walk over each whole text's own encodings."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.llm import token_alignment
from tallystream.llm.token_alignment import Aligner, align_tokens, aligner, linked_documents, matching_tokens, pair_counts

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Tokens on each side, groups and links of one text."""
    known = aligner(*PATHS)
    if not text:
        return 0, 0, [], []
    a = known.first.encode(" " + text, add_special_tokens=False).ids
    b = known.second.encode(text)
    sides = []
    for ids, octets in ((a, known.first_octets), (b, known.second_octets)):
        if b"".join(octets[i] for i in ids) != (" " + text).encode():
            return 0, 0, [], []
        end, spans = 0, []
        for i in ids:
            spans.append((end, end + len(octets[i]), i))
            end = spans[-1][1]
        sides.append(spans)
    links, first = [], 0
    for start, end, i in sides[0]:
        while sides[1][first][1] <= start:
            first += 1
        at = first
        while at < len(sides[1]) and sides[1][at][0] < end:
            links.append((i, sides[1][at][2]))
            at += 1
    groups, parts = [], ([], [])
    both = {end for _, end, _ in sides[0]} & {end for _, end, _ in sides[1]}
    at = 0
    for start, end, i in sides[0]:
        parts[0].append(i)
        if end in both:
            while at < len(sides[1]) and sides[1][at][1] <= end:
                parts[1].append(sides[1][at][2])
                at += 1
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            parts = ([], [])
    return len(a), len(b), groups, links


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab Zé漢🙂\n\t\r.1'▁\0  　\x1c\x85"), max_size=25))
def test_words_line_up_like_whole_texts(text):
    known = aligner(*PATHS)
    counts, groups, links = known.align(known.split([text])[0])
    a, b, expected, pairs = walked(text)
    assert (counts, groups) == ([a, b, len(expected), len(pairs)], ";".join(expected))
    numbers = [int(Aligner.pair_numbers(np.array(i), np.array(j))).to_bytes(8, "little") for i, j in pairs]
    assert sorted(links[i : i + 8] for i in range(0, len(links), 8)) == sorted(numbers)


@pytest.mark.parametrize("spill", [3_000_000, 500])
def test_matches_a_walk_over_all_documents(spark, spill, monkeypatch):
    monkeypatch.setattr(token_alignment, "SPILL_LINKS", spill)
    texts = [None, "", " ", "  ", "ends ", "the ▁ mark", "<|endoftext|> </s>", "the cat sat on the mat " * 300, "x" * 50_000, " " * 200_000, "漢字" * 5000]
    texts += [f"Document {i} tells of überaus {'seltene' if i % 3 else 'häufige'} words\nand of {i * i}." for i in range(60)]
    rows = [(i // 2, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, radix string").repartition(3)
    found = align_tokens(docs, *PATHS, with_groups=True)

    expected = [walked(t) for t in texts]
    counts = Counter(pair for *_, links in expected for pair in set(links))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    want = [
        (doc_id, a, b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", ";".join(groups))
        for (doc_id, *_), (a, b, groups, links) in zip(rows, expected)
    ]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)

    table = matching_tokens(pair_counts(linked_documents(docs, *PATHS))).collect()
    assert {(r.a, r.b): (r.documents, r.best) for r in table} == {p: (n, n == highest[p[0]]) for p, n in counts.items()}
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
    assert [tuple(r)[1:] for r in align_tokens(docs.limit(1).selectExpr("doc_id", "null text"), *PATHS).collect()] == [(0, 0, 0, 0, 0, 0, "")]
