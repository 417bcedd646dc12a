"""Packing: ids as the tokenizer gives them, and sequences without gaps or overlaps."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallystream.llm.best_fit_packing import SEQUENCE_TOKENS, WordIds, best_two_fit, default_tokenizer, pack_documents

# Made-up texts with odd blanks, marks and letters.
ODD = ["", " ", "a\nb  c", "It's the DOG's, isn't it?", "x <|endoftext|> y", "a<|endoftext|>b", "é É ΑΣ ΑΣ. İi z\x1fq\x85r", "漢字かな 12345 !!??", "́ a ́b"]


def test_word_memory_gives_the_ids_of_whole_texts():
    path = default_tokenizer()
    plain = Tokenizer.from_file(path)
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("abÉ '\n\t,.1<|>̈Σ") for _ in range(40)) for _ in range(300)]
    for text, ids in zip(texts, WordIds(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_two_fit_is_valid_and_tight():
    draw = np.random.default_rng(2)
    for capacity, count in ((10, 1), (10, 30), (100, 500), (4096, 3000)):
        lengths = draw.integers(1, capacity + 1, count)
        sequence, offset = best_two_fit(lengths, capacity)
        taken = defaultdict(list)
        for s, o, n in zip(sequence, offset, lengths):
            taken[s].append((o, n))
        for places in taken.values():
            end = 0
            for o, n in sorted(places):
                assert o == end
                end += n
            assert end <= capacity
        assert sorted(taken) == list(range(len(taken)))
    small = draw.integers(1, 1500, 5000)
    assert best_two_fit(small)[0].max() + 1 <= -(-small.sum() // SEQUENCE_TOKENS) + 1


def test_two_pieces_replace_the_smallest():
    # 6 + 3 leaves a gap of 1; 2 + 2 in place of 3 fills it.
    sequence, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.max() + 1 == 2
    assert len({s for s, n in zip(sequence, (6, 3, 2, 2)) if n != 3}) == 1


def test_packed_documents_read_back(spark):
    path = default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = [None, *ODD, "word " * 9000, "word " * 4095, "word " * 4096, "dup", "dup"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(3)
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(pack_documents(docs, path).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) == r.piece * SEQUENCE_TOKENS
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert dict(ids) == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for taken in places.values():
        taken.sort()
        assert [o for o, _ in taken] == [sum(n for _, n in taken[:k]) for k in range(len(taken))]
    assert len(places) == -(-sum(map(len, ids.values())) // SEQUENCE_TOKENS)
    assert pack_documents(docs.limit(0), path).count() == 0
