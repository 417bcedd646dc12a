"""Piece encoding against the SentencePiece library, and exact round trips."""

import os
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallystream.llm import sentence_pieces
from tallystream.llm.sentence_pieces import Pieces, pieces, with_decoded_text, with_piece_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)


def check(texts):
    known = pieces(MODEL)
    for text, ids in zip(texts, known.encode(texts)):
        assert ids.tolist() == LIBRARY.encode(text), repr(text)
        assert known.decode(ids.tolist()) == text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="theraninouTs  .,\n\x00é漢🙂<s>1", max_size=60), min_size=1, max_size=5))
def test_matches_the_library(texts):
    check(texts)


def test_matches_the_library_on_words_and_runs():
    draw = random.Random(8)
    parts = ["the", "ation", "ing", "er", "un", "pre", " ", " ", "  ", "          ", "\n", "ß", "über", "</s>", "=" * 20, "a" * 40]
    check(["".join(draw.choice(parts) for _ in range(60)) for _ in range(300)])


def test_matches_the_library_around_punctuation():
    draw = random.Random(9)
    parts = ["word", "und", "é", "漢", ".", ",", "!!", "»", "…", "’", "s", "7", "½", "\n", "\t", " ", "(", "–", "_", "e.g", "://"]
    check(["".join(draw.choice(parts) for _ in range(40)) for _ in range(500)])


def test_frequent_words_are_encoded_once_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN_WORDS", 5)
    known, learnt = Pieces(MODEL), []
    learn = known.learn
    monkeypatch.setattr(known, "learn", lambda words: (learnt.extend(words), learn(words)))
    for text in ["the and one two", "the and three four", "the and five six"]:
        assert known.encode([text])[0].tolist() == LIBRARY.encode(text)
    assert sorted(learnt) == sorted("▁" + word for word in "the and one two three four five six".split())


def test_pairs_that_share_a_place_keep_their_verdicts(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "PAIR_PLACES", 3)
    known, draw = Pieces(MODEL), random.Random(10)
    for _ in range(20):
        text = " ".join("".join(draw.choices("theraninoué漢", k=12)) for _ in range(30))
        assert known.encode([text])[0].tolist() == LIBRARY.encode(text)


def test_rows_are_decoded_together():
    ids = [LIBRARY.encode("the end 漢"), None, [], LIBRARY.encode("é")]
    rows = pa.array([[5], *ids, ids[0][:-1]], pa.list_(pa.int32()))
    assert pieces(MODEL).decode_all(rows.slice(1)) == ["the end 漢", "", "", "é", "the end \ufffd"]
    assert pieces(MODEL).decode_all(rows.slice(0, 0)) == [] and pieces(MODEL).decode([]) == ""


def test_odd_rows(spark):
    texts = [None, "", " ", "a  b ", "x" * 20_000, "the end " * 20_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = with_decoded_text(with_piece_ids(docs, MODEL), MODEL).collect()
    assert [r.decoded for r in sorted(rows)] == [t or "" for t in texts]
    assert all(r.ids == LIBRARY.encode(r.text or "") for r in rows)
    assert with_piece_ids(docs.limit(0), MODEL).count() == 0
