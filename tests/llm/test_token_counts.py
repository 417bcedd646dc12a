"""Token counts by section against a walk over every token."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.llm.token_counts import encoder, line_ends, section_tokens, token_ends, token_ids, tokens_by_section

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def walked(text: str, ends: list[int]) -> list[int]:
    """Give each token to the section that holds most of its characters, the earlier one on a tie."""
    encoding, _ = encoder(RANKS)
    counts, octets = [0] * len(ends), b""
    for token in encoding.encode_ordinary(text):
        start = len(octets.decode(errors="ignore"))
        octets += encoding.decode_single_token_bytes(token)
        # A character that the token begins but doesn't end is its own.
        stop = len((octets + b"\x80" * 3).decode(errors="ignore")) if len(octets.decode(errors="ignore")) == start else len(octets.decode(errors="ignore"))
        shares = [min(b, max(stop, start + 1)) - max(a, start) for a, b in zip([0, *ends], ends)]
        counts[int(np.argmax(shares))] += 1
    return counts


@settings(max_examples=80, deadline=None)
@given(st.text(alphabet="ab \n.\r1", max_size=50), st.lists(st.integers(0, 50), max_size=5))
def test_borders_anywhere(text, cuts):
    ends = sorted({min(c, len(text)) for c in cuts} - {0} | {len(text)})
    assert tokens_by_section(token_ends(text, RANKS), np.array(ends)).tolist() == walked(text, ends)


def test_counts_add_up_and_odd_rows(spark):
    texts = {1: "one\ntwo three\n\nfour", 2: None, 3: "", 4: "é漢\n🙂🙂", 5: "\n", 6: "word " * 50_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, tokens string")
    rows = section_tokens(docs, RANKS).collect()
    encoding, _ = encoder(RANKS)
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert len(own) == (text or "").count("\n") + 1
        assert [r.start for r in own] == [0, *(r.end for r in own[:-1])] and own[-1].end == len(text or "")
        assert sum(r.tokens for r in own) == len(encoding.encode_ordinary(text or ""))
    assert section_tokens(docs.limit(0), RANKS).count() == 0
    assert line_ends("").tolist() == [0]


def test_long_runs_of_blanks():
    encoding, _ = encoder(RANKS)
    for blank in (" ", "\n", "\r\n", " \n", "\u3000"):
        for after in ("", "x", " 1", "'s", "\x1c"):
            text = f"ab{blank * 60_000}{after}{blank * 50_000}c"
            assert token_ids(text, RANKS) == encoding.encode_ordinary(text), (blank, after)
    ends = token_ends(f"a{' ' * 3_000_000}b", RANKS)
    assert ends[-1] == 3_000_002 and tokens_by_section(ends, ends[-1:]).tolist() == [len(ends)]
