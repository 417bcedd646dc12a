"""Token counts by section, from one encoding of the whole document.

A document is encoded once, as it is for training, so the counts of its sections add up to
the document's.  Byte-level tokens tile the text, so the lengths of their bytes give each token's
span.  Token spans are then joined with section spans by position.

A token that crosses a border counts for the section that holds most of its characters, and for the
earlier one if they hold as many.

Very long runs of white space are split off before the tokenizer's pattern sees them, as it would run out of
memory on them.  The tokens are the same.

Defined cases: a null or empty text has one empty section with no tokens.  A character that is split between tokens
belongs to the token that begins it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as ``\s`` in that pattern has it, in runs too long for it.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@cache
def token_ranks(ranks_path: str) -> dict[bytes, int]:
    with open(ranks_path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoder(ranks_path: str):
    """The encoding of a rank file, and the byte length of each token."""
    import tiktoken

    ranks = token_ranks(ranks_path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


@cache
def unsplit_encoder(ranks_path: str):
    """The encoding of a rank file for a text that is merged as one piece."""
    import tiktoken

    return tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=token_ranks(ranks_path), special_tokens={})


def token_ids(text: str, ranks_path: str) -> list[int]:
    """The text's token ids.  A run of white space is one piece, but for its last character if a word follows."""
    encoding, _ = encoder(ranks_path)
    ids, start = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start : run.start()])
        ids += unsplit_encoder(ranks_path).encode_ordinary(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def token_ends(text: str, ranks_path: str) -> np.ndarray:
    """Where each token of a text ends, in characters."""
    ends = np.cumsum(encoder(ranks_path)[1][token_ids(text, ranks_path)])
    if text.isascii():
        return ends
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    return np.cumsum(begins)[ends - 1]


def line_ends(text: str) -> np.ndarray:
    """Where each line of a text ends, its line break included."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return ends


def tokens_by_section(token_end: np.ndarray, section_end: np.ndarray) -> np.ndarray:
    """How many tokens each section gets.  Both tile the same text, in order."""
    counts = np.zeros(len(section_end), np.int64)
    if not len(token_end):
        return counts
    token_start = np.concatenate(([0], token_end[:-1]))
    first = np.searchsorted(section_end, token_start, "right").clip(max=len(section_end) - 1)
    last = np.searchsorted(section_end, np.maximum(token_end, token_start + 1), "left").clip(max=len(section_end) - 1)
    owner = first.copy()
    for at in np.flatnonzero(first < last):
        inside = np.arange(first[at], last[at] + 1)
        starts = np.where(inside > 0, section_end[inside - 1], 0)
        shared = np.minimum(section_end[inside], token_end[at]) - np.maximum(starts, token_start[at])
        owner[at] = inside[np.argmax(shared)]
    np.add.at(counts, owner, 1)
    return counts


def section_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Callable[[str], np.ndarray] = line_ends,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per section: the id, ``section`` (from 0), ``start``, ``end`` and ``tokens``.

    ``sections`` gives the ends of a text's sections, the last of which is the text's end.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[np.zeros(0, np.int64)] for _ in range(4)]
            for row, text in enumerate(batch["text"].to_pylist()):
                ends = np.asarray(sections(text), np.int64)
                rows.append(np.full(len(ends), row))
                starts = np.concatenate(([0], ends[:-1]))
                found = (np.arange(len(ends)), starts, ends, tokens_by_section(token_ends(text, ranks_path), ends))
                for column, part in zip(columns, found):
                    column.append(part)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(c)) for c in columns)],
                    ["id", "section", "start", "end", "tokens"],
                )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.mapInArrow(count, "id long, section long, start long, end long, tokens long").withColumnRenamed("id", id_column)


def count_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every line of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(corpus_table(spark, tables_dir, "documents", "doc_id", "text"), ranks)
