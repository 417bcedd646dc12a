"""Packing tokenised documents into training sequences of a fixed length.

Each document becomes its token ids and an end id.  Only documents longer than a
sequence are cut.  The pieces are then packed with *best two-fit*: a sequence is
filled greedily with the longest piece that fits; when nothing fits any more, its
smallest piece gives way to the two unpacked pieces that fill the widened gap best,
if they fill more of it.

Pieces are dealt at random into lots of about 65,536, and each lot is packed by one task.
A lot leaves at most a few sequences part empty, out of thousands.

Defined cases: a null text counts as empty, and an empty text is a piece of one
token, the end id.  Rows that share an id are packed as separate pieces with that
id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.staging import corpus_table, staged

SEQUENCE_TOKENS = 4096
END_ID = 1
LOT_PIECES = 65536
#: Words whose ids a task keeps at most.
KNOWN_WORDS = 700_000
MARK = "<|endoftext|>"


class WordIds(dict):
    """Token ids of words between blanks, as little-endian 32-bit bytes.

    The tokenizer never joins text across a blank, nor letters with a full stop or comma after
    them, so a text's ids are those of its parts in turn.  Unknown words are encoded together.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.mark = self.tokenizer.token_to_id(MARK)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.points = {point: self.ids(point).tobytes() for point in ",."}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn_letters(self, words: list[str]) -> None:
        """Learn words of letters only: each ends with its only end-of-word token."""
        for at in range(0, len(words), 500):
            some = words[at : at + 500]
            ids = self.ids(" ".join(some))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                self.update(zip(some, (part.tobytes() for part in np.split(ids, ends))))
            else:  # a letter whose lower case isn't one letter
                self.update((word, self.ids(word).tobytes()) for word in some)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear()
            new = list(words)
        pointed = [w for w in new if w[-1:] in self.points and w[:-1].isalpha()]
        letters = {w for w in new if w.isalpha()} | {w[:-1] for w in pointed}
        self.learn_letters([w for w in letters if w not in self])
        self.update((w, self[w[:-1]] + self.points[w[-1]]) for w in pointed)
        other = [w for w in new if w not in self]
        plain = [w for w in other if "<|" not in w]
        for at in range(0, len(plain), 500):
            some = plain[at : at + 500]
            ids = self.ids(MARK.join(some))
            for word, part in zip(some, np.split(ids, np.flatnonzero(ids == self.mark))):
                self[word] = part[part != self.mark].tobytes()
        self.update((word, self.ids(word).tobytes()) for word in other if "<|" in word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.__getitem__, words)) for words in split]


@cache
def word_ids(tokenizer_path: str) -> WordIds:
    """One memory of words for each worker process."""
    return WordIds(tokenizer_path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every document: its id, piece number, start, length and ids (little-endian 32-bit)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = word_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        step = 4 * SEQUENCE_TOKENS
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                row, piece, ids = [], [], []
                for i, encoded in enumerate(known.encode(batch["text"].to_pylist())):
                    encoded += end
                    for n, start in enumerate(range(0, len(encoded), step)):
                        row.append(i)
                        piece.append(n)
                        ids.append(encoded[start : start + step])
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"].take(pa.array(row, pa.int64())),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array([SEQUENCE_TOKENS * n for n in piece], pa.int64()),
                        "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.mapInArrow(pieces, "id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset there of each piece."""
    by_length = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[by_length], np.arange(capacity + 2))
    left = np.diff(first)  # unpacked pieces of each length
    #: The longest unpacked length up to each length; 0 if there is none.
    longest = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def change(length: int, by: int) -> None:
        left[length] += by
        if left[length] == (0 if by < 0 else 1):
            after = length + int(np.argmax(left[length + 1 :] > 0)) + 1 if (left[length + 1 :] > 0).any() else capacity + 1
            longest[length:after] = length if by > 0 else longest[length - 1]

    number = 0
    while longest[capacity]:
        chosen, gap = [], capacity
        while best := int(longest[gap]):
            chosen.append(best)
            change(best, -1)
            gap -= best
        smallest = chosen[-1]
        if gap and longest[capacity]:
            room = gap + smallest
            one = np.flatnonzero(left[: room + 1])
            other = longest[room - one]
            # A length with a single piece can't be used twice.
            other = np.where((other == one) & (left[one] < 2), longest[np.maximum(one - 1, 0)], other)
            total = np.where(other > 0, one + other, 0)
            if len(total) and total.max() > smallest:
                at = int(np.argmax(total))
                chosen[-1:] = [int(one[at]), int(other[at])]
                change(chosen[-1], -1)
                change(chosen[-2], -1)
                change(smallest, 1)
        place = 0
        for length in chosen:
            first[length] += 1
            sequence[by_length[first[length] - 1]] = number
            offset[by_length[first[length] - 1]] = place
            place += length
        number += 1
    return sequence, offset


def placed(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a unique ``row`` and a ``length``."""
    lots = max(1, round(pieces.count() / LOT_PIECES))

    def pack(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("row")
        sequence, offset = best_two_fit(lot["length"].to_numpy())
        base = lot["lot"][0].as_py() << 32
        return lot.drop(["lot"]).append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.withColumn("lot", F.pmod(F.xxhash64("row"), F.lit(lots))).groupBy("lot").applyInArrow(pack, schema)


def stored_pieces(docs: DataFrame, tokenizer_path: str, id_column: str, text_column: str) -> DataFrame:
    pieces = tokenised_pieces(docs, tokenizer_path, id_column, text_column)
    return staged(pieces.withColumn("row", F.monotonically_increasing_id()), "token_pieces")


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every piece with its token ids and its place in a training sequence.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset``.
    """
    pieces = stored_pieces(docs, tokenizer_path or default_tokenizer(), id_column, text_column)
    places = placed(pieces.select("row", "length")).drop("length")
    return pieces.join(places, "row").drop("row").withColumnRenamed("id", id_column)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plan_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum in place of its ids."""
    pieces = stored_pieces(corpus_table(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer(), "doc_id", "text")
    narrow = pieces.select(
        "row", F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return placed(narrow).drop("row")
