"""SentencePiece encoding by matching all pieces against a suffix array, and decoding.

The words of a batch are concatenated and their suffixes sorted.  A binary search for
every piece gives the range of suffixes that start with it, which is everywhere the piece
occurs.  These occurrences are the edges of a graph over text positions; sorted by position, they are relaxed
from left to right to find each word's segmentation.

The vocabulary is of the byte-pair kind, where the segmentation is the result of merging and not the
cheapest path.  An edge therefore extends a path only if merging its last two pieces as one
text gives these two pieces again.  One path alone meets this everywhere, and it is the result of
merging the whole word.

No piece has a blank after another character, and none joins letters with the punctuation
or digits beside them, so words (blanks and what follows them) and the marks after them are encoded alone.
Which characters never meet in a piece is read from the model.  Characters outside the vocabulary become
one piece for each of their UTF-8 bytes.

Defined cases: a null or empty text has no ids, and decodes to an empty text.  Decoding gives back
every other text exactly, save that U+2581, the mark for a blank, decodes to a blank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table

BLANK = "▁"
#: ASCII characters that aren't letters.
MARKS = frozenset(chr(c) for c in range(128) if not chr(c).isalpha())
#: Words whose ids a task keeps at most, and characters that one suffix array indexes at most (but for a longer word).
KNOWN_WORDS = 500_000
#: Neighbouring pieces whose verdicts a task keeps at most.
KNOWN_PAIRS = 2_000_000
#: Places of the table in which NumPy looks up verdicts first: a prime number, so that pairs spread.
PAIR_PLACES = 2_097_143
INDEXED_CHARS = 500_000
UNKNOWN = -1
NEVER = float("-inf")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece goes on: before blanks, and between marks and all other characters.

    A character that some piece puts beside a mark counts as a mark too.
    """
    beside: dict[str, set[str]] = {}
    for piece in pieces:
        for a, b in zip(piece, piece[1:]):
            if BLANK not in (a, b):
                beside.setdefault(a, set()).add(b)
                beside.setdefault(b, set()).add(a)
    marks, new = set(), set(MARKS)
    while new:
        marks |= new
        new = set().union(*(beside.get(c, ()) for c in new)) - marks
    some = re.escape("".join(sorted(marks)))
    return re.compile(f"{BLANK}*(?:[{some}]+|[^{some}{BLANK}]+)|{BLANK}+")


class Pieces:
    """The pieces of a model file, and the ids of words met so far."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i) for i in usual}
        self.score = {text: model.get_score(i) for i, text in self.text.items()}
        octets = {i: text.replace(BLANK, " ").encode() for i, text in self.text.items()}
        octets |= {i: bytes([octet]) for octet, i in self.bytes.items()}
        self.octets = pa.array([octets.get(i) for i in ids], pa.large_binary())
        self.word = word_pattern(self.score)
        self.longest = max(map(len, self.score))
        self.ids = np.array(usual, np.int64)
        kind = f"<U{self.longest}"
        self.low = np.array([self.text[i] for i in usual], kind)
        self.high = np.array([self.text[i].ljust(self.longest, "\U0010ffff") for i in usual], kind)
        self.lengths = np.array([len(self.text[i]) for i in usual])
        self.adjacent: dict[int, bool] = {}
        self.recent = np.full(PAIR_PLACES, -1)  # twice the pair met last at each place, plus its verdict
        self.history: dict[str, list[tuple[float, str, str]]] = {}
        self.words: dict[str, bytes] = {}

    def merges(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece comes about, best-scored neighbours first.

        For each state, from single characters to the end: the score of the merge that comes next, and
        the first and last part.
        """
        found = self.history.get(piece)
        if found is None:
            parts, found = list(piece), []
            while True:
                scored = [(self.score.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                score, at = max(scored, default=(NEVER, 0))
                found.append((score, parts[0], parts[-1]))
                if score == NEVER:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            self.history[piece] = found
        return found

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of two pieces gives these two pieces again.

        Both are merged side by side, and the better-scored merge comes first, or the left one of
        equals.  They stay apart unless a merge across their border is ever the next.
        """
        left, right = self.merges(a), self.merges(b)
        i = j = 0
        while True:
            (score_a, _, end), (score_b, start, _) = left[i], right[j]
            across = self.score.get(end + start, NEVER)
            if across > score_a and across >= score_b and across != NEVER:
                return False
            if score_a == score_b == NEVER:
                return end == a and start == b
            i, j = (i + 1, j) if score_a >= score_b else (i, j + 1)

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging two pieces as one text gives these two pieces again."""
        pairs = (before + 1 << 32) + after + 1
        place = pairs % PAIR_PLACES
        recent = self.recent[place]
        found = (recent & 1).astype(bool)
        missed = np.flatnonzero(recent >> 1 != pairs)
        if len(missed):
            new, where = np.unique(pairs[missed], return_inverse=True)
            verdicts = np.array([self.verdict(pair) for pair in new.tolist()])
            self.recent[new % PAIR_PLACES] = 2 * new + verdicts
            found[missed] = verdicts[where]
        return found

    def verdict(self, pair: int) -> bool:
        known = self.adjacent.get(pair)
        if known is None:
            if len(self.adjacent) >= KNOWN_PAIRS:
                self.adjacent.clear()
            a, b = (pair >> 32) - 1, (pair & 0xFFFFFFFF) - 1
            known = self.adjacent[pair] = UNKNOWN in (a, b) or self.stay_apart(self.text[a], self.text[b])
        return known

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of every piece."""
        codes = np.frombuffer((text + "\0" * self.longest).encode("utf-32-le"), np.uint32)
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[: len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{self.longest}").ravel()
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        first, last = np.searchsorted(ordered, self.low, "left"), np.searchsorted(ordered, self.high, "right")
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[first[piece] + within], self.lengths[piece], self.ids[piece]

    def learn(self, words: list[str]) -> None:
        """Encode new words together."""
        text = "".join(words)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        word_at = np.repeat(np.arange(len(words)), sizes)
        start, length, piece = self.edges(text)
        word = word_at[start]
        inside = start + length <= ends[word]
        start, length, piece = start[inside], length[inside], piece[inside]
        outside = np.ones(len(text), bool)
        outside[start[length == 1]] = False
        bare = np.flatnonzero(outside)  # characters outside the vocabulary
        start, length = np.concatenate((start, bare)), np.concatenate((length, np.ones(len(bare), np.int64)))
        piece = np.concatenate((piece, np.full(len(bare), UNKNOWN)))
        # Sorted and relaxed by position in the word, all words at once.
        depth = (np.arange(len(text)) - np.repeat(begins, sizes))[start]
        if depth.max() < 1 << 16:
            depth = depth.astype(np.uint16)  # sorts several times faster
        order = np.argsort(depth, kind="stable")
        start, length, piece = start[order], length[order], piece[order]
        cuts = np.concatenate(([0], np.cumsum(np.bincount(depth))))
        reached = np.full(len(text) + 1, -2)  # the last piece of the path to each position of a word
        step = np.zeros(len(text) + 1, np.int64)
        for at in range(len(cuts) - 1):
            begin, long, last = (edges[cuts[at] : cuts[at + 1]] for edges in (start, length, piece))
            if at:
                before = reached[begin]
                some = np.flatnonzero(before != -2)
                some = some[self.may_follow(before[some], last[some])]
                begin, long, last = begin[some], long[some], last[some]
            # A word's last position is the next word's first, which no edge of the next word reads.
            reached[begin + long], step[begin + long] = last, long
        # Back from each word's end, all words at once.
        on_path = np.zeros(len(text) + 1, bool)
        at, start_of = ends, begins
        while len(at):
            on_path[at] = True
            at = at - step[at]
            at, start_of = at[at > start_of], start_of[at > start_of]
        path = np.flatnonzero(on_path)
        found = reached[path].astype("<i4")
        octets = found.tobytes()
        cuts = 4 * np.searchsorted(path, ends, "right")
        with_unknown = set(np.searchsorted(ends, path[found == UNKNOWN]).tolist())
        before = 0
        for i, (word, cut) in enumerate(zip(words, cuts.tolist())):
            self.words[word] = self.with_bytes(word, octets[before:cut]) if i in with_unknown else octets[before:cut]
            before = cut

    def with_bytes(self, word: str, ids: bytes) -> bytes:
        """The ids of a word, with the bytes of each character that is outside the vocabulary."""
        out, at = [], 0
        for i in np.frombuffer(ids, "<i4").tolist():
            out += [i] if i != UNKNOWN else [self.bytes[octet] for octet in word[at].encode()]
            at += 1 if i == UNKNOWN else len(self.text[i])
        return np.array(out, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.word.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        met = set().union(*split)
        new = met.difference(self.words)
        if len(self.words) + len(new) > KNOWN_WORDS:
            self.words = {word: self.words[word] for word in met - new}  # frequent words are among these
        chars, some = 0, []
        for word in new:
            some.append(word)
            chars += len(word)
            if chars >= INDEXED_CHARS:
                self.learn(some)
                chars, some = 0, []
        if some:
            self.learn(some)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0]

    def decode_all(self, rows: pa.ListArray) -> list[str]:
        """The text of each row's ids.  The bytes of all rows' pieces are put together at once, then cut."""
        octets = self.octets.take(rows.flatten())
        if octets.null_count:
            raise ValueError("ids that stand for no text")
        ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        _, offsets, data = octets.buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.concatenate(([0], ends)).astype(np.int64)].tolist()
        view = memoryview(data or b"")
        return [str(view[a:b], "utf-8", "replace")[1:] for a, b in zip(cuts, cuts[1:])]


@cache
def pieces(model_path: str) -> Pieces:
    """One set of pieces for each worker process."""
    return Pieces(model_path)


def with_piece_ids(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """The documents with the piece ids of their texts."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known, found = pieces(model_path), [np.zeros(0, np.int32)]
        for at in range(0, len(texts), 500):
            found += known.encode(texts.slice(at, 500).to_pylist())
        offsets = np.cumsum([len(ids) for ids in found])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))

    return docs.withColumn(ids_column, encode(F.coalesce(text_column, F.lit(""))))


def with_decoded_text(encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """The rows with the text that their piece ids stand for; null ids count as none."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        known, found = pieces(model_path), []
        for at in range(0, len(rows), 200):  # few rows at a time, as their bytes are held twice
            found += known.decode_all(rows.slice(at, 200))
        return pa.array(found, pa.string())

    return encoded.withColumn(text_column, decode(ids_column))


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = with_piece_ids(corpus_table(spark, tables_dir, "documents", "doc_id", "text"), model)
    return with_decoded_text(encoded, model).select("doc_id", "ids", "decoded")
