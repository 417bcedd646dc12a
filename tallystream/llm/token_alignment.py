"""How the tokens of two tokenizers line up, in each document and over the whole corpus.

Both tokenizers cut the same bytes.  Where both end a token, the text is cut into groups, and two tokens are linked where
their byte ranges overlap.  The number of documents that link a pair of ids says how good a match the pair is, for example to
start one model's embeddings from another's.

Pairs are counted outside memory:

1. Each task gathers (pair, document) records, sorts them when ``SPILL_LINKS`` have come together, and writes them as runs that
   zstd compresses, one for each radix of the first tokenizer's id.
2. Runs are sorted by first id, then second.  Each task merges the runs it reads with a heap and emits one count a pair, so a pair
   that is in every document is a few rows.  Spark adds the counts up.
3. Counts go back to the runs, each radix in slices of bounded size.  As all pairs of a first id are
   neighbours, its highest count is found in passing, and each run yields one row a document.

Words repeat, so a task remembers how the words it met line up.  Neither tokenizer joins a blank to a character
before it, nor a full stop or the like to a letter before it, so a text's tokens are those of its words in turn.

Defined cases: a text that is null or empty, or that either tokenizer doesn't give back byte for byte, has no tokens: its
numbers are 0 and its groups the empty text.  Rows that share an id are separate documents.  Special tokens' names inside texts
are plain text.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallystream.llm.staging import corpus_table, staged

BLANK = "▁"
POINTS = ".,;:!?"
#: Words after which a task drops those it hasn't met lately, and characters it encodes together (but for a longer word).
KNOWN_WORDS = 300_000
JOINED_CHARS = 20_000
#: Links that a task gathers before it writes them as runs.
SPILL_LINKS = 3_000_000
SPILL_DOCS = 1 << 22
SLICE_BYTES = 64 << 20
#: An id's last bits are its radix.
RADIX_BITS = 5
RADIXES = 1 << RADIX_BITS
#: Bits of each id in a pair's number: enough for a million tokens.
ID_BITS = 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
RUNS = ["pairs", "sizes", "docs", "times"]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: its own if it can be printed, else the next from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [octet for octet in range(256) if octet not in own]
    return {chr(octet): octet for octet in own} | {chr(256 + i): octet for i, octet in enumerate(rest)}


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text before blanks that no white space precedes, and before points that a word of letters precedes.

    Points that some piece joins to a letter or digit before it don't count.
    """
    joined = {after for piece in pieces for before, after in zip(piece, piece[1:]) if before.isalnum()}
    points = "".join(c for c in POINTS if c not in joined) or " "
    return re.compile(rf" [^\W\d_]++(?=[{points}])|[ {points}][^ ]*(?:(?<=\s) [^ ]*)*")


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class Aligner:
    """Two tokenizers, and how the words met so far line up."""

    def __init__(self, first_path: str, second_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_path)
        self.first.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.first.get_vocab()
        self.first_octets = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_octets[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
        self.second = SentencePieceProcessor(model_file=second_path)
        self.second_octets = [self.piece_octets(i) for i in range(self.second.get_piece_size())]
        if max(len(self.first_octets), len(self.second_octets)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than {1 << ID_BITS} tokens")
        self.first_length = np.array([len(octets) for octets in self.first_octets])
        self.second_length = np.array([len(octets) for octets in self.second_octets])
        self.blank = self.second.piece_to_id(BLANK)
        self.word = word_pattern(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        #: By word: its groups, its links as pair numbers, and how many tokens each side has; None if it isn't given back.
        self.words: dict[str, tuple[str, bytes, int, int] | None] = {}
        self.earlier = self.words

    def piece_octets(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(BLANK, " ").encode()

    def learn(self, words: list[str]) -> None:
        """Align new words, joined to one text."""
        if words[0][0] == " ":
            self.learn_joined(words, "".join(words))
        else:  # a point, which follows a letter in every text
            self.learn_joined([" a", *words], " a" + "".join(words))

    def learn_joined(self, words: list[str], text: str) -> None:
        octets = text.encode()
        first = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # The second tokenizer adds the blank that the first word begins with, but not to an empty text.
        second = self.second.encode(text[1:], num_threads=1) if len(text) > 1 else [self.blank]
        if b"".join(map(self.first_octets.__getitem__, first)) != octets or b"".join(map(self.second_octets.__getitem__, second)) != octets:
            if len(words) == 1 or len(words) == 2 and words[0] == " a":
                self.words[words[-1]] = None
            else:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
            return
        a, b = np.array(first), np.array(second)
        a_end, b_end = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        # The tokens of the second side that overlap each token of the first.
        last = np.searchsorted(b_end, a_end, "left")
        both = b_end[last] == a_end
        low = np.concatenate(([0], (last + both)[:-1]))
        count = last - low + 1
        links_before = np.concatenate(([0], np.cumsum(count)))
        left = np.repeat(a, count)
        right = np.arange(len(left)) + np.repeat(low - links_before[:-1], count)
        links = self.pair_numbers(left, b[right]).tobytes()
        a_cut = np.flatnonzero(both) + 1
        b_cut = last[both] + 1
        a_text, b_text = list(map(str, first)), list(map(str, second))
        groups, i, j = [], 0, 0
        for k, m in zip(a_cut.tolist(), b_cut.tolist()):
            if k - i == m - j == 1:
                groups.append(a_text[i] + "|" + b_text[j])
            else:
                groups.append(",".join(a_text[i:k]) + "|" + ",".join(b_text[j:m]))
            i, j = k, m
        sizes = map(len, words) if text.isascii() else (len(word.encode()) for word in words)
        group = np.searchsorted(a_end[both], np.cumsum(np.fromiter(sizes, np.int64, len(words))), "left")
        i = j = g = n = 0
        for word, h, k, m, link in zip(
            words, (group + 1).tolist(), a_cut[group].tolist(), b_cut[group].tolist(), (8 * links_before[a_cut[group]]).tolist()
        ):
            self.words[word] = ";".join(groups[g:h]), links[n:link], k - i, m - j
            i, j, g, n = k, m, h, link

    @staticmethod
    def pair_numbers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Numbers that sort pairs by radix, then first id, then second."""
        first = (a % RADIXES << ID_BITS - RADIX_BITS) + (a >> RADIX_BITS)
        return (first << ID_BITS) + b

    def split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them known."""
        split = [self.word.findall(" " + text) if text else [] for text in texts]
        if len(self.words) > KNOWN_WORDS:
            self.earlier, self.words = self.words, {}
        new = set().union(*split).difference(self.words)
        again = [word for word in new if word in self.earlier]
        self.words.update(zip(again, map(self.earlier.__getitem__, again)))
        some, chars = [], 0
        for word in new.difference(again):
            if word[-1].isspace():  # only ever a text's last word, so nothing may follow it
                self.learn([word])
                continue
            if some and word[0] != " ":
                some.append(" a")
            some.append(word)
            chars += len(word)
            if chars >= JOINED_CHARS:
                self.learn(some)
                some, chars = [], 0
        if some:
            self.learn(some)
        return split

    def align(self, words: list[str]) -> tuple[list[int], str, bytes]:
        """A text's counts, its groups, and its links as pair numbers."""
        found = list(map(self.words.__getitem__, words))
        if not found or None in found:
            return [0, 0, 0, 0], "", b""
        groups, links, a, b = zip(*found)
        groups, links = ";".join(groups), b"".join(links)
        return [sum(a), sum(b), groups.count(";") + 1, len(links) // 8], groups, links


@cache
def aligner(first_path: str, second_path: str) -> Aligner:
    """One memory of words for each worker process."""
    return Aligner(first_path, second_path)


def sorted_runs(links: list[bytes]) -> Iterator[dict]:
    """The runs of some documents' links, one for each radix.

    A run holds its pairs in order, the number of documents of each, those documents (counted from the first), and how
    often each has the pair.
    """
    counts = [len(part) // 8 for part in links]
    bits = max(1, len(links).bit_length())
    pairs = np.frombuffer(b"".join(links), np.int64)
    # A pair takes 40 bits and a document at most 23.
    records, times = np.unique((pairs << bits) + np.repeat(np.arange(len(links)), counts), return_counts=True)
    pairs, docs = records >> bits, records & (1 << bits) - 1
    borders = np.searchsorted(pairs >> 2 * ID_BITS - RADIX_BITS, np.arange(RADIXES + 1))
    for radix, (i, k) in enumerate(zip(borders, borders[1:])):
        if i < k:
            own, sizes = np.unique(pairs[i:k], return_counts=True)
            columns = np.diff(own, prepend=0), sizes.astype("<u4"), docs[i:k].astype("<u4"), times[i:k].astype("<u4")
            yield {"radix": radix} | dict(zip(RUNS, map(packed, columns)))


def linked_documents(
    docs: DataFrame, first_path: str, second_path: str, id_column: str = "doc_id", text_column: str = "text", with_groups: bool = False
) -> DataFrame:
    """A written table of two kinds of rows.

    Documents: ``row`` (unique), ``id``, the counts, ``groups_sha256``, and ``groups`` itself if asked for.  Runs of links:
    ``row`` of the first document they count from, ``radix``, ``pairs``, ``sizes``, ``docs`` and ``times``.
    """
    schema = T.StructType(
        [T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_column].dataType)]
        + [T.StructField(name, T.LongType()) for name in COUNTS]
        + [T.StructField("groups_sha256", T.StringType()), T.StructField("groups", T.StringType())]
        + [T.StructField("radix", T.IntegerType())]
        + [T.StructField(name, T.BinaryType()) for name in RUNS]
    )
    fields = to_arrow_schema(schema)

    def table(columns: dict) -> pa.RecordBatch:
        size = len(columns["row"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields], schema=fields
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = aligner(first_path, second_path)
        links, size, base = [], 0, 0

        def spill() -> pa.RecordBatch:
            runs = list(sorted_runs(links))
            return table({"row": [base] * len(runs)} | {name: [run[name] for run in runs] for name in (runs[0] if runs else ())})

        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                rows = batch["row"].to_pylist()
                counts, hashes, texts = [], [], []
                for row, words in zip(rows, known.split(batch["text"].to_pylist())):
                    numbers, groups, own = known.align(words)
                    base = base if links else row
                    links.append(own)
                    size += len(own) // 8
                    counts.append(numbers)
                    hashes.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                    texts.append(groups if with_groups else None)
                    if size >= SPILL_LINKS or len(links) >= SPILL_DOCS:
                        yield spill()
                        links, size = [], 0
                yield table({"row": rows, "id": batch["id"], "groups_sha256": hashes, "groups": texts} | dict(zip(COUNTS, zip(*counts))))
        if size:
            yield spill()

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    return staged(texts.mapInArrow(encode, schema), "linked_documents")


def merged_counts(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of some runs of one radix, in order, with their numbers of documents."""

    def by_first_id(run: tuple[bytes, bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        pairs, sizes = np.cumsum(unpacked(run[0], "<i8")), unpacked(run[1], "<u4")
        first, starts = np.unique(pairs >> ID_BITS, return_index=True)
        for a, i, k in zip(first.tolist(), starts.tolist(), [*starts[1:].tolist(), len(pairs)]):
            yield a, pairs[i:k], sizes[i:k]

    for _, parts in groupby(heapq.merge(*map(by_first_id, runs), key=itemgetter(0)), itemgetter(0)):
        _, pairs, sizes = zip(*parts)
        own, where = np.unique(np.concatenate(pairs), return_inverse=True)
        counts = np.zeros(len(own), np.int64)
        np.add.at(counts, where, np.concatenate(sizes))
        yield own, counts


def pair_counts(linked: DataFrame) -> DataFrame:
    """A written table of ``radix``, ``pair`` and ``documents``, how many documents link the pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list] = {}
        for batch in batches:
            for radix, *run in zip(*(batch[name].to_pylist() for name in ("radix", "pairs", "sizes"))):
                runs.setdefault(radix, []).append(run)
        for radix, own in runs.items():
            pairs, counts = map(np.concatenate, zip(*merged_counts(own)))
            yield pa.RecordBatch.from_pydict({"radix": pa.array(np.full(len(pairs), radix, np.int32)), "pair": pairs, "documents": counts})

    partial = linked.where("radix is not null").select("radix", "pairs", "sizes").mapInArrow(count, "radix int, pair long, documents long")
    return staged(partial.groupBy("radix", "pair").agg(F.sum("documents").alias("documents")), "pair_counts")


def link_totals(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """For each document (``row``): ``n_best``, its links with their first id's highest count, and ``count_sum`` over all links."""
    runs = linked.where("radix is not null").select("row", "radix", *RUNS)
    size = runs.agg(F.sum(F.length("docs") + F.length("pairs") + F.length("times"))).first()[0] or 0
    slices = 1 + size // (RADIXES * SLICE_BYTES)

    def total(runs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        pair, documents = counts["pair"].to_numpy()[order], counts["documents"].to_numpy()[order]
        starts = np.unique(pair >> ID_BITS, return_index=True)[1]
        highest = np.repeat(np.maximum.reduceat(documents, starts), np.diff(starts, append=len(pair))) if len(pair) else documents
        found = []
        for base, pairs, sizes, docs, times in zip(*(runs[name] for name in ("row", *RUNS))):
            at = np.searchsorted(pair, np.cumsum(unpacked(pairs.as_py(), "<i8")))
            at = np.repeat(at, unpacked(sizes.as_py(), "<u4"))
            docs, times = unpacked(docs.as_py(), "<u4"), unpacked(times.as_py(), "<u4").astype(np.int64)
            sums = np.zeros((2, int(docs.max()) + 1), np.int64)
            np.add.at(sums[0], docs, times * (documents[at] == highest[at]))
            np.add.at(sums[1], docs, times * documents[at])
            own = np.flatnonzero(sums[1])
            found.append((base.as_py() + own, *sums[:, own]))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("row", "n_best", "count_sum"), columns)))

    sliced = runs.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    everywhere = counts.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    keys = ["radix", "slice"]
    parts = sliced.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInArrow(total, "row long, n_best long, count_sum long")
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def matching_tokens(counts: DataFrame) -> DataFrame:
    """The corpus-wide table of linked ids: ``a``, ``b``, ``documents`` and ``best``, whether no other ``b`` has a higher count."""
    first = F.shiftright("pair", ID_BITS)
    rest = ID_BITS - RADIX_BITS
    a = F.shiftleft(first.bitwiseAND((1 << rest) - 1), RADIX_BITS) + F.shiftright(first, rest)
    b = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    ids = counts.select(a.cast("int").alias("a"), b.cast("int").alias("b"), "documents")
    highest = ids.groupBy("a").agg(F.max("documents").alias("highest"))
    return ids.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def align_tokens(
    docs: DataFrame, first_path: str, second_path: str, id_column: str = "doc_id", text_column: str = "text", with_groups: bool = False
) -> DataFrame:
    """One row per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``first_path`` names a byte-level tokenizer's file, ``second_path`` a piece model.  With ``with_groups``, a column ``groups``
    holds the aligned ids themselves, as ``a1,a2|b1;a3|b2,b3``.
    """
    linked = linked_documents(docs, first_path, second_path, id_column, text_column, with_groups)
    totals = link_totals(linked, pair_counts(linked))
    shown = ["groups_sha256", *(["groups"] if with_groups else [])]
    return linked.where("radix is null").join(totals, "row", "left").select(
        F.col("id").alias(id_column), *COUNTS, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")), *shown
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public vocabularies line up in every document."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(corpus_table(spark, tables_dir, "documents", "doc_id", "text"), *paths)
