"""Exact deduplication with two passes over a Bloom filter.

Two texts are equal when they are identical after lower-casing A-Z.  The first
pass hashes every text and builds a Bloom filter of the bits that hashes from
two places set.  A repeated hash has all of its bits in that filter.  The second
pass tests every row: only rows that may be repeated are shuffled and grouped by
their full hash, and all others pass straight through.

The filter has 16 bits a row, up to 32 MB in all, and is the only thing that is
broadcast.  On tables of more than about 17 million rows it fills up, and more
single rows take the shuffled way; the result is the same.

Defined cases: a null text counts as empty.  Of rows that share both text and
id, one is marked as kept.  A row without an id is kept only if no equal text
has an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.staging import corpus_table, staged, utf8

SEGMENTS = 64
BITS_PER_ROW = 16
MAX_SEGMENT_BITS = 1 << 22
HASHES = 4


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased."""
    return pa.array([hashlib.sha256(t.lower()).digest() for t in texts.to_pylist()], pa.binary())


def filter_bits(digests: np.ndarray, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's filter segment, and its bits there (one row of HASHES positions a digest)."""
    first, second = digests[:, 0], digests[:, 1] | np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64)
    bits = ((first >> np.uint64(8))[:, None] + steps * second[:, None]) & np.uint64(segment_bits - 1)
    return (first % np.uint64(SEGMENTS)).astype(np.int32), bits.astype(np.uint32)


def as_words(digests: pa.Array) -> np.ndarray:
    """The first 16 bytes of each digest as two 64-bit numbers."""
    return np.frombuffer(b"".join(d[:16] for d in digests.to_pylist()), np.uint64).reshape(-1, 2)


def repeated_bits(hashed: DataFrame, segment_bits: int) -> list[np.ndarray]:
    """By segment, the packed filter of bits that hashes from two places set."""

    def local_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, counts = np.unique(as_words(batch["digest"]), axis=0, return_counts=True)
            segments, bits = filter_bits(words, segment_bits)
            order = np.argsort(segments, kind="stable")
            ends = np.searchsorted(segments[order], np.arange(SEGMENTS + 1))
            rows = [order[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array(range(SEGMENTS), pa.int32()),
                    "once": [bits[r].tobytes() for r in rows],
                    "again": [bits[r[counts[r] > 1]].tobytes() for r in rows],
                }
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by segment, so one segment's filter is in memory at a time."""

        def packed(segment: int, hits: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"segment": pa.array([segment], pa.int32()), "bits": [np.packbits(hits > 1).tobytes()]}
            )

        current, hits = -1, np.zeros(0, np.uint8)
        for batch in batches:
            for segment, once, again in zip(*(batch[c].to_pylist() for c in ("segment", "once", "again"))):
                if segment != current:
                    if current >= 0:
                        yield packed(current, hits)
                    current, hits = segment, np.zeros(segment_bits, np.uint8)
                bits = np.unique(np.frombuffer(once, np.uint32))
                hits[bits] = np.minimum(hits[bits] + 1, 2)
                hits[np.frombuffer(again, np.uint32)] = 2
        if current >= 0:
            yield packed(current, hits)

    parts = (
        hashed.select("digest")
        .mapInArrow(local_bits, "segment int, once binary, again binary")
        .repartition(SEGMENTS, "segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merged, "segment int, bits binary")
    )
    found = [np.zeros(segment_bits // 8, np.uint8)] * SEGMENTS
    for row in parts.collect():  # at most 32 MB
        found[row.segment] = np.frombuffer(bytes(row.bits), np.uint8)
    return found


def with_repeat_flag(hashed: DataFrame) -> DataFrame:
    """Add ``repeated``: false where no other row has the digest, else nearly always true."""
    rows = max(1, hashed.count())
    segment_bits = min(MAX_SEGMENT_BITS, max(1024, 1 << (BITS_PER_ROW * rows // SEGMENTS).bit_length()))
    shared = hashed.sparkSession.sparkContext.broadcast(np.stack(repeated_bits(hashed, segment_bits)))

    @F.arrow_udf(T.BooleanType())
    def maybe_repeated(digests: pa.Array) -> pa.Array:
        segments, bits = filter_bits(as_words(digests), segment_bits)
        octets = shared.value[segments[:, None], bits >> 3]
        return pa.array(((octets >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=1))

    return hashed.withColumn("repeated", maybe_repeated("digest"))


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    Returns the id, ``keep_id`` (largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text.
    """
    hashed = staged(
        docs.select(
            F.col(id_column).alias("id"),
            text_digest(utf8(text_column)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text_digests",
    )
    flagged = staged(with_repeat_flag(hashed), "flagged_digests")
    alone = flagged.where(~F.col("repeated")).select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    maybe = flagged.where("repeated")
    groups = staged(
        maybe.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")),
        "text_groups",
    )
    grouped = maybe.join(groups, "digest").select(
        "id", "digest", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept")
    )
    return alone.unionAll(grouped).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without repeated texts, in their own columns; the largest id of a group stays."""
    hashed = staged(
        docs.select(F.struct("*").alias("doc"), text_digest(utf8(text_column)).alias("digest")), "digested_documents"
    )
    flagged = with_repeat_flag(hashed)
    alone = flagged.where(~F.col("repeated")).select("doc")
    grouped = (
        flagged.where("repeated")
        .groupBy("digest")
        .agg(F.max_by("doc", F.struct(F.col("doc").getField(id_column))).alias("doc"))
        .select("doc")
    )
    return alone.unionAll(grouped).select("doc.*")


def mark_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and whether it stays."""
    return mark_duplicates(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
