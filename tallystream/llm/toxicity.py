"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, their stems, word pairs and pairs with one word
skipped, hashed into 2^20 buckets.  FTRL-proximal learning gives every bucket its own
learning rate, and its L1 term keeps the weight of uninformative buckets at exactly zero,
so that the model is a short list of weights that every task can hold.

The model is learned from at most ``MAX_EXAMPLES`` labelled documents, picked by a hash of
their id.  Every document is scored, over its whole text.

Defined cases: a null or empty text has no features and gets the score of the bias alone.
Labels that are null are left out; where labels of one id disagree, the document counts as
toxic.  Without any usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table, staged

BUCKET_BITS = 20
MAX_EXAMPLES = 12_000
PASSES = 3
#: FTRL-proximal: learning rate, its offset, and the strength of L1 and L2.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0
#: Words are also cut to these lengths, so that a word's other forms count as well.
STEM_BYTES = (4, 5, 6)
#: Words whose hashes a task keeps at most.
KNOWN_WORDS = 250_000
#: Odd factors that spread hashes over the buckets.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], np.uint64)

#: ASCII characters other than letters and digits become blanks.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class WordHashes(dict):
    """The hashes of a word and of its stems, as 32-bit bytes; forgets all when full."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = b"".join(crc32(word[:cut]).to_bytes(4, "little") for cut in (None, *STEM_BYTES))
        return found


known_words = WordHashes()


def features(text: bytes) -> np.ndarray:
    """The buckets of a lower-cased text's words, stems, word pairs and skip-grams, repeats included."""
    words = text.translate(WORD_BYTES).split()
    hashes = np.frombuffer(b"".join(map(known_words.__getitem__, words)), np.uint32).reshape(-1, 1 + len(STEM_BYTES))
    kinds = np.arange(1, hashes.shape[1] + 1, dtype=np.uint64)
    alone = (hashes + (kinds << np.uint64(32))) * MIX[0]
    word = hashes[:, 0].astype(np.uint64)
    pairs = (word[:-1] * MIX[1] + word[1:]) * MIX[2]
    skips = (word[:-2] * MIX[2] + word[2:]) * MIX[1]
    return (np.concatenate((alone.ravel(), pairs, skips)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def chance(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -35, 35))))


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight other than zero, and their weights; the last bucket is the bias."""
    bias = 1 << BUCKET_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    lasso = np.full(bias + 1, L1)
    lasso[bias] = 0

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(passes):
        for buckets, label in examples:
            at = np.append(buckets, bias)
            now = weights(at)
            slope = chance(now.sum()) - label
            root = np.sqrt(n[at])
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - root) / ALPHA * now
            n[at] += slope * slope
    found = weights(np.arange(bias + 1))
    kept = np.flatnonzero(found)
    return kept, found[kept]


def learned_weights(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The model as rows (bucket, weight).  ``labels`` has the id and ``toxic`` (0 or 1)."""
    picked = (
        labels.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("labelled"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(MAX_EXAMPLES)
    )

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(t)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["labelled"], batch["toxic"], pa.array(found, pa.binary())], ["id", "toxic", "buckets"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.frombuffer(buckets, np.int32), label)
            for batch in batches
            for buckets, label in zip(batch["buckets"].to_pylist(), batch["toxic"].to_pylist())
        ]
        if rows:
            kept, weights = ftrl(rows)
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights)], ["bucket", "weight"])

    return (
        docs.join(F.broadcast(picked), F.col(id_column) == F.col("labelled"))  # at most MAX_EXAMPLES short rows
        .select(F.col("labelled").cast("long"), "toxic", lowered(text_column).alias("text"))
        .mapInArrow(examples, "id long, toxic int, buckets binary")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("id"), "buckets")
        .mapInArrow(train, "bucket long, weight double")
    )


def lowered(text_column: str) -> Column:
    return F.lower(F.coalesce(F.col(text_column), F.lit(""))).cast("binary")


def with_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", score_column: str = "score"
) -> DataFrame:
    """The documents with a toxicity score from 0 to 1, learned from the labelled ones."""
    narrow = docs.select(id_column, text_column)
    model = staged(learned_weights(narrow, labels.select(id_column, "toxic"), id_column, text_column), "toxicity_weights").collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.array([r.bucket for r in model], np.int64), np.array([r.weight for r in model], np.float64))
    )
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not dense:
            weights = np.zeros((1 << BUCKET_BITS) + 1)
            weights[shared.value[0]] = shared.value[1]
            dense.append(weights)
        weights, found = dense[0], []
        for text in texts.to_pylist():
            buckets = features(text)
            telling = np.unique(buckets[weights[buckets] != 0])
            found.append(chance(weights[telling].sum() + weights[-1]))
        return pa.array(found, pa.float64())

    return docs.withColumn(score_column, score(lowered(text_column)))


def held_out(id_column: str = "doc_id") -> Column:
    """True for a fixed fifth of the ids, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = corpus_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out())
    return with_toxicity(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, in their own columns."""
    scored = with_toxicity(docs, labels.where(~held_out()), score_column="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)
