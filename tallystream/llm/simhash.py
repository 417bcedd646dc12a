"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A fingerprint bit is set when over half of a text's shingle hashes set it, so
texts that share most shingles differ in few bits.  Fingerprints within
``max_bits`` of each other are linked, and linked documents form a group.

Searching works on distinct fingerprints.  Their 64 bits are cut into
``max_bits + 1`` bands; two linked fingerprints agree on at least one whole
band, so each band value is a shard that can be searched alone.  A shard of many
fingerprints is cut again by the bits that they don't yet share.  A shard is
searched with a BK-tree: children are keyed by their Hamming distance to the
parent, and only edges within the radius are followed.  All fingerprints of a
shard descend together.  Shards are shuffled, not broadcast, because
their number grows with the corpus.

Groups are the connected components of the links, found by connecting every
node to its smallest neighbour until nothing changes.

Defined cases: a null or empty text has fingerprint zero and is linked like any
other.  Rows without an id get a fingerprint and no group.  Rows that share an id
are told apart by their texts; rows equal in both count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table, staged, utf8

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints in a shard beyond which it is cut again.
CROWD = 10000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text over its word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(starts) - last].tolist(), ends[last:].tolist())],
        np.uint64,
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        octets = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def later_neighbours(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each distinct fingerprint, the later ones at most ``radius`` bits apart, from a BK-tree.

    Each node takes the first fingerprint of its subtree as parent and hands the others
    down by their distance to it.  The searching fingerprints follow the edges that the
    triangle inequality leaves open.  A pair is found from the later fingerprint.
    """
    everyone = np.arange(len(prints))
    below = [(everyone, everyone)]
    while below:
        members, searching = below.pop()
        node = members[0]
        searching = searching[searching > node]
        if not len(searching):
            continue
        distance = np.bitwise_count(prints[searching] ^ prints[node]).astype(np.int16)
        yield int(node), searching[distance <= radius]
        rest = members[1:]
        if not len(rest):
            continue
        edge = np.bitwise_count(prints[rest] ^ prints[node])
        for key in np.unique(edge):
            child = rest[edge == key]
            near = searching[np.abs(distance - np.int16(key)) <= radius]
            if len(near):
                below.append((child, near))


def linked_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct fingerprints at most ``radius`` bits apart."""
    found = [(np.full(len(hits), node), hits) for node, hits in later_neighbours(prints, radius)]
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A tree of links for each connected set in a shard: enough to connect it, never all pairs at once."""
    parent = list(range(len(prints)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for a, hits in later_neighbours(prints, radius):
        for b in hits.tolist():
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                links.append((a, b))
    return links


@lru_cache(None)
def finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` equal cuts of its free bits added, as signed 64-bit numbers."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    masks = [mask % 2**64 | sum(1 << int(bit) for bit in cut) for cut in np.array_split(free, parts)]
    return [m - 2**64 if m >> 63 else m for m in masks]


def shards_of(nodes: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """The nodes once for each shard (mask, value): the fingerprints that have ``value`` in the bits of ``mask``.

    Linked fingerprints of a shard differ in at most ``max_bits`` of its free bits, so with
    these cut into ``max_bits + 1`` they still share a whole cut.
    """
    parts = max_bits + 1

    @F.arrow_udf("array<long>")
    def finer(masks: pa.Array) -> pa.Array:
        return pa.array([finer_masks(mask, parts) for mask in masks.to_pylist()], pa.list_(pa.int64()))

    def cut(rows: DataFrame, masks: Column) -> DataFrame:
        return rows.select("node", "print", F.explode(masks).alias("mask")).withColumn("value", F.expr("print & mask"))

    shards, done = cut(nodes, F.array(*map(F.lit, finer_masks(0, parts)))), None
    while True:
        large = shards.groupBy("mask", "value").count().where((F.col("count") > crowd) & (F.bit_count("mask") <= 64 - parts))
        large = staged(large.select("mask", "value"), "crowded_shards")
        if large.isEmpty():
            return done.unionAll(shards) if done else shards
        small = shards.join(large, ["mask", "value"], "left_anti").select("node", "print", "mask", "value")
        done = done.unionAll(small) if done else small
        shards = staged(cut(shards.join(large, ["mask", "value"], "left_semi"), finer("mask")), "shards")


def shard_links(nodes: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b), a > b, between the ``node`` ids of distinct fingerprints ``print``."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; a shard that a batch cuts is carried into the next."""
        carried: list[np.ndarray] = []

        def links_of(rows: list[np.ndarray]) -> pa.RecordBatch:
            node, prints, mask, value = rows
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1])) + 1
            bounds = np.concatenate(([0], cuts, [len(node)]))
            out = []
            for at in np.flatnonzero(np.diff(bounds) > 1):
                a, b = bounds[at], bounds[at + 1]
                ids = node[a:b].tolist()
                out += [(ids[i], ids[j]) for i, j in spanning_links(prints[a:b].view(np.uint64), max_bits)]
            return pa.RecordBatch.from_pydict(
                {
                    "a": pa.array([max(link) for link in out], pa.int64()),
                    "b": pa.array([min(link) for link in out], pa.int64()),
                }
            )

        for batch in batches:
            rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("node", "print", "mask", "value")]
            if carried:
                rows = [np.concatenate(pair) for pair in zip(carried, rows)]
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[2] != rows[2][-1]) | (rows[3] != rows[3][-1]))
            cut = last[-1] + 1 if len(last) else 0
            carried = [r[cut:] for r in rows]
            yield links_of([r[:cut] for r in rows])
        if carried:
            yield links_of(carried)

    return (
        shards_of(nodes, max_bits, crowd)
        .repartition(parts, "mask", "value")
        .sortWithinPartitions("mask", "value")
        .mapInArrow(search, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has rows (a, b) with a > b.  Each round first ties the larger neighbours of
    every node to its smallest neighbour, then every node and its smaller neighbours.  Both
    steps keep the graph connected, and it ends as stars around the smallest nodes.  The
    minima are written before they are joined, so that a node with very many links is
    combined before the shuffle and split in the join.
    """
    current = staged(links.distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest_neighbours")
        outward = staged(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links"
        )
        lowest = staged(outward.groupBy("a").agg(F.min("b").alias("low")), "lowest_neighbours")
        inward = outward.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = staged(inward.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")


def with_first_of_group(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(id, text_hash, print, first) for each document; ``first`` is the smallest (id, text_hash) of its group."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    text = utf8(text_column)
    prints = staged(
        docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprints(text).alias("print")), "fingerprints"
    )
    nodes = staged(
        prints.where("id is not null").groupBy("print").agg(F.min(F.struct("id", "text_hash")).alias("first")), "distinct_fingerprints"
    )
    grouped = components(shard_links(nodes.select(F.col("print").alias("node"), "print"), max_bits))
    members = staged(
        nodes.join(grouped.withColumnRenamed("node", "print"), "print", "left").select(
            "print", "first", F.coalesce("component", "print").alias("component")
        ),
        "group_members",
    )
    firsts = staged(members.groupBy("component").agg(F.min("first").alias("first")), "first_of_groups")
    labelled = staged(members.select("print", "component").join(firsts, "component").select("print", "first"), "fingerprint_groups")
    return prints.join(labelled, "print", "left")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its fingerprint (16 hex digits) and its group's smallest id."""
    return with_first_of_group(docs, id_column, text_column, shingle_words, max_bits).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("first.id").cast("long")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near copies, in their own columns; the smallest id of a group stays."""
    dropped = staged(
        with_first_of_group(docs, id_column, text_column, SHINGLE_WORDS, MAX_BITS)
        .where("id != first.id or (id = first.id and text_hash != first.text_hash)")
        .select(F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")),
        "near_duplicates",
    )
    same = (F.col(id_column) == dropped["dropped_id"]) & (F.xxhash64(utf8(text_column)) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti")


def group_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
