"""A uniform random shuffle of rows into shards of exact size.

Every order of the rows is equally likely, and shard sizes differ by at most one row.  The
number of rows that go from each source partition to each shard is drawn first, from the multivariate
hypergeometric distribution: these are the counts that a full random permutation would
give.  Rows are permuted within their partition, cut by those counts, sent to their shard, and permuted
again there.  Only the counts (partitions x shards) pass through the driver.

The order within a shard is numbered in chunks of about ``CHUNK_ROWS`` rows, so that no task sorts a
whole shard.

Defined cases: rows that are alike are dealt like any others.  Columns named ``shard`` and
``slot`` are replaced.  An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table, staged, utf8

SHARDS = 16
CHUNK_ROWS = 100_000


def log_factorial_ratio(a: int, b: int) -> float:
    """log(a! / b!), without the loss of digits that the difference of two large logarithms has."""
    if min(a, b) < 100_000:
        return math.lgamma(a + 1) - math.lgamma(b + 1)
    return (b + 0.5) * math.log1p((a - b) / b) + (a - b) * (math.log(a) - 1) + (1 / a - 1 / b) / 12


def good_drawn(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items drawn from ``good + bad`` are good: the hypergeometric law at any size.

    If each item were taken on its own with the same chance, and the total happened to be ``taken``,
    this would be the law, too.  So the count of the smaller kind is drawn from the binomial law and
    accepted as often as the other kind would make up the rest, relative to its likeliest count.
    """
    if good > bad:
        return taken - good_drawn(draw, bad, good, taken)
    if not good or not taken or taken == good + bad:
        return min(good, taken)
    chance = taken / (good + bad)
    likeliest = min(bad, int((bad + 1) * chance))
    while True:
        count = int(draw.binomial(good, chance))
        rest = taken - count
        if 0 <= rest <= bad:
            odds = (rest - likeliest) * (math.log(chance) - math.log1p(-chance))
            odds -= log_factorial_ratio(rest, likeliest) + log_factorial_ratio(bad - rest, bad - likeliest)
            if math.log1p(-draw.random()) <= odds:
                return count


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition (row) sends to each shard (column)."""
    total = sum(partition_rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        rest = int(room.sum())
        for shard in range(shards):
            others = rest - int(room[shard])
            count = good_drawn(draw, int(room[shard]), others, rows)
            matrix[i, shard] = count
            rows, rest = rows - count, others
        room -= matrix[i]
    return matrix


def shuffled_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot``, their place in the shard from 0."""
    spark = rows.sparkSession
    lot = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    local = staged(
        rows.select(F.struct("*").alias("row"), lot.alias("lot"))
        .sortWithinPartitions("lot")
        .select("row", F.monotonically_increasing_id().alias("place")),
        "permuted_rows",
    )
    partition = F.shiftright("place", 33)
    sizes = local.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    ends = communication_matrix([r["count"] for r in sizes], shards, seed).cumsum(axis=1).tolist()
    cuts = spark.createDataFrame([(r["partition"], e) for r, e in zip(sizes, ends)], "partition long, ends array<long>")
    chunks = max(1, sum(r["count"] for r in sizes) // (shards * CHUNK_ROWS))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    order = F.xxhash64(F.lit(seed + 1), "place")
    sent = local.join(F.broadcast(cuts), partition == F.col("partition")).select(  # one row for each partition
        "row",
        F.size(F.filter("ends", lambda end: end <= within)).alias("shard"),
        order.alias("order"),
        F.pmod(F.shiftright(order, 8), F.lit(chunks)).alias("chunk"),
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = sent.groupBy("shard", "chunk").count()
    starts = counts.select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = sent.withColumn("at", F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("order")))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return numbered.join(starts, ["shard", "chunk"]).select(*kept, "shard", (F.col("start") + F.col("at") - 1).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, checksum and place in one of 16 shards of equal row counts."""
    text = utf8("text")
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffled_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
