"""Passages of benchmark items found in training documents, through a positional inverted index.

A benchmark item leaks where ``WINDOW`` consecutive words of it, or all words of a shorter item, stand in a
document in the same order without others between them.  Case (A-Z), punctuation and spacing don't count.

1. The index holds a posting (document, position) for every document word that occurs in any item, and one for
   each document's end.  It is written once; all that follows reads it.
2. Every window of an item is looked up by its two rarest words in the documents, so the long lists of common words
   are never fetched.  A window with a word that no document has is out at once.
3. A posting less its word's place in the item is where the item would begin in the document.  Lists
   adjusted this way are intersected by that beginning.
4. What is left is compared with the postings of all its words, and runs of at least a window's length are hits.

No step pairs documents with items: work follows the postings of rare words.  The item side of each join
is a written table, so Spark broadcasts it only below its size limit and shuffles otherwise.

:func:`near_matches` uses the same index for windows whose words stand close together in any order.

Defined cases: a null text has no words.  An item without words matches nothing.  Rows that share an id are separate
documents.  Items that share an id count as one item with several texts; a hit of an item without an id marks
the words, but isn't counted among the items.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table, staged

WINDOW = 10
#: ASCII characters that are neither digits nor lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text_column: str) -> Column:
    """The words of a text, A-Z lower-cased."""
    text = F.coalesce(text_column, F.lit(""))
    # Lower-casing all letters is faster, and the same for texts that are ASCII throughout.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, SEPARATORS), "")


class Phrases(NamedTuple):
    """Benchmark items as numbered terms."""

    #: ``word`` and ``term``, its number.  The empty word stands for the end of a document.
    terms: DataFrame
    #: One row for each different text: ``item`` (unique), ``item_id``, ``terms`` and ``needed``, the words in a row that make a hit.
    items: DataFrame


def phrases(items: DataFrame, window: int = WINDOW, id_column: str = "item_id", text_column: str = "text") -> Phrases:
    """Number the words of all items, and write items and words as tables."""
    found = items.select(F.col(id_column).cast("string").alias("item_id"), words(text_column).alias("words")).distinct()
    texts = staged(found.where(F.size("words") > 0).select(F.monotonically_increasing_id().alias("item"), "*"), "item_texts")
    ends = texts.sparkSession.range(1).select(F.lit("").alias("word"))
    distinct = texts.select(F.explode("words").alias("word")).distinct().unionAll(ends)
    terms = staged(distinct.select("word", F.monotonically_increasing_id().alias("term")), "terms")
    numbered = (
        texts.select("item", "item_id", F.posexplode("words").alias("at", "word"))
        .join(terms, "word")
        .groupBy("item", "item_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", "term"))).getField("term").alias("terms"))
    )
    return Phrases(terms, staged(numbered.withColumn("needed", F.least(F.size("terms"), F.lit(window))), "items"))


def token_postings(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index: ``id``, ``n_words``, ``first``, ``position`` and ``term`` of every document word that is a term.

    All words of all documents are numbered through, and ``first`` is the number of the document's first, so it tells
    documents apart.  Each document ends with a posting of the empty word, so no phrase reaches into the next.
    """
    split = docs.select(F.col(id_column).alias("id"), words(text_column).alias("words"))
    placed = split.select("id", F.size("words").alias("n_words"), F.posexplode(F.array_append("words", F.lit(""))).alias("position", "word"))
    numbered = placed.withColumn("first", F.monotonically_increasing_id() - F.col("position"))
    return staged(numbered.join(terms, "word").select("id", "n_words", "first", "position", "term"), "postings")


def ranked_words(postings: DataFrame, items: DataFrame) -> DataFrame:
    """The words of each item's windows by their number of postings: ``item``, ``start``, ``at``, ``term`` and ``rank``.

    Rank 1 is the window's rarest word.  Windows with a word that has no postings are left out.
    """
    counts = staged(postings.groupBy("term").count(), "term_counts")
    placed = items.select("item", "needed", F.size("terms").alias("length"), F.posexplode("terms").alias("at", "term"))
    first = F.greatest(F.col("at") - F.col("needed") + 1, F.lit(0))
    last = F.least("at", F.col("length") - F.col("needed"))
    by_window = Window.partitionBy("item", "start")
    return (
        placed.join(counts, "term", "left")
        .select("item", "at", "term", F.coalesce("count", F.lit(0)).alias("count"), F.explode(F.sequence(first, last)).alias("start"))
        .withColumn("fewest", F.min("count").over(by_window))
        .withColumn("rank", F.row_number().over(by_window.orderBy("count", "at")))
        .where("fewest > 0")
        .select("item", "start", "at", "term", "rank")
    )


def phrase_hits(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Each document word inside an occurrence of a window: ``first``, ``position`` and ``item_id``."""
    sought = staged(ranked_words(postings, items).where("rank <= 2").select("item", "at", "term").distinct(), "sought_words")
    number = F.col("first") + F.col("position")
    likely = (
        postings.join(sought, "term")
        .groupBy("item", (number - F.col("at")).alias("begin"))
        .agg(F.count("*").alias("found"), F.min("at").alias("low"), F.max("at").alias("high"))
    )
    # Any whole window has both of its rarest words, and all others are less than a window away from them.
    low = F.greatest(F.col("low") - F.col("needed") + 1, F.lit(0))
    around = F.slice("terms", low + 1, F.col("high") + F.col("needed") - low)
    compared = staged(
        likely.join(items, "item")
        .where(F.col("found") >= F.least("needed", F.lit(2)))
        .select("item", "begin", "needed", "item_id", (F.col("begin") + low).alias("from"), F.posexplode(around).alias("at", "wanted"))
        .select("item", "begin", "needed", "item_id", "wanted", (F.col("from") + F.col("at")).alias("number")),
        "compared_words",
    )
    # Written as a difference, the terms stay out of the join's key; a single number is looked up faster.
    same = compared.join(postings.withColumn("number", number), "number").where("term - wanted = 0")
    begins = ["item", "begin"]
    run = F.col("number") - F.row_number().over(Window.partitionBy(*begins).orderBy("number"))
    length = F.count("*").over(Window.partitionBy(*begins, "run"))
    return same.withColumn("run", run).withColumn("length", length).where("length >= needed").select("first", "position", "item_id")


def near_matches(postings: DataFrame, items: DataFrame, reach: int = 20) -> DataFrame:
    """Windows whose words all stand within ``reach`` words of their rarest one, in any order.

    One row for each place: ``id`` and ``first`` of the document, ``position`` of the rarest word, ``item_id``, and ``start``,
    the window's first word in the item.
    """
    windows = staged(ranked_words(postings, items), "near_windows")
    needed = windows.select("item", "start", "term").distinct()
    sizes = needed.groupBy("item", "start").agg(F.count("*").alias("terms"))
    centres = postings.join(windows.where("rank = 1").select("item", "start", "term"), "term").select(
        "id", "first", "item", "start", F.col("position").alias("centre")
    )
    zone = F.floor(F.col("centre") / reach)
    wanted = centres.join(needed, ["item", "start"]).withColumn("zone", F.explode(F.array(zone - 1, zone, zone + 1)))
    zoned = postings.select("first", "position", "term", F.floor(F.col("position") / reach).alias("zone"))
    close = wanted.join(zoned, ["first", "term", "zone"]).where(F.abs(F.col("position") - F.col("centre")) <= reach)
    found = close.groupBy("id", "first", "item", "start", "centre").agg(F.count_distinct("term").alias("terms"))
    return (
        found.join(sizes, ["item", "start", "terms"])
        .join(items.select("item", "item_id"), "item")
        .select("id", "first", F.col("centre").alias("position"), "item_id", "start")
    )


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_hit`` (words inside leaked passages) and ``item_ids``, sorted."""
    sought = phrases(benchmark, window)
    postings = token_postings(docs, sought.terms, id_column, text_column)
    leaks = (
        phrase_hits(postings, sought.items)
        .groupBy("first")
        .agg(F.count_distinct("position").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    ends = postings.where(F.col("position") == F.col("n_words"))
    return ends.join(staged(leaks, "leaks"), "first", "left").select(
        F.col("id").alias(id_column),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of the benchmark it holds."""
    marked = mark_leaks(
        corpus_table(spark, tables_dir, "documents", "doc_id", "text"), corpus_table(spark, tables_dir, "benchmark", "item_id", "text")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
