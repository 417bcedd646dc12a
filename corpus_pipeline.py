"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go first, then exact and near copies, and what is left is packed.  Each stage takes
``(spark, docs, tables_dir)``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.best_fit_packing import pack_documents
from tallystream.llm.exact_dedup import drop_duplicates
from tallystream.llm.simhash import drop_near_duplicates
from tallystream.llm.staging import corpus_table, staged
from tallystream.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from ``labels`` calls toxic."""
    return drop_toxic(docs, corpus_table(spark, tables_dir, "labels", "doc_id", "toxic"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
