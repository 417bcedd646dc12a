"""Exact nearest vectors by inner product, accumulated term at a time.

Vectors are blocks of postings: for each dimension (the term), the rows whose component is
not zero and their components.  For each query, every term of the query adds its weighted postings to a
dense array of scores.  The best k of each block are picked by partitioning that array, and
the picks of all blocks are merged.  Nothing is skipped or estimated.

Queries and candidates meet in pairs of blocks of bounded size, so the memory of a task doesn't grow
with either side.

Defined cases: vectors that are null or hold null or non-finite components take no part,
nor do rows without an id.  Rows that share an id count once, with their smallest vector.
Vectors of different lengths are compared on the components that both have.  Scores are exact: sums that may
leave 64 bits are added up as Python integers.  A component outside 64 bits after scaling fails the job, and
so does such a score among the best of a block, as neither can be returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table, staged

SCALE = 1024
TOP = 10
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 8192
LONG_LIMIT = 2.0**63


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) with every component x as floor(1024 x); unusable rows are left out."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(x):
        """``floor`` would turn a larger number into the largest 64-bit integer."""
        product = x.cast("double") * SCALE
        fits = (product >= -LONG_LIMIT) & (product < LONG_LIMIT)
        return F.when(fits, F.floor(product).cast("long")).otherwise(
            F.raise_error(F.concat(F.lit("vector component outside 64 bits after scaling: "), x.cast("string"))).cast("long")
        )

    return (
        vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
        .select(F.col(id_column).cast("long").alias("id"), F.transform(vector_column, scaled).alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row a vector, filled up with zeros to ``width``."""
    rows = vectors.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return matrix


def largest(matrix: np.ndarray) -> float:
    return float(np.abs(matrix.astype(np.float64)).max(initial=0))


def best_of_block(queries: pa.Table, candidates: pa.Table, top: int) -> pa.Table:
    """Each query's ``top`` best candidates of one block; ties go to the smaller id."""
    out: dict[str, list] = {"query_id": [], "id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, candidates))
        ids = candidates["id"].to_numpy()
        asked, offered = (as_matrix(t["vector"], width) for t in (queries, candidates))
        if width * largest(asked) * largest(offered) >= LONG_LIMIT / 2:
            asked, offered = asked.astype(object), offered.astype(object)
        postings = []
        for column in offered.T:
            rows = np.flatnonzero(column)
            postings.append((slice(None), column.copy()) if len(rows) == len(ids) else (rows, column[rows]))
        for query, vector in zip(queries["id"].to_numpy(), asked):
            scores = np.zeros(len(ids), asked.dtype)
            for term in np.flatnonzero(vector):
                rows, weights = postings[term]
                scores[rows] += vector[term] * weights
            others = np.flatnonzero(ids != query)
            mine = scores[others]
            if len(mine) > top:
                least = np.partition(mine, len(mine) - top)[len(mine) - top]
                others = others[mine >= least]
                others = others[np.argsort(-scores[others], kind="stable")][:top]
            out["query_id"] += [query] * len(others)
            out["id"] += ids[others].tolist()
            out["score"] += scores[others].tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})


def nearest(
    vectors: DataFrame, is_query, top: int = TOP, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``top`` best other rows for each row that ``is_query`` picks by ``id``."""
    usable = staged(whole_vectors(vectors, id_column, vector_column), "whole_vectors")
    queries = usable.where(is_query)
    blocks = -(-max(1, usable.count()) // CANDIDATE_BLOCK)
    query_blocks = -(-max(1, queries.count()) // QUERY_BLOCK)

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    pairs = ("block", "query_block")
    found = (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*pairs)
        .cogroup(dealt(usable, "block", blocks, "query_block", query_blocks).groupBy(*pairs))
        .applyInArrow(lambda q, c: best_of_block(q, c, top), "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by exact integer inner product."""
    found = nearest(corpus_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
