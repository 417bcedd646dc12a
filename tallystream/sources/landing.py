"""Replaying a stored table as a stream, and reading streams back.

A stream source must deliver each key's records in order (a Kafka topic
does so per partition).  A stored table is therefore landed in pieces, piece
``i`` holding the i-th range of the order column within each group.  Many
tasks write a piece as many files, and the stream reads all that is there
before the next piece is landed, so each piece is one micro-batch and no
order rests on file names or times.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def piece_index(df: DataFrame, order_col: str, pieces: int, group: str | None = None) -> DataFrame:
    """Add ``_piece``: equal-width ranges of ``order_col`` (per ``group``), 0..pieces-1.

    Rows without an order value or group go into the first piece.  The bounds
    of each group are read first, so a group column must have few values, as
    a topic has few partitions.
    """
    kind = df.schema[order_col].dataType
    by = F.col(group) if group else F.lit(0)
    bounds = df.groupBy(by.alias("_by")).agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    known = bounds.where("_by IS NOT NULL AND _lo IS NOT NULL").collect()
    if not known:
        return df.withColumn("_piece", F.lit(0))
    start, end = (
        F.create_map(*[F.lit(v) for row in known for v in (row["_by"], row[name])]).cast(
            T.MapType(df.schema[group].dataType if group else T.IntegerType(), kind)
        )[by]
        for name in ("_lo", "_hi")
    )
    piece = F.floor((F.col(order_col) - start) * F.lit(pieces) / (end - start + 1)).cast("int")
    return df.withColumn("_piece", F.coalesce(piece, F.lit(0)))


def land_in_order(
    df: DataFrame, dest: str, order_col: str, pieces: int = 4, group: str | None = None
) -> Iterator[int]:
    """Append ``df`` to ``dest`` piece by piece, yielding after each so that a stream can read it.

    The table is first written once, divided by piece, so each piece then
    reads only its own rows.
    """
    indexed = piece_index(df, order_col, pieces, group)
    staged_path = f"{dest.rstrip('/')}_staged"
    indexed.write.partitionBy("_piece").parquet(staged_path)
    staged = df.sparkSession.read.schema(indexed.schema).parquet(staged_path)
    for i in range(pieces):
        staged.where(F.col("_piece") == i).drop("_piece").write.mode("append").parquet(dest)
        yield i


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A streaming DataFrame over landed Parquet files; a micro-batch takes every new file."""
    return spark.readStream.schema(schema).parquet(path)


def read_change_stream(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    starting: str = "earliest",
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """The change topic as a stream with Kafka's columns.

    ``source`` is either ``kafka:<bootstrap servers>`` (needs the Kafka
    connector on the classpath) or a folder of landed Parquet files with the
    same columns.  ``kafka_options`` go to the reader as they are;
    ``maxOffsetsPerTrigger`` bounds a micro-batch.
    """
    from tallystream.sources.tables import RECORDS

    if source.startswith("kafka:"):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source[len("kafka:"):])
            .option("subscribe", topic)
            .option("startingOffsets", starting)
        )
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
    return read_file_stream(spark, source, RECORDS)
