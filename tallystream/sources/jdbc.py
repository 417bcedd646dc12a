"""Relational sources and sinks through Spark's JDBC connector.

Reads split a table into parallel ranges of a numeric column (rows outside
the bounds still land in the first and last range); writes insert in
batches and retry a failed write, which is at least once: rows of a batch
that partly succeeded may repeat, none is lost.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    ranges: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``ranges`` parallel slices of ``column`` between ``lower`` and ``upper``."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=ranges,
        properties=properties or {},
    )


def write_batches(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 50,
    retries: int = 3,
    properties: dict[str, str] | None = None,
    backoff_seconds: float = 0.2,
) -> None:
    """Append ``df`` to ``table`` in JDBC batches of ``batch_size`` rows, retrying failures."""
    attempt = 0
    while True:
        try:
            (
                df.write.format("jdbc")
                .option("url", url)
                .option("dbtable", table)
                .option("batchsize", batch_size)
                .options(**(properties or {}))
                .mode("append")
                .save()
            )
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff_seconds * attempt)
