"""Reading corpus tables, and cutting a job's lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.sources.store import new_run_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one corpus table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    What follows starts from those files, so a lost executor costs only the
    tasks it was running, and nothing above is computed twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str):
    """The UTF-8 bytes of a text column; a null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
