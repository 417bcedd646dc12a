"""Table schemas and readers for the ledger, its state and its change topic.

Every table is Parquet, one folder (or file) per table under a tables
directory, named as in :data:`TABLES`.  Reads go through
``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("balance_after", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RUNNING = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("balance_cents", T.LongType()),
        T.StructField("next_seq", T.LongType()),
    ]
)

PROJECTION = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("balance_cents", T.LongType()),
        T.StructField("last_event_seq", T.LongType()),
        T.StructField("last_tx_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PROCESSED = T.StructType(
    [T.StructField("tx_id", T.StringType()), T.StructField("applied_at", T.TimestampType())]
)

RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FACTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("balance_after", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "post_requests": REQUESTS,
    "ledger_lines": LEDGER,
    "ledger_prior": LEDGER,
    "account_running": RUNNING,
    "change_records": RECORDS,
    "account_projection": PROJECTION,
    "processed_ids": PROCESSED,
    "tx_facts": FACTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])
