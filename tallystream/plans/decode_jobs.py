"""Jobs over the landed change topic: decoding, filtering, dead letters and reports.

Each function takes ``(spark, tables_dir)`` and reads ``change_records``.
Identical landed copies (same topic, partition and offset) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import envelope as env
from tallystream.operators import records as rec
from tallystream.plans.inputs import decoded_records, table
from tallystream.sources.store import new_run_dir

DEFAULT_PREFIX = "ledger"
DEFAULT_PARTITIONS = 6

_DECODED = [
    "topic",
    "partition",
    "offset",
    "op",
    "has_after",
    "tx_id",
    "account_id",
    "amount_cents",
    "event_seq",
    "balance_after",
]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.landed_once(env.readable_events(decoded_records(spark, tables_dir)).select(*_DECODED))


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation and after-image fields of every readable record."""
    return _events(spark, tables_dir)


def filter_insert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert and snapshot-read records only."""
    return env.filter_inserts(_with_readable(spark, tables_dir)).select("topic", "partition", "offset", "op")


def _with_readable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.landed_once(
        decoded_records(spark, tables_dir).select(*_DECODED, "readable")
    )


def require_after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert and read records that carry an after image (``{}`` counts)."""
    kept = env.require_after(env.filter_inserts(_with_readable(spark, tables_dir)))
    return kept.select("topic", "partition", "offset", "op")


def extract_facts_nullable(spark: SparkSession, tables_dir: str, source: str = "spark") -> DataFrame:
    """Fact rows from insert and read events; missing or bad values stay NULL."""
    kept = env.require_after(env.filter_inserts(_with_readable(spark, tables_dir)))
    return env.extract_facts(kept, source)


def extract_facts_zero_fill(
    spark: SparkSession, tables_dir: str, source: str = "clickhouse_kafka"
) -> DataFrame:
    """Fact rows from insert and read events; missing text '' and bad numbers 0."""
    kept = env.require_after(env.filter_inserts(_with_readable(spark, tables_dir)))
    return env.extract_facts_zero_fill(kept, source)


def split_dead_letters(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write unreadable records to their own table and return them.

    Each record is checked once (the flagged records are staged), then the
    dead letters go to ``dead_letters`` and every other record, tombstones
    included, to ``records``; the two tables hold every record once.
    """
    root = out_root or new_run_dir(spark, "split_dead_letters")
    flagged = env.dead_letter_flag(env.landed_once(table(spark, tables_dir, "change_records")))
    flagged.write.mode("errorifexists").parquet(f"{root}/_flagged")
    staged = spark.read.parquet(f"{root}/_flagged")
    staged.where(F.col("dead_letter")).select("topic", "partition", "offset", "value").write.mode(
        "errorifexists"
    ).parquet(f"{root}/dead_letters")
    staged.where(~F.col("dead_letter")).drop("dead_letter").write.mode("errorifexists").parquet(f"{root}/records")
    return spark.read.parquet(f"{root}/dead_letters")


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per consumer-facing class."""
    return rec.record_quality_report(decoded_records(spark, tables_dir))


def route_tables(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = DEFAULT_PREFIX,
    allow: tuple[str, ...] = rec.DEFAULT_ALLOW,
) -> DataFrame:
    """Allow-listed records with their topic named from prefix, database and table."""
    return rec.route_tables(decoded_records(spark, tables_dir), prefix, allow)


def partition_by_key(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Every record assigned to a partition by key, with dense offsets."""
    return rec.partition_by_key(table(spark, tables_dir, "change_records"), partitions)


def capture_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact capture-delay quantiles per partition."""
    return rec.capture_lag_report(decoded_records(spark, tables_dir))


def capture_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate capture-delay quantiles per partition."""
    return rec.capture_lag_quantiles_approx(decoded_records(spark, tables_dir))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, accounts and the dominant account per topic partition."""
    return rec.partition_skew_report(table(spark, tables_dir, "change_records"))
