"""Capture jobs: ledger table versions become change events and keyed records.

``ledger_prior`` is the table when capture starts and ``ledger_lines`` the
table now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import capture as cap
from tallystream.operators import topic_ledger
from tallystream.operators.envelope import decode_records
from tallystream.plans.inputs import decoded_records, table
from tallystream.sources.store import new_run_dir

DEFAULT_PREFIX = "ledger"
DEFAULT_PARTITIONS = 6


def snapshot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the prior ledger version as a snapshot read event."""
    return cap.snapshot_events(table(spark, tables_dir, "ledger_prior"))


def change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update and delete events between the two ledger versions.

    Only id ranges whose checksums differ are compared row by row.  The list of these is written first, so Spark knows its size.
    """
    versions = [table(spark, tables_dir, name) for name in ("ledger_prior", "ledger_lines")]
    path = new_run_dir(spark, "differing_ranges")
    cap.differing_ranges(*versions).write.parquet(path)
    ranges = spark.read.schema("range bigint").parquet(path)
    return cap.change_events(*(cap.within_ranges(version, ranges) for version in versions))


def encode_envelope(spark: SparkSession, tables_dir: str, wrapped: bool = False) -> DataFrame:
    """The change events serialized to JSON keys and values."""
    return cap.encode_envelope(change_events(spark, tables_dir), wrapped).select("id", "op", "key", "value")


def capture_ledger_changes(
    spark: SparkSession,
    tables_dir: str,
    partitions: int = DEFAULT_PARTITIONS,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Keyed change records: a snapshot at capture start, then every change since."""
    path = new_run_dir(spark, "ledger_changes")
    change_events(spark, tables_dir).write.parquet(path)  # numbering the records reads them twice
    versions = [table(spark, tables_dir, name) for name in ("ledger_prior", "ledger_lines")]
    return cap.capture_changes(*versions, partitions, prefix, changes=spark.read.parquet(path))


def rebuild_ledger_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rebuilt from its change topic, compared line by line with ledger_lines."""
    rebuilt = cap.rebuild_table(decoded_records(spark, tables_dir))
    return cap.compare_tables(rebuilt, table(spark, tables_dir, "ledger_lines"))


def rebuild_ledger_as_of(
    spark: SparkSession, tables_dir: str, end_offsets: dict[tuple[str, int], int] | None = None
) -> DataFrame:
    """The ledger as its change topic had it at the given end offset of each (topic, partition)."""
    records = topic_ledger.up_to_offsets(table(spark, tables_dir, "change_records"), end_offsets)
    return topic_ledger.rebuild_ledger(decode_records(records))


def republish_lost_changes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write records for every ledger change the topic lost or damaged, and return the changes.

    The records go to ``records`` under ``out_root``, ready to be appended to the topic.
    """
    root = out_root or new_run_dir(spark, "republish_lost_changes")
    latest = topic_ledger.latest_changes(decoded_records(spark, tables_dir))
    latest.write.parquet(f"{root}/_latest")
    lost = topic_ledger.lost_changes(spark.read.parquet(f"{root}/_latest"), table(spark, tables_dir, "ledger_lines"))
    lost.write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    topic_ledger.repair_records(changes, table(spark, tables_dir, "change_records")).write.parquet(f"{root}/records")
    return changes.drop("commit_ms")
