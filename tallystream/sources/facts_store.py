"""The append-only fact store.

Facts are never deduplicated: every delivery, redelivery and sink retry is
a row.  Files are clustered by (account_id, event_seq, tx_id): rows are
range-partitioned on the whole cluster key (so a hot account is split over
several files rather than landing in one task) and sorted within each file,
so Parquet min/max statistics let filters on an account skip most files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.facts import FACT_COLUMNS, stamp_ingest_time

CLUSTER_BY = ["account_id", "event_seq", "tx_id"]


def clustered(facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows laid out for the fact store: by account, sorted by the cluster key."""
    by = [F.col(c) for c in CLUSTER_BY]
    spread = facts.repartitionByRange(partitions, *by) if partitions else facts.repartitionByRange(*by)
    return spread.sortWithinPartitions(*CLUSTER_BY)


def append_facts(facts: DataFrame, path: str, at=None, partitions: int | None = None) -> None:
    """Append a batch without deduplicating; a missing ingest time becomes the write time."""
    rows = stamp_ingest_time(facts.select(*FACT_COLUMNS, "ingested_at"), at)
    clustered(rows, partitions).write.mode("append").parquet(path)
