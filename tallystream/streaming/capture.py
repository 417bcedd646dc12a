"""Publishing appended ledger lines as keyed insert change records.

Lines are read as a stream in ascending id.  Each micro-batch encodes its
lines as ``c`` records keyed by account, assigns each to a partition by its
key, and numbers them after the last offset already used in that partition
(kept as a small per-partition state table), all written as one version of
a store so a restarted batch publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.capture import SOURCE_DB, SOURCE_TABLE, insert_records, key_partition
from tallystream.operators.scan import chunk_of, keyed_scan
from tallystream.sources.landing import land_in_order, read_file_stream
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import LEDGER, read_table
from tallystream.streaming.runner import run_stream

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def number_records(lines: DataFrame, next_offsets: DataFrame, partitions: int, topic: str) -> DataFrame:
    """Encode lines as insert records with offsets continuing each partition."""
    encoded = insert_records(lines).withColumn("partition", key_partition(F.col("key"), partitions))
    numbered = keyed_scan(
        encoded,
        keys=["partition"],
        order=["id"],
        chunk=[chunk_of(F.greatest(F.col("id"), F.lit(0)))],
        measures={"_n": ("sum", F.lit(1).cast("long"))},
        base=next_offsets.select("partition", "next_offset"),
        base_values={"_n": "next_offset"},
    )
    return numbered.select(
        F.lit(topic).alias("topic"), "partition", (F.col("_n") - 1).alias("offset"), "key", "value"
    )


def capture_batch_writer(store: VersionedStore, partitions: int, topic: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.is_committed(version):
            return
        offsets = store.snapshot("offsets", store.last_committed(before=version))
        store.write_table(version, "records", number_records(batch, offsets, partitions, topic))
        written = store.staged("records", version)
        advanced = (
            written.groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
            .unionByName(offsets.select("partition", "next_offset"))
            .groupBy("partition")
            .agg(F.max("next_offset").alias("next_offset"))
        )
        store.write_table(version, "offsets", advanced)
        store.commit(version)

    return write


def stream_capture(
    spark: SparkSession,
    tables_dir: str,
    partitions: int = 6,
    prefix: str = "ledger",
    pieces: int = 4,
    stop_at_batch: int | None = None,
) -> DataFrame:
    """Appended ledger lines published as keyed insert records, as the stream runs.

    With ``stop_at_batch`` the job is stopped after that batch's write and
    restarted from its checkpoint, which must publish nothing twice.
    """
    root = new_run_dir(spark, "stream_capture")
    arrivals = land_in_order(read_table(spark, tables_dir, "ledger_lines"), f"{root}/lines", "id", pieces)
    store = VersionedStore(spark, f"{root}/state")
    topic = f"{prefix}.{SOURCE_DB}.{SOURCE_TABLE}"
    empty_records = spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string")
    start = spark.range(partitions).select(F.col("id").cast("int").alias("partition"), F.lit(0).cast("long").alias("next_offset"))
    store.write(0, snapshots={"offsets": start}, appends={"records": empty_records})
    run_stream(
        lambda: read_file_stream(spark, f"{root}/lines", LEDGER),
        capture_batch_writer(store, partitions, topic),
        f"{root}/checkpoint",
        arrivals,
        stop_at_batch,
    )
    return store.appends("records", store.last_committed()).select(*RECORD_COLUMNS)
