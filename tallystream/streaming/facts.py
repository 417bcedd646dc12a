"""Streaming fact ingest: the change topic becomes append-only fact rows.

Three ingest paths read the same topic and differ only in how they treat
bad events:

* ``clickhouse_kafka`` — inserts and reads (``c``/``r``); a missing after
  image still gives a row; missing text becomes '' and bad numbers 0; files
  are written clustered by (account_id, event_seq, tx_id);
* ``flink`` — as above but events without an after image are skipped;
* ``spark`` — inserts and reads; missing or bad values stay NULL.

Nothing is deduplicated: a redelivered event at another offset is another
row.  Each micro-batch writes its own ``batch=<id>`` folder (replaced if the
batch is retried), so a restart from the checkpoint adds no row twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators import envelope as env
from tallystream.sources.facts_store import CLUSTER_BY
from tallystream.sources.landing import land_in_order, read_change_stream
from tallystream.sources.store import new_run_dir
from tallystream.sources.tables import read_table
from tallystream.streaming.runner import run_stream, start_stream

FACT_ROW = [
    "topic",
    "partition",
    "offset",
    "source",
    "tx_id",
    "account_id",
    "amount_cents",
    "event_seq",
    "balance_after",
    "ingested_at",
]

PATHS = ("clickhouse_kafka", "flink", "spark")


def facts_from_records(records: DataFrame, path: str, ingested_at) -> DataFrame:
    """Fact rows of one ingest path from raw change records (each landed copy once)."""
    decoded = env.landed_once(env.decode_records(records))
    kept = env.filter_inserts(decoded)
    if path == "flink":
        kept = env.require_after(kept)
    if path == "spark":
        rows = env.extract_facts(kept, "spark")
    else:
        rows = env.extract_facts_zero_fill(kept, path)
    return rows.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp"))


def _now_millis() -> datetime:
    now = datetime.now(timezone.utc)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)


def not_stored(rows: DataFrame, batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Fact rows whose record no earlier micro-batch stored; reads only the batch's range of offsets."""
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    if not batch_id or low is None:
        return rows
    stored = rows.sparkSession.read.schema("topic string, partition int, offset long, batch long").parquet(sink)
    earlier = stored.where((F.col("batch") < batch_id) & F.col("offset").between(low, high)).select(*env.POSITION)
    return rows.join(earlier, env.POSITION, "left_anti")


def fact_batch_writer(path: str, sink: str, once: bool = False):
    """A ``foreachBatch`` function appending one path's facts under ``sink``.

    With ``once`` a record that lands again in a later micro-batch gives no second row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = facts_from_records(batch, path, _now_millis())
        if once:
            rows = not_stored(rows, batch, batch_id, sink)
        if path == "clickhouse_kafka":
            rows = rows.repartitionByRange(*CLUSTER_BY).sortWithinPartitions(*CLUSTER_BY)
        rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def read_facts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*FACT_ROW)


def ingest_facts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    path: str,
    reader: dict | None = None,
    **run,
) -> DataFrame:
    """Run one ingest path over the change stream at ``source`` and return the stored facts.

    ``reader`` goes to :func:`~tallystream.sources.landing.read_change_stream` (a Kafka topic and its
    options), and ``run`` to :func:`~tallystream.streaming.runner.run_stream`.
    """
    if path not in PATHS:
        raise ValueError(f"unknown ingest path {path!r}")
    run_stream(lambda: read_change_stream(spark, source, **(reader or {})), fact_batch_writer(path, sink), checkpoint, **run)
    return read_facts(spark, sink)


def follow_facts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    path: str = "spark",
    reader: dict | None = None,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Start an ingest path that keeps taking what arrives at ``source`` until it is stopped.

    For a Kafka topic, ``source`` is ``kafka:<bootstrap servers>`` and ``reader`` gives ``topic`` and ``starting``.
    """
    stream = read_change_stream(spark, source, **(reader or {}))
    return start_stream(stream, fact_batch_writer(path, sink, once=True), checkpoint, every=every)


def land_change_records(spark: SparkSession, tables_dir: str, dest: str, pieces: int = 4) -> Iterator[int]:
    """Land ``change_records`` in ``dest`` piece by piece (offset ranges per partition)."""
    return land_in_order(read_table(spark, tables_dir, "change_records"), dest, "offset", pieces, "partition")


def _run(spark: SparkSession, tables_dir: str, path: str, stop_at_batch: int | None = None) -> DataFrame:
    root = new_run_dir(spark, f"ingest_{path}")
    arrivals = land_change_records(spark, tables_dir, f"{root}/topic")
    return ingest_facts(
        spark, f"{root}/topic", f"{root}/facts", f"{root}/checkpoint", path, arrivals=arrivals, stop_at_batch=stop_at_batch
    )


def ingest_facts_kafka_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic streamed into zero-filled facts tagged clickhouse_kafka."""
    return _run(spark, tables_dir, "clickhouse_kafka")


def ingest_facts_flink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic streamed into zero-filled facts tagged flink, skipping events without an after image."""
    return _run(spark, tables_dir, "flink")


def ingest_facts_spark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic streamed into facts tagged spark, NULL for missing or bad values."""
    return _run(spark, tables_dir, "spark")


def resume_facts_after_restart(spark: SparkSession, tables_dir: str, stop_at_batch: int = 1) -> DataFrame:
    """The spark ingest path stopped after writing a batch, then restarted from its checkpoint."""
    return _run(spark, tables_dir, "spark", stop_at_batch=stop_at_batch)


def follow_change_topic(spark: SparkSession, tables_dir: str, portions: int = 3) -> DataFrame:
    """Facts from a topic that grows while the job runs; each portion lands once the one before is stored."""
    root = new_run_dir(spark, "follow_change_topic")
    arrivals = land_change_records(spark, tables_dir, f"{root}/topic", portions)
    next(arrivals)
    job = follow_facts(spark, f"{root}/topic", f"{root}/facts", f"{root}/checkpoint", every="1 second")
    try:
        job.processAllAvailable()
        for _ in arrivals:
            job.processAllAvailable()
    finally:
        job.stop()
    return read_facts(spark, f"{root}/facts")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the three ingest paths' facts over the whole topic.

    The topic is scanned and parsed once; each kept record is then fanned out
    to the paths that keep it, with that path's treatment of bad values.
    """
    decoded = env.filter_inserts(env.landed_once(env.decode_records(read_table(spark, tables_dir, "change_records"))))
    at = F.lit(_now_millis()).cast("timestamp")
    fanned = decoded.withColumn("source", F.explode(F.array(*[F.lit(p) for p in PATHS]))).where(
        (F.col("source") != "flink") | F.col("has_after")
    )
    zero = F.col("source") != "spark"
    text = [F.when(zero, F.coalesce(F.col(c), F.lit(""))).otherwise(F.col(c)).alias(c) for c in env.FACT_TEXT]
    numbers = [
        F.when(zero, F.coalesce(F.col(c), F.lit(0).cast("long"))).otherwise(F.col(c)).alias(c)
        for c in env.FACT_NUMBERS
    ]
    return fanned.select("topic", "partition", "offset", "source", *text, *numbers, at.alias("ingested_at"))


def dead_letter_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        dead, _ = env.split_dead_letters(batch)
        dead.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable records quarantined to their own table while the stream runs."""
    root = new_run_dir(spark, "stream_dead_letters")
    arrivals = land_change_records(spark, tables_dir, f"{root}/topic")
    run_stream(
        lambda: read_change_stream(spark, f"{root}/topic"), dead_letter_writer(f"{root}/dead"), f"{root}/checkpoint", arrivals
    )
    return spark.read.parquet(f"{root}/dead").select("topic", "partition", "offset", "value")
