"""End to end: post requests, publish each new line, apply the events to the projection.

One batch runs as one version of a single store holding the writer's state
(ledger lines, running state, rejects), the change topic (records and the
next offset per partition) and the read model (projection, processed set).
Each step reads back what the previous step wrote for the version, which
cuts the lineage between steps, and the version's marker is written last,
so every output of the batch commits together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import envelope as env
from tallystream.operators import posting, requests
from tallystream.operators import projection as proj
from tallystream.plans.inputs import table
from tallystream.plans.posting_jobs import LINE_COLUMNS
from tallystream.plans.projection_jobs import PROJECTION_COLUMNS
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import table_path
from tallystream.streaming.capture import number_records

DEFAULT_PARTITIONS = 6
DEFAULT_TOPIC = "ledger.ledger_db.ledger_transaction"


def init_store(
    spark: SparkSession,
    root: str,
    running: str,
    projection: str,
    processed: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> VersionedStore:
    """A store that starts from the Parquet tables at the given paths, without copying them."""
    store = VersionedStore(spark, root)
    if store.is_committed(0):
        return store
    lines = spark.createDataFrame(
        [],
        "request_id bigint, id bigint, account_id string, tx_id string, amount_cents bigint, "
        "event_seq bigint, balance_after bigint, created_at timestamp",
    )
    rejects = spark.createDataFrame(
        [], "request_id bigint, received_at timestamp, account_id string, amount_cents bigint, reject_reason string"
    )
    records = spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string")
    offsets = spark.range(partitions).select(
        F.col("id").cast("int").alias("partition"), F.lit(0).cast("long").alias("next_offset")
    )
    store.adopt({"running": running, "projection": projection, "processed": processed})
    store.write(0, snapshots={"offsets": offsets}, appends={"ledger": lines, "rejects": rejects, "records": records})
    return store


def post_publish_apply(
    store: VersionedStore,
    raw_requests: DataFrame,
    version: int,
    partitions: int = DEFAULT_PARTITIONS,
    topic: str = DEFAULT_TOPIC,
    at=None,
) -> None:
    """Run one batch end to end as version ``version`` (skipped if already committed)."""
    if store.is_committed(version):
        return
    prev = store.last_committed(before=version)
    running = store.snapshot("running", prev)

    store.write_table(version, "_parsed", requests.parse_post_requests(raw_requests))
    parsed = store.staged("_parsed", version)
    valid = requests.valid_requests(parsed)
    store.write_table(version, "ledger", posting.post_lines(valid, running, at=at))
    store.write_table(version, "rejects", requests.rejected_requests(parsed))
    store.write_table(version, "running", posting.update_running(running, valid))
    lines = store.staged("ledger", version)

    offsets = store.snapshot("offsets", prev)
    store.write_table(version, "records", number_records(lines, offsets, partitions, topic))
    records = store.staged("records", version)
    advanced = (
        records.groupBy("partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
        .unionByName(offsets.select("partition", "next_offset"))
        .groupBy("partition")
        .agg(F.max("next_offset").alias("next_offset"))
    )
    store.write_table(version, "offsets", advanced)

    as_records = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
    )
    deliveries = env.deliveries(env.decode_records(as_records))
    store.write_table(version, "_fresh", proj.fresh_deliveries(deliveries, store.appends("processed", prev)))
    fresh = store.staged("_fresh", version)
    # Spellings of one account lie in different partitions; its sequence follows the order of requests.
    latest = proj.latest_per_account(fresh, first_by="event_seq")
    store.write_table(version, "projection", proj.upsert_projection(store.snapshot("projection", prev), latest, at))
    store.write_table(version, "processed", proj.new_processed(fresh, at))
    store.commit(version)


def post_capture_project(spark: SparkSession, tables_dir: str, store_root: str | None = None, at=None) -> DataFrame:
    """Post all requests, publish the new lines and apply them; return the final projection."""
    store = init_store(
        spark,
        store_root or new_run_dir(spark, "post_capture_project"),
        *(table_path(tables_dir, name) for name in ("account_running", "account_projection", "processed_ids")),
    )
    version = (store.last_committed() or 0) + 1
    post_publish_apply(store, table(spark, tables_dir, "post_requests"), version, at=at)
    return store.snapshot("projection", version).select(*PROJECTION_COLUMNS)


def posted_lines(store: VersionedStore) -> DataFrame:
    return store.appends("ledger", store.last_committed()).select(*LINE_COLUMNS)
