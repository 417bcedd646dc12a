"""Projection jobs: change deliveries applied to the latest-balance read model.

State lives in a :class:`~tallystream.sources.store.VersionedStore`.  For one
batch on given tables, that is the projection as one snapshot per version and the processed set as append-only
``v=<n>`` partitions.  For many small batches both are laid out by key, and a batch reads
only files that may hold its ids and accounts and writes only what it changes.  Applying a batch reads the last committed version and
writes the next one, so projection and processed set commit together, and a
retried batch rewrites its own version (it reads only processed ids of
earlier versions, so it never mistakes its own events for duplicates).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import commit_time, store_key
from tallystream.operators import projection as proj
from tallystream.operators import reconcile
from tallystream.operators import records as rec
from tallystream.operators.projection import DELIVERY, ORDER
from tallystream.plans.inputs import change_deliveries, raw_deliveries, table
from tallystream.sources.keyed_state import HASH, KeyedTable, key_hash, with_key_hash
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import empty, table_path

PROJECTION_COLUMNS = ["account_id", "balance_cents", "last_event_seq", "last_tx_id", "updated_at"]
DEFAULT_LOOKUP = "ACC-CLEARING-0001 "


def init_projection_store(
    spark: SparkSession, root: str, projection: DataFrame | str, processed: DataFrame | str, by_key: bool = False
) -> VersionedStore:
    """A store whose version 0 holds the given projection and processed set.

    Each may be a DataFrame (copied) or the path of a Parquet table (adopted
    in place, without copying).  With ``by_key`` both are copied and laid out for many small batches.
    """
    store = VersionedStore(spark, root)
    if by_key and not store.is_committed(0):
        projection, processed = (spark.read.parquet(t) if isinstance(t, str) else t for t in (projection, processed))
        accounts = proj.keyed_projection(projection).select(*PROJECTION_COLUMNS)
        store.commit(
            0,
            {
                "keyed": KeyedTable(store, "projection", "account_id").start(with_key_hash(accounts, "account_id"))
                | KeyedTable(store, "processed", "tx_id").start(with_key_hash(processed.select("tx_id", "applied_at"), "tx_id"))
            },
        )
    if not store.is_committed(0):
        links, snapshots, appends = {}, {}, {}
        if isinstance(projection, str):
            links["projection"] = projection
        else:
            snapshots["projection"] = projection.select(*PROJECTION_COLUMNS)
        if isinstance(processed, str):
            links["processed"] = processed
        else:
            appends["processed"] = processed.select("tx_id", "applied_at")
        if links:
            store.adopt(links)
        store.write(0, snapshots=snapshots, appends=appends)
    return store


def apply_batch(store: VersionedStore, deliveries: DataFrame, version: int, at=None) -> None:
    """Apply one batch of deliveries on the previous committed version."""
    if store.is_committed(version):
        return
    prev = store.last_committed(before=version)
    if "keyed" in store.note(prev):
        return apply_small_batch(store, deliveries, version, prev, at)
    processed = store.appends("processed", prev)
    # The batch's kept deliveries feed both outputs, so they are written once and read back.
    store.write_table(version, "_fresh", proj.fresh_deliveries(deliveries, processed))
    fresh = store.staged("_fresh", version)
    # Versions this store wrote are one row per account; only the starting table is checked.
    new_projection = proj.upsert_projection(
        store.snapshot("projection", prev), proj.latest_per_account(fresh), at, unique=prev > 0
    )
    store.write(version, snapshots={"projection": new_projection}, appends={"processed": proj.new_processed(fresh, at)})


def apply_small_batch(store: VersionedStore, deliveries: DataFrame, version: int, prev: int, at=None) -> None:
    """Apply a batch to state that is laid out by key: look up its ids and accounts, and write what changes."""
    processed, projection = KeyedTable(store, "processed", "tx_id"), KeyedTable(store, "projection", "account_id")
    store.write_table(version, "_first", proj.dedupe_tx(deliveries, key_hash("tx_id")).drop("_tk"))
    first = store.staged("_first", version)
    seen = processed.lookup(prev, first).select(F.col(HASH).alias("_seen"), store_key("tx_id").alias("_tk"))
    fresh = first.join(seen, (F.col(HASH) == F.col("_seen")) & (store_key("tx_id") == F.col("_tk")), "left_anti")
    # The kept deliveries are stored as the processed set's new rows, and read back for the projection.
    entries = processed.change(version, prev, fresh.withColumn("applied_at", commit_time(at)))
    latest = proj.latest_per_account(store.staged("processed", version), extra=[key_hash("account_id")])
    known = projection.lookup(prev, latest).drop(HASH)
    changed = proj.upsert_projection(known, latest, at, unique=True, changed_with=[HASH])
    store.commit(version, {"keyed": entries | projection.change(version, prev, changed)})
    store.remove_table("_first", version)


def _start_store(spark: SparkSession, tables_dir: str | None, job: str, store_root: str | None) -> VersionedStore:
    if tables_dir is None:
        projection, processed = empty(spark, "account_projection"), empty(spark, "processed_ids")
    else:
        projection = table_path(tables_dir, "account_projection")
        processed = table_path(tables_dir, "processed_ids")
    return init_projection_store(spark, store_root or new_run_dir(spark, job), projection, processed)


def apply_projection(spark: SparkSession, tables_dir: str, store_root: str | None = None, at=None) -> DataFrame:
    """Apply all change deliveries to the stored projection; return the committed projection."""
    store = _start_store(spark, tables_dir, "apply_projection", store_root)
    version = (store.last_committed() or 0) + 1
    apply_batch(store, raw_deliveries(spark, tables_dir), version, at)
    return store.snapshot("projection", version)


def end_offset_filter(deliveries: DataFrame, end_offsets: dict[int, int] | None) -> DataFrame:
    """Keep deliveries at or below the given end offset of their partition.

    Partitions without an end offset are kept whole.
    """
    for partition, end in (end_offsets or {}).items():
        deliveries = deliveries.where((F.col("partition") != partition) | (F.col("offset") <= end))
    return deliveries


def replay(
    spark: SparkSession,
    tables_dir: str,
    end_offsets: dict[int, int] | None = None,
    store_root: str | None = None,
    at=None,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild projection and processed set from the retained log into empty state."""
    store = _start_store(spark, None, "replay_projection", store_root)
    deliveries = end_offset_filter(raw_deliveries(spark, tables_dir), end_offsets)
    apply_batch(store, deliveries, 1, at)
    return store.snapshot("projection", 1), store.appends("processed", 1)


def replay_projection(spark: SparkSession, tables_dir: str, end_offsets: dict[int, int] | None = None) -> DataFrame:
    """The projection rebuilt from the whole retained log (or up to end offsets)."""
    return replay(spark, tables_dir, end_offsets)[0]


def offset_ranges(deliveries: DataFrame, ranges: int) -> DataFrame:
    """Add ``_range``: k consecutive offset ranges of equal width per partition."""
    bounds = deliveries.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    width = F.col("_hi") - F.col("_lo") + 1
    r = F.floor((F.col("offset") - F.col("_lo")) * F.lit(ranges) / width).cast("int")
    return deliveries.join(bounds, ["topic", "partition"]).withColumn("_range", r).drop("_lo", "_hi")


def projection_in_offset_batches(
    spark: SparkSession, tables_dir: str, ranges: int = 4, store_root: str | None = None, at=None
) -> DataFrame:
    """Apply the log in ``ranges`` successive offset ranges, each on the state the previous one wrote."""
    store = _start_store(spark, tables_dir, "projection_in_offset_batches", store_root)
    staged_root = f"{store.root}/_ranges/{uuid.uuid4().hex}"
    offset_ranges(raw_deliveries(spark, tables_dir), ranges).write.mode("errorifexists").partitionBy(
        "_range"
    ).parquet(staged_root)
    for i in range(ranges):
        batch = spark.read.parquet(staged_root).where(F.col("_range") == i).select(*DELIVERY)
        apply_batch(store, batch, i + 1, at)
    return store.snapshot("projection", ranges)


def classify_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery labelled duplicate, stale, inserted or updated."""
    labelled = proj.classify_deliveries(
        change_deliveries(spark, tables_dir),
        table(spark, tables_dir, "account_projection"),
        table(spark, tables_dir, "processed_ids"),
    )
    return labelled.select("topic", "partition", "offset", "tx_id", "account_id", "event_seq", "outcome")


def stale_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: deliveries, duplicates, stale and applied when replaying the whole log."""
    labelled = proj.classify_deliveries(
        change_deliveries(spark, tables_dir), empty(spark, "account_projection"), empty(spark, "processed_ids")
    )
    outcome = F.col("outcome")
    return (
        labelled.withColumn("_ak", store_key("account_id"))
        .groupBy("_ak")
        .agg(
            F.min_by("account_id", F.struct(*[F.col(c) for c in ORDER])).alias("account_id"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(outcome == "duplicate").alias("duplicates"),
            F.count_if(outcome == "stale").alias("stale"),
            F.count_if(outcome.isin("inserted", "updated")).alias("applied"),
        )
        .drop("_ak")
    )


def drop_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose tx_id no earlier batch handled."""
    kept = proj.drop_processed(change_deliveries(spark, tables_dir), table(spark, tables_dir, "processed_ids"))
    return kept.select("topic", "partition", "offset", "tx_id", "account_id")


def dedupe_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of each tx_id."""
    first = proj.dedupe_tx(raw_deliveries(spark, tables_dir))
    return first.select("topic", "partition", "offset", "tx_id", "account_id", "event_seq", "balance_after")


def latest_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the first-delivered event with the highest sequence."""
    latest = proj.latest_per_account(proj.dedupe_tx(raw_deliveries(spark, tables_dir)))
    return latest.select("topic", "partition", "offset", "account_id", "tx_id", "event_seq", "balance_after")


def upsert_projection(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Each account's latest event merged into the stored projection (no processed-set check)."""
    latest = proj.latest_per_account(proj.dedupe_tx(raw_deliveries(spark, tables_dir)))
    return proj.upsert_projection(table(spark, tables_dir, "account_projection"), latest, at)


def mark_processed(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The processed set plus every kept (applied or stale) tx_id of the batch."""
    processed = table(spark, tables_dir, "processed_ids")
    fresh = proj.fresh_deliveries(raw_deliveries(spark, tables_dir), processed)
    return proj.mark_processed(processed, fresh, at)


def lookup_account(spark: SparkSession, tables_dir: str, account_id: str = DEFAULT_LOOKUP) -> DataFrame:
    """One account's projected state, matched under the store's collation."""
    projection = table(spark, tables_dir, "account_projection")
    return projection.where(store_key("account_id") == store_key(F.lit(account_id))).select(
        *PROJECTION_COLUMNS
    )


def reconcile_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection against the writer's running state, per account."""
    return reconcile.reconcile_projection(table(spark, tables_dir, "account_projection"), table(spark, tables_dir, "account_running"))


def projection_vs_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: how the stored projection compares with the ledger's last line."""
    return reconcile.projection_vs_ledger(
        table(spark, tables_dir, "account_projection"), table(spark, tables_dir, "ledger_lines")
    )


def consumer_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: how far the projection consumer has got."""
    return rec.consumer_progress(
        change_deliveries(spark, tables_dir),
        table(spark, tables_dir, "change_records"),
        table(spark, tables_dir, "processed_ids"),
    )
