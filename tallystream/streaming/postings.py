"""Posting requests arriving as a stream.

Each micro-batch of raw requests is posted on the running state of the last
committed version and written as version ``batch_id + 1`` (lines and rejects appended, the
running state of the batch's accounts changed) before Spark checkpoints the
batch.  A batch posts in ascending ``request_id``.  A request that an earlier
batch posted or rejected is skipped, so a redelivered request never posts
twice, and one that arrives late is posted when it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.plans.posting_jobs import LINE_COLUMNS, init_posting_store, post_batch
from tallystream.sources.landing import land_in_order, read_file_stream
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import REQUESTS, read_table, table_path
from tallystream.streaming.runner import run_stream


def not_yet_handled(store: VersionedStore, batch: DataFrame, version: int) -> DataFrame:
    """The batch's requests that no version before ``version`` posted or rejected.

    Only handled ids within the batch's own range of ids are read.
    """
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    previous = store.last_committed(before=version)
    if low is None or not previous:
        return batch
    for name in ("ledger", "rejects"):
        handled = store.appends(name, previous).where(F.col("request_id").between(low, high)).select("request_id")
        batch = batch.join(handled, "request_id", "left_anti")
    return batch


def posting_batch_writer(store: VersionedStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not store.is_committed(version):
            post_batch(store.spark, store, not_yet_handled(store, batch, version), version)

    return write


def run_posting_stream(
    spark: SparkSession,
    source: str,
    store: VersionedStore,
    checkpoint: str,
    **run,
) -> DataFrame:
    """Post the request stream at ``source``; return every committed line.

    ``run`` goes to :func:`~tallystream.streaming.runner.run_stream`.
    """
    run_stream(lambda: read_file_stream(spark, source, REQUESTS), posting_batch_writer(store), checkpoint, **run)
    return store.appends("ledger", store.last_committed()).select(*LINE_COLUMNS)


def _run(spark: SparkSession, tables_dir: str, job: str, pieces: int = 4, **kw) -> DataFrame:
    root = new_run_dir(spark, job)
    arrivals = land_in_order(read_table(spark, tables_dir, "post_requests"), f"{root}/requests", "request_id", pieces)
    store = init_posting_store(spark, f"{root}/state", table_path(tables_dir, "account_running"), by_key=True)
    return run_posting_stream(spark, f"{root}/requests", store, f"{root}/checkpoint", arrivals=arrivals, **kw)


def stream_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests posted as they stream in; sequence and balance carried across batches."""
    return _run(spark, tables_dir, "stream_postings")


def resume_postings_after_restart(spark: SparkSession, tables_dir: str, stop_at_batch: int = 1) -> DataFrame:
    """The posting stream stopped after committing a batch, then restarted from its checkpoint."""
    return _run(spark, tables_dir, "resume_postings_after_restart", stop_at_batch=stop_at_batch)
