"""The projection maintained continuously from the change stream.

Each micro-batch is decoded into deliveries and applied as one version of
the projection store (see :mod:`tallystream.plans.projection_jobs`):
version ``batch_id + 1`` is written from the last committed version, so
projection and processed set commit together, a retried batch rewrites its
own version, and a batch already committed is skipped when Spark re-runs it
after a restart.  Progress is checkpointed only after the version commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import envelope as env
from tallystream.plans.projection_jobs import apply_batch, init_projection_store
from tallystream.sources.landing import read_change_stream
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import table_path
from tallystream.streaming.facts import land_change_records
from tallystream.streaming.runner import run_stream


def projection_batch_writer(store: VersionedStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        deliveries = env.deliveries(env.decode_records(batch))
        apply_batch(store, deliveries, batch_id + 1)

    return write


def run_projection_stream(
    spark: SparkSession,
    source: str,
    store: VersionedStore,
    checkpoint: str,
    reader: dict | None = None,
    **run,
) -> DataFrame:
    """Apply the change stream at ``source`` to the store; return the final projection.

    ``reader`` goes to :func:`~tallystream.sources.landing.read_change_stream` (a Kafka topic and its
    options), and ``run`` to :func:`~tallystream.streaming.runner.run_stream`.
    """
    run_stream(lambda: read_change_stream(spark, source, **(reader or {})), projection_batch_writer(store), checkpoint, **run)
    return store.snapshot("projection", store.last_committed())


def _run(spark: SparkSession, tables_dir: str, job: str, **kw) -> DataFrame:
    root = new_run_dir(spark, job)
    arrivals = land_change_records(spark, tables_dir, f"{root}/topic")
    store = init_projection_store(
        spark,
        f"{root}/state",
        table_path(tables_dir, "account_projection"),
        table_path(tables_dir, "processed_ids"),
        by_key=True,
    )
    return run_projection_stream(spark, f"{root}/topic", store, f"{root}/checkpoint", arrivals=arrivals, **kw)


def stream_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored projection kept up to date from the change stream."""
    return _run(spark, tables_dir, "stream_projection")


def resume_projection_after_restart(spark: SparkSession, tables_dir: str, stop_at_batch: int = 1) -> DataFrame:
    """The projection stream stopped after committing a batch's state, then restarted."""
    return _run(spark, tables_dir, "resume_projection_after_restart", stop_at_batch=stop_at_batch)
