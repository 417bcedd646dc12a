"""A live copy of the ledger with every version that each line has had.

The stored table holds all changes of each line, in order of commit, with the version that each made and when it held.  A
micro-batch looks up the changes of its own lines, puts the new ones in their places and writes those lines again, so a
change that arrives late corrects the versions around it, however late it is, and other lines are neither read nor written.
A batch is checkpointed only after its version of the table is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.capture import IMAGE
from tallystream.operators.envelope import decode_records
from tallystream.operators.topic_ledger import ledger_changes, line_versions
from tallystream.sources.keyed_state import HASH, KeyedTable
from tallystream.sources.landing import read_change_stream
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import empty
from tallystream.streaming.facts import land_change_records
from tallystream.streaming.runner import run_stream


def _lines(store: VersionedStore) -> KeyedTable:
    return KeyedTable(store, "history", "id", exact=True)


def _changes(records: DataFrame) -> DataFrame:
    found = ledger_changes(decode_records(records)).where("at IS NOT NULL")
    return found.select("id", "at", "deleted", "image", F.xxhash64("id").alias(HASH))


def init_history_store(spark: SparkSession, root: str) -> VersionedStore:
    """A store whose version 0 is an empty history."""
    store = VersionedStore(spark, root)
    if not store.is_committed(0):
        store.commit(0, {"keyed": _lines(store).start(line_versions(_changes(empty(spark, "change_records"))))})
    return store


def history_batch_writer(store: VersionedStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.is_committed(version):
            return
        previous = store.last_committed(before=version)
        store.write_table(version, "_changes", _changes(batch))
        new = store.staged("_changes", version)
        known = _lines(store).lookup(previous, new).select(*new.columns)
        store.commit(version, {"keyed": _lines(store).change(version, previous, line_versions(known.unionByName(new)))})
        store.remove_table("_changes", version)

    return write


def ledger_history(store: VersionedStore) -> DataFrame:
    """Every version of every line, as last committed.  Rows without ``valid_to`` are the ledger as it stands."""
    versions = store.snapshot("history", store.last_committed()).where("version IS NOT NULL")
    return versions.select("id", "version", *[f"image.{c}" for c in IMAGE], "valid_from", "valid_to")


def run_history_stream(
    spark: SparkSession, source: str, store: VersionedStore, checkpoint: str, reader: dict | None = None, **run
) -> DataFrame:
    """Keep the history up to date from the change stream at ``source``; return it.

    ``reader`` goes to :func:`~tallystream.sources.landing.read_change_stream`, and ``run`` to
    :func:`~tallystream.streaming.runner.run_stream`.
    """
    run_stream(lambda: read_change_stream(spark, source, **(reader or {})), history_batch_writer(store), checkpoint, **run)
    return ledger_history(store)


def stream_ledger_history(spark: SparkSession, tables_dir: str, pieces: int = 4, stop_at_batch: int | None = None) -> DataFrame:
    """Every version each ledger line has had and when it held, kept from the change stream."""
    root = new_run_dir(spark, "stream_ledger_history")
    arrivals = land_change_records(spark, tables_dir, f"{root}/topic", pieces)
    store = init_history_store(spark, f"{root}/state")
    return run_history_stream(
        spark, f"{root}/topic", store, f"{root}/checkpoint", arrivals=arrivals, stop_at_batch=stop_at_batch
    )
