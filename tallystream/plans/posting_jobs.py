"""Posting jobs: raw requests and stored running state in, ledger lines out.

Each function takes ``(spark, tables_dir)`` and reads ``post_requests`` and
``account_running`` from that directory.  ``post_transactions`` also
commits its outputs: new lines appended to the ledger, the new running
state and the rejected requests, written as one version of a
:class:`~tallystream.sources.store.VersionedStore` so lines and state land
together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.functions import store_key
from tallystream.operators import posting, reconcile, requests
from tallystream.plans.inputs import table
from tallystream.sources.keyed_state import HASH, KeyedTable, key_hash, with_key_hash
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import table_path

LINE_COLUMNS = [
    "request_id",
    "account_id",
    "tx_id",
    "amount_cents",
    "event_seq",
    "balance_after",
    "created_at",
]
STORED_LINE_COLUMNS = ["id", *LINE_COLUMNS]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_post_requests(table(spark, tables_dir, "post_requests"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.valid_requests(_parsed(spark, tables_dir))


def parse_post_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account, amount and reject reason for every request."""
    return _parsed(spark, tables_dir).select("request_id", "account_id", "amount_cents", "reject_reason")


def request_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of requests per validation outcome."""
    return requests.request_outcomes(_parsed(spark, tables_dir))


def find_repeated_postings(spark: SparkSession, tables_dir: str, within_seconds: int = 60) -> DataFrame:
    """Requests that look like client retries and so move the money again."""
    return requests.repeated_postings(table(spark, tables_dir, "post_requests"), within_seconds)


def stamp_lines(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """tx_id, line id and creation time for every valid request."""
    return posting.stamp_lines(_valid(spark, tables_dir), at=at)


def open_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running state plus accounts first named by valid requests."""
    return posting.open_accounts(table(spark, tables_dir, "account_running"), _valid(spark, tables_dir))


def assign_event_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account sequence numbers for valid requests, continuing the state."""
    return posting.assign_event_seq(_valid(spark, tables_dir), table(spark, tables_dir, "account_running"))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance after each valid request, continuing the stored balance."""
    return posting.running_balance(_valid(spark, tables_dir), table(spark, tables_dir, "account_running"))


def update_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running state advanced by all valid requests."""
    return posting.update_running(table(spark, tables_dir, "account_running"), _valid(spark, tables_dir))


def post_receipts(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The receipt for every posted request."""
    lines = posting.post_lines(_valid(spark, tables_dir), table(spark, tables_dir, "account_running"), at=at)
    return posting.receipts(lines)


def post_batch(
    spark: SparkSession,
    store: VersionedStore,
    raw_requests: DataFrame,
    version: int,
    at=None,
    note: dict | None = None,
) -> None:
    """Post one batch of raw requests on the state of the previous committed version.

    Writes version ``version``: the appended ledger lines and their receipts,
    the rejected requests and the new running state, then its commit marker.  A version
    already committed is skipped, so a retried batch posts nothing twice.
    """
    if store.is_committed(version):
        return
    prev = store.last_committed(before=version)
    # Parse once: the parsed batch is written and read back by every output.
    store.write_table(version, "_parsed", requests.parse_post_requests(raw_requests))
    parsed = store.staged("_parsed", version)
    valid = requests.valid_requests(parsed)
    by_key = "keyed" in store.note(prev)
    if by_key:
        state = KeyedTable(store, "running", "account_id")
        named = valid.groupBy(store_key("account_id")).agg(key_hash("account_id"))
        running = state.lookup(prev, named).drop(HASH)
    else:
        running = store.snapshot("running", prev)
    # Versions this store wrote hold one row per account; only the starting table is checked.
    unique = by_key or prev > 0
    lines = posting.post_lines(valid, running, at=at, unique=unique).select(*STORED_LINE_COLUMNS)
    store.write_table(version, "ledger", lines)
    snapshots = {}
    if by_key:
        changed = posting.update_running(running, valid, unique, changed_with=key_hash("account_id"))
        note = {**(note or {}), "keyed": state.change(version, prev, changed)}
    else:
        snapshots["running"] = posting.update_running(running, valid, unique)
    store.write(
        version,
        snapshots=snapshots,
        appends={
            "receipts": posting.receipts(store.staged("ledger", version)),
            "rejects": requests.rejected_requests(parsed),
        },
        note=note,
    )
    if by_key:
        store.remove_table("_parsed", version)


def init_posting_store(spark: SparkSession, root: str, running: DataFrame | str, by_key: bool = False) -> VersionedStore:
    """A store whose version 0 holds the given running state (a frame, or a table path to adopt) and no lines.

    With ``by_key`` the state is copied and laid out for many small batches, each of which writes only its own accounts.
    """
    store = VersionedStore(spark, root)
    if not store.is_committed(0):
        snapshots, note = {}, None
        if by_key:
            rows = posting.keyed_running(spark.read.parquet(running) if isinstance(running, str) else running).drop("_ak")
            note = {"keyed": KeyedTable(store, "running", "account_id").start(with_key_hash(rows, "account_id"))}
        elif isinstance(running, str):
            store.adopt({"running": running})
        else:
            snapshots["running"] = running
        empty_lines = spark.createDataFrame(
            [],
            "id bigint, request_id bigint, account_id string, tx_id string, amount_cents bigint, "
            "event_seq bigint, balance_after bigint, created_at timestamp",
        )
        empty_rejects = spark.createDataFrame(
            [],
            "request_id bigint, received_at timestamp, account_id string, amount_cents bigint, "
            "reject_reason string",
        )
        store.write(0, snapshots=snapshots, appends={"ledger": empty_lines, "rejects": empty_rejects}, note=note)
    return store


def post_transactions(spark: SparkSession, tables_dir: str, store_root: str | None = None, at=None) -> DataFrame:
    """Post all requests onto the stored running state and return the committed lines."""
    store = init_posting_store(
        spark, store_root or new_run_dir(spark, "post_transactions"), table_path(tables_dir, "account_running")
    )
    version = (store.last_committed() or 0) + 1
    post_batch(spark, store, table(spark, tables_dir, "post_requests"), version, at=at)
    return store.appends("ledger", version, since=version - 1).select(*LINE_COLUMNS)


def account_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account spellings that the store's collation treats as one account."""
    return reconcile.account_key_collisions(
        table(spark, tables_dir, "ledger_lines").select("account_id"),
        table(spark, tables_dir, "account_running").select("account_id"),
        _valid(spark, tables_dir).select("account_id"),
    )


__all__ = [
    "account_key_collisions",
    "assign_event_seq",
    "find_repeated_postings",
    "open_accounts",
    "parse_post_requests",
    "post_batch",
    "post_receipts",
    "post_transactions",
    "request_reject_report",
    "running_balance",
    "stamp_lines",
    "update_running",
]
