"""Posting: valid requests become immutable ledger lines.

Rule, per account in ascending ``request_id``: an account absent from the
running state starts at balance 0 and sequence 0; a line's ``event_seq``
is the account's previous one plus 1 and its ``balance_after`` the previous
balance plus the amount.  Zero, negative and overdrawing amounts post; a
64-bit overflow fails the job (ANSI arithmetic).  Accounts match under the
store's collation (case, accents and trailing spaces ignored) while every
line keeps the id as it was sent.

Sequence and balance come from one skew-safe keyed scan
(:func:`tallystream.operators.scan.keyed_scan`) seeded with the stored
state, so a hot account is split across tasks and the requests shuffle once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions import checked_long, commit_time, store_key, tx_id_for_request
from tallystream.operators.scan import DEFAULT_CHUNK_WIDTH, chunk_of, keyed_scan

_AK = "_ak"


def keyed_running(running: DataFrame, unique: bool = False) -> DataFrame:
    """Running state with its store key; one row per key.

    The store cannot hold two spellings of one key; should a copy do so,
    the row with the highest sequence (then the lowest spelling) wins.
    ``unique`` skips that check for state this package wrote.
    """
    if unique:
        return running.select(store_key("account_id").alias(_AK), "account_id", "balance_cents", "next_seq")
    row = F.struct("next_seq", F.col("account_id"), "balance_cents")
    return (
        running.withColumn(_AK, store_key("account_id"))
        .groupBy(_AK)
        .agg(F.min_by(row, F.struct(F.bitwise_not("next_seq"), F.col("account_id"))).alias("r"))
        .select(_AK, "r.account_id", "r.balance_cents", "r.next_seq")
    )


def number_lines(
    valid: DataFrame,
    running: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    unique: bool = False,
) -> DataFrame:
    """Valid requests with ``event_seq`` and ``balance_after`` continuing the state."""
    keyed = valid.withColumn(_AK, store_key("account_id"))
    state = keyed_running(running, unique)
    return keyed_scan(
        keyed,
        keys=[_AK],
        order=["request_id"],
        chunk=[chunk_of("request_id", chunk_width)],
        measures={
            "event_seq": ("sum", F.lit(1).cast("long")),
            "balance_after": ("exact_sum", F.col("amount_cents")),
        },
        inclusive=True,
        base=state,
        base_values={"event_seq": "next_seq", "balance_after": "balance_cents"},
    ).drop(_AK)


def assign_event_seq(valid: DataFrame, running: DataFrame, **kw) -> DataFrame:
    return number_lines(valid, running, **kw).select("request_id", "account_id", "event_seq")


def running_balance(valid: DataFrame, running: DataFrame, **kw) -> DataFrame:
    return number_lines(valid, running, **kw).select("request_id", "balance_after")


def stamp_lines(valid: DataFrame, at=None, id_base: int = 0) -> DataFrame:
    """Give each valid request its tx_id, surrogate line id and creation time.

    ``tx_id`` depends only on ``request_id`` so a rerun posts the same ids;
    ``id`` is ``id_base + request_id`` and so increases with it.
    """
    return valid.select(
        "request_id",
        tx_id_for_request(F.col("request_id")).alias("tx_id"),
        (F.lit(id_base).cast("long") + F.col("request_id")).alias("id"),
        commit_time(at).alias("created_at"),
    )


def post_lines(
    valid: DataFrame,
    running: DataFrame,
    at=None,
    id_base: int = 0,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    unique: bool = False,
) -> DataFrame:
    """Ledger lines for a batch of valid requests, keyed by request_id."""
    numbered = number_lines(valid, running, chunk_width=chunk_width, unique=unique)
    return numbered.select(
        "request_id",
        (F.lit(id_base).cast("long") + F.col("request_id")).alias("id"),
        "account_id",
        tx_id_for_request(F.col("request_id")).alias("tx_id"),
        "amount_cents",
        "event_seq",
        "balance_after",
        commit_time(at).alias("created_at"),
    )


def receipts(lines: DataFrame) -> DataFrame:
    """The receipt the posting endpoint returns for each posted line."""
    return lines.select(
        "request_id",
        F.col("tx_id"),
        F.col("account_id"),
        F.col("event_seq"),
        F.col("balance_after").alias("balance_after_cents"),
    )


def open_accounts(running: DataFrame, valid: DataFrame) -> DataFrame:
    """Running state plus accounts first named by valid requests, at 0 and 0.

    A new account takes the spelling of its lowest request_id.
    """
    known = running.withColumn(_AK, store_key("account_id"))
    named = (
        valid.withColumn(_AK, store_key("account_id"))
        .groupBy(_AK)
        .agg(F.min_by("account_id", "request_id").alias("account_id"))
    )
    fresh = named.join(known.select(_AK), _AK, "left_anti").select(
        "account_id",
        F.lit(0).cast("long").alias("balance_cents"),
        F.lit(0).cast("long").alias("next_seq"),
    )
    return running.select("account_id", "balance_cents", "next_seq").unionByName(fresh)


def update_running(running: DataFrame, valid: DataFrame, unique: bool = False, changed_with: Column | None = None) -> DataFrame:
    """Advance each account's balance and last sequence by a batch of valid requests.

    Untouched accounts carry over; existing accounts keep their stored
    spelling and new ones take that of their lowest request_id.  With ``changed_with``, an
    aggregate over an account's requests, only accounts in the batch are returned, with that column.
    """
    extra = [] if changed_with is None else [changed_with]
    batch = (
        valid.withColumn(_AK, store_key("account_id"))
        .groupBy(_AK)
        .agg(
            F.sum(F.col("amount_cents").cast("decimal(38,0)")).alias("_amount"),
            F.count(F.lit(1)).alias("_lines"),
            F.min_by("account_id", "request_id").alias("_spelling"),
            *extra,
        )
    )
    state = keyed_running(running, unique)
    merged = state.join(batch, _AK, "right" if extra else "full")
    return merged.select(
        F.coalesce(F.col("account_id"), F.col("_spelling")).alias("account_id"),
        checked_long(
            F.coalesce(F.col("balance_cents").cast("decimal(38,0)"), F.lit(0))
            + F.coalesce(F.col("_amount"), F.lit(0)),
            "balance_cents",
        ).alias("balance_cents"),
        (F.coalesce(F.col("next_seq"), F.lit(0)) + F.coalesce(F.col("_lines"), F.lit(0)))
        .cast("long")
        .alias("next_seq"),
        *batch.columns[4:],
    )
