"""The latest-balance projection, applied effectively once.

Sequential rule, for each delivery in ascending (partition, offset):

* ``duplicate`` — its tx_id is already processed, or was seen earlier in
  the batch (for any account);
* ``stale`` — the account's stored ``last_event_seq`` is at least its
  ``event_seq``;
* ``inserted`` — the account has no row yet (any sequence is accepted);
* ``updated`` — otherwise; gaps are accepted.  The balance is copied from
  ``balance_after``, never summed.

Stale and applied ids become processed.  Ids compare under the store's
collation.  The set-based form used here: keep the first delivery of each
tx_id that is not processed; per account, the state before a delivery is
``greatest(stored seq, max seq of earlier kept deliveries)``, and the final
row is the kept delivery with the highest sequence, the earliest winning
ties.  Final state needs only aggregates (``min_by`` with map-side partial
aggregation, so hot accounts do not pile up in one task); per-delivery
labels use the chunked keyed scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import commit_time, store_key
from tallystream.operators.scan import DEFAULT_CHUNK_WIDTH, chunk_of, keyed_scan

_TK = "_tk"
_AK = "_ak"
ORDER = ["partition", "offset", "topic"]
DELIVERY = ["topic", "partition", "offset", "tx_id", "account_id", "event_seq", "balance_after"]


def _position():
    return F.struct(*[F.col(c) for c in ORDER])


def keyed(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn(_TK, store_key("tx_id")).withColumn(_AK, store_key("account_id"))


def processed_keys(processed: DataFrame) -> DataFrame:
    return processed.select(store_key("tx_id").alias(_TK)).where(F.col(_TK).isNotNull())


def keyed_projection(projection: DataFrame, unique: bool = False) -> DataFrame:
    """Stored projection with its store key, one row per key (highest sequence wins).

    ``unique`` says the rows are already one per key (state this package
    wrote), which skips the aggregate that guards a foreign table.
    """
    cols = ["account_id", "balance_cents", "last_event_seq", "last_tx_id", "updated_at"]
    if unique:
        return projection.select(store_key("account_id").alias(_AK), *cols)
    row = F.struct(*[F.col(c) for c in cols])
    return (
        projection.withColumn(_AK, store_key("account_id"))
        .groupBy(_AK)
        .agg(F.min_by(row, F.struct(F.bitwise_not("last_event_seq"), F.col("account_id"))).alias("p"))
        .select(_AK, *[F.col(f"p.{c}").alias(c) for c in cols])
    )


def dedupe_tx(deliveries: DataFrame, *extra: Column) -> DataFrame:
    """The first delivery of each tx_id (lowest position), across all accounts, with any ``extra`` aggregates."""
    row = F.struct(*[F.col(c) for c in DELIVERY])
    first = keyed(deliveries).groupBy(_TK).agg(F.min_by(row, _position()).alias("d"), *extra)
    return first.select(_TK, *[F.col(f"d.{c}").alias(c) for c in DELIVERY], *first.columns[2:])


def drop_processed(deliveries: DataFrame, processed: DataFrame) -> DataFrame:
    """Deliveries whose tx_id no earlier batch handled; repeats within the batch stay."""
    return keyed(deliveries).join(processed_keys(processed), _TK, "left_anti").select(*DELIVERY)


def _with_processed_markers(deliveries: DataFrame, processed: DataFrame) -> DataFrame:
    """Deliveries plus one marker row per processed tx_id, ordered before any delivery.

    Grouping or windowing this union by tx_id finds duplicates (a marker or an
    earlier delivery comes first) in one shuffle, with no join against the
    processed set.
    """
    rows = keyed(deliveries).withColumn("_marker", F.lit(False))
    markers = processed_keys(processed).select(
        _TK,
        F.lit(-1).cast("int").alias("partition"),
        F.lit(-1).cast("long").alias("offset"),
        F.lit("").alias("topic"),
        F.lit(True).alias("_marker"),
    )
    return rows.unionByName(markers, allowMissingColumns=True)


def fresh_deliveries(deliveries: DataFrame, processed: DataFrame) -> DataFrame:
    """Non-duplicate deliveries: first of their tx_id and not yet processed."""
    row = F.struct(F.col("_marker"), *[F.col(c) for c in DELIVERY])
    first = _with_processed_markers(deliveries, processed).groupBy(_TK).agg(
        F.min_by(row, _position()).alias("d")
    )
    return first.where(~F.col("d._marker")).select(_TK, *[F.col(f"d.{c}").alias(c) for c in DELIVERY])


def latest_per_account(fresh: DataFrame, first_by: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Per account: the kept delivery with the highest sequence, earliest on ties, with any ``extra`` aggregates.

    Also returns ``first_account_id``, the spelling of the account's first
    kept delivery, which an inserted row takes.  Deliveries come in order of
    position, or of the column ``first_by`` where positions do not order an account.
    """
    row = F.struct(*[F.col(c) for c in DELIVERY])
    rank = F.struct(F.bitwise_not("event_seq"), *[F.col(c) for c in ORDER])
    latest = (
        fresh.withColumn(_AK, store_key("account_id"))
        .groupBy(_AK)
        .agg(
            F.min_by(row, rank).alias("d"),
            F.min_by("account_id", F.col(first_by) if first_by else _position()).alias("first_account_id"),
            *extra,
        )
    )
    return latest.select(_AK, *[F.col(f"d.{c}").alias(c) for c in DELIVERY], *latest.columns[2:])


def upsert_projection(
    projection: DataFrame, latest: DataFrame, at=None, unique: bool = False, changed_with: Sequence[str] | None = None
) -> DataFrame:
    """Merge each account's latest event into the stored projection.

    New accounts are inserted; stored rows are overwritten only for a
    strictly greater sequence, and ``updated_at`` moves only on change.
    ``unique`` says the stored rows are already one per account.  With ``changed_with``,
    only inserted and overwritten rows are returned, with these columns of ``latest``.
    """
    now = commit_time(at)
    stored = keyed_projection(projection, unique)
    ev = latest.select(
        _AK,
        F.col("first_account_id").alias("_new_account"),
        F.col("event_seq").alias("_seq"),
        F.col("balance_after").alias("_bal"),
        F.col("tx_id").alias("_tx"),
        *(changed_with or ()),
    )
    merged = stored.join(ev, _AK, "full" if changed_with is None else "right")
    absent = F.col("last_event_seq").isNull() & F.col("account_id").isNull()
    change = F.col("_seq").isNotNull() & (absent | (F.col("_seq") > F.col("last_event_seq")))
    return (merged if changed_with is None else merged.where(change)).select(
        F.when(absent, F.col("_new_account")).otherwise(F.col("account_id")).alias("account_id"),
        F.when(change, F.col("_bal")).otherwise(F.col("balance_cents")).alias("balance_cents"),
        F.when(change, F.col("_seq")).otherwise(F.col("last_event_seq")).alias("last_event_seq"),
        F.when(change, F.col("_tx")).otherwise(F.col("last_tx_id")).alias("last_tx_id"),
        F.when(change, now).otherwise(F.col("updated_at")).alias("updated_at"),
        *(changed_with or ()),
    )


def new_processed(fresh: DataFrame, at=None) -> DataFrame:
    """Processed-set rows a batch adds: every kept (applied or stale) tx_id."""
    return fresh.select("tx_id", commit_time(at).alias("applied_at"))


def mark_processed(processed: DataFrame, fresh: DataFrame, at=None) -> DataFrame:
    """The processed set plus the batch's kept ids; existing rows are unchanged."""
    return processed.select("tx_id", "applied_at").unionByName(new_processed(fresh, at))


def apply_projection(
    deliveries: DataFrame, projection: DataFrame, processed: DataFrame, at=None
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch; returns (new projection, processed rows to add)."""
    fresh = fresh_deliveries(deliveries, processed)
    latest = latest_per_account(fresh)
    return upsert_projection(projection, latest, at), new_processed(fresh, at)


def classify_deliveries(
    deliveries: DataFrame,
    projection: DataFrame,
    processed: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Label every delivery duplicate, stale, inserted or updated.

    Output: position, tx_id, account_id, event_seq, balance_after, outcome.
    """
    first = Window.partitionBy(_TK).orderBy(*ORDER)
    marked = (
        _with_processed_markers(deliveries, processed)
        .withColumn("_dup", F.row_number().over(first) > 1)
        .where(~F.col("_marker"))
    )
    dups = marked.where(F.col("_dup")).select(*DELIVERY, F.lit("duplicate").alias("outcome"))
    stored = keyed_projection(projection).select(_AK, "last_event_seq")
    kept = keyed_scan(
        marked.where(~F.col("_dup")),
        keys=[_AK],
        order=ORDER,
        chunk=[F.col("partition"), chunk_of("offset", chunk_width)],
        measures={"_prior": ("max", F.col("event_seq"))},
        inclusive=False,
        base=stored,
        base_values={"_prior": "last_event_seq"},
    )
    outcome = (
        F.when(F.col("_prior").isNull(), "inserted")
        .when(F.col("_prior") >= F.col("event_seq"), "stale")
        .otherwise("updated")
    )
    return dups.unionByName(kept.select(*DELIVERY, outcome.alias("outcome")))
