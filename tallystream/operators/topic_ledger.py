"""The ledger as its change topic tells it: rebuilt at any position, and repaired.

A record is a change when it has a commit time and holds all it needs: a whole
after image for an insert, read or update, or the deleted line's id.  Per line
the latest commit decides, so late and repeated records don't matter.  That is one
aggregate per line id, combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import millis
from tallystream.operators.capture import (
    IMAGE,
    SOURCE_DB,
    SOURCE_TABLE,
    change_events,
    encode_envelope,
)
from tallystream.operators.envelope import POSITION
from tallystream.operators.records import key_account
from tallystream.operators.scan import DEFAULT_CHUNK_WIDTH, chunk_of, dense_offsets


def up_to_offsets(records: DataFrame, end_offsets: dict[tuple[str, int], int] | None) -> DataFrame:
    """Records at or below the end offset of their (topic, partition); others without one are all kept."""
    for (topic, partition), end in (end_offsets or {}).items():
        here = F.col("topic").eqNullSafe(F.lit(topic)) & F.col("partition").eqNullSafe(F.lit(partition))
        records = records.where(~here | (F.col("offset") <= end))
    return records


def ledger_changes(decoded: DataFrame) -> DataFrame:
    """Every record that names a line: ``id``, its commit time, and ``at``, its place among the line's changes.

    ``at`` is NULL for records that are no changes.  Of changes at one time, a delete comes
    last and an update before it, then topic, partition and offset decide.
    """
    deleted = F.coalesce(F.col("op") == "d", F.lit(False))
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in IMAGE], F.col("op").isin("c", "r", "u"))
    kind = F.when(deleted, 2).when(F.col("op") == "u", 1).otherwise(0)
    at = F.struct(F.col("source_ts_ms").alias("ts_ms"), kind.alias("kind"), *POSITION)
    return decoded.select(
        F.when(deleted, F.col("before_id")).otherwise(F.col("after_id")).alias("id"),
        "source_ts_ms",
        F.when(F.col("source_ts_ms").isNotNull() & (deleted | whole), at).alias("at"),
        deleted.alias("deleted"),
        F.struct(*IMAGE).alias("image"),
    ).where("id IS NOT NULL")


def latest_changes(decoded: DataFrame) -> DataFrame:
    """Per line id: its latest image (NULL once deleted, or without any change) and ``last_ms``, its last commit time."""
    latest = ledger_changes(decoded).groupBy("id").agg(
        F.max_by(F.struct("deleted", "image"), "at").alias("latest"), F.max("source_ts_ms").alias("last_ms")
    )
    return latest.select("id", F.when(~F.col("latest.deleted"), F.col("latest.image")).alias("image"), "last_ms")


def rebuild_ledger(decoded: DataFrame) -> DataFrame:
    """The ledger lines that the decoded records leave."""
    return latest_changes(decoded).where("image IS NOT NULL").select("id", "image.*")


def line_versions(changes: DataFrame) -> DataFrame:
    """The changes of each line in order of commit, with the version each made and when it held.

    A change that leaves the line as the one before it did makes no version, and neither does a delete: their ``version`` is
    NULL.  A version holds until the next change that isn't such a repeat.  Changes come as from :func:`ledger_changes`, with
    ``at`` set; any order and any other split of them gives the same result.
    """
    line = Window.partitionBy("id").orderBy("at")
    gone, image = F.lag("deleted").over(line), F.lag("image").over(line)
    repeat = F.when(F.col("deleted"), gone).otherwise(~gone & image.eqNullSafe(F.col("image")))
    marked = changes.withColumn("repeat", F.coalesce(repeat, F.lit(False)))
    made = ~F.col("repeat") & ~F.col("deleted")
    later = line.rowsBetween(1, Window.unboundedFollowing)
    next_ms = F.min(F.when(~F.col("repeat"), F.col("at.ts_ms"))).over(later)
    return marked.select(
        *changes.columns,
        F.when(made, F.count_if(made).over(line.rowsBetween(Window.unboundedPreceding, 0))).alias("version"),
        F.when(made, _time("at.ts_ms")).alias("valid_from"),
        F.when(made, _time(next_ms)).alias("valid_to"),
    )


def _time(ms: Column | str) -> Column:
    """Milliseconds since 1970 as a timestamp; those beyond what one can hold give its last or first instant."""
    value = F.col(ms) if isinstance(ms, str) else ms
    bound = (2**63 - 1) // 1000
    return F.timestamp_millis(F.when(value.isNotNull(), F.greatest(F.least(value, F.lit(bound)), F.lit(-bound))))


def lost_changes(latest: DataFrame, lines: DataFrame) -> DataFrame:
    """The changes that turn the topic's ledger into ``lines``, each with a commit time the topic has not reached.

    ``latest`` comes from :func:`latest_changes`.  Times compare to the millisecond, as the topic holds them.
    """

    def stored(rows: DataFrame) -> DataFrame:
        return rows.withColumn("created_at", millis(F.col("created_at")))

    found = change_events(stored(latest.where("image IS NOT NULL").select("id", "image.*")), stored(lines))
    now = F.unix_millis(F.current_timestamp())
    return found.join(latest.select("id", "last_ms"), "id", "left").select(
        "id", "op", "before", "after", F.greatest(F.col("last_ms") + 1, now).alias("commit_ms")
    )


def repair_records(
    changes: DataFrame, records: DataFrame, prefix: str = "ledger", chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """``changes`` as records that can be appended to the topic of ``records``.

    A record goes to the partition that holds its account's records, above that partition's highest
    offset.  Accounts new to the topic are spread over its partitions; an empty
    topic starts with partition 0.
    """
    ends = records.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
    known = ends.where("topic IS NOT NULL AND partition IS NOT NULL").orderBy("topic", "partition").collect()
    places = [(row["topic"], row["partition"]) for row in known] or [(f"{prefix}.{SOURCE_DB}.{SOURCE_TABLE}", 0)]
    spread = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(p).cast("int").alias("partition")) for t, p in places])
    homes = (
        key_account(records.where("topic IS NOT NULL AND partition IS NOT NULL"))
        .where("account IS NOT NULL")
        .groupBy(F.col("account").alias("account_id"))
        .agg(F.max(F.struct("topic", "partition")).alias("home"))
    )
    encoded = encode_envelope(changes, commit_ms="commit_ms").join(homes, "account_id", "left")
    home = F.coalesce("home", F.get(spread, F.pmod(F.xxhash64("account_id"), F.lit(len(places))).cast("int")))
    # A delete is followed by its tombstone.
    values = F.when(F.col("op") == "d", F.array("value", F.lit(None).cast("string"))).otherwise(F.array("value"))
    placed = encoded.withColumn("home", home).select(
        "id", "key", "home.topic", "home.partition", F.posexplode(values).alias("part", "value")
    )
    numbered = dense_offsets(
        placed,
        keys=["topic", "partition"],
        order=["id", "part"],
        chunk=[chunk_of(F.greatest(F.col("id"), F.lit(0)), chunk_width)],
    )
    offset = F.col("offset") + F.coalesce(F.col("end") + 1, F.lit(0))
    return numbered.join(ends, ["topic", "partition"], "left").select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
