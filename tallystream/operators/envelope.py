"""Decoding change records: envelopes, operations, after images and dead letters.

A record carries Kafka's columns (key, value, topic, partition, offset,
timestamp).  Its value is UTF-8 JSON; the event is the ``payload`` object
when there is one (a schema-wrapped envelope), else the value itself.
Tombstones (NULL value) and values that are not a JSON object are skipped
by consumers and set aside as dead letters.

The JSON is parsed once per record.  Catalyst would otherwise copy the
parse into every filter that reads a decoded field (predicate pushdown
substitutes aliases), so the parsed struct passes through a ``Generate``
(``inline(array(struct))``), which filters cannot be pushed below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions import (
    as_object,
    iso_timestamp,
    json_long,
    json_text,
    non_empty,
    only_object,
    parse_object,
)

POSITION = ["topic", "partition", "offset"]
ROW_FIELDS = ["id", "account_id", "tx_id", "amount_cents", "event_seq", "balance_after", "created_at"]
FACT_TEXT = ["tx_id", "account_id"]
FACT_NUMBERS = ["amount_cents", "event_seq", "balance_after"]
INSERT_OPS = ("c", "r")


def materialize(df: DataFrame, *cols: Column) -> DataFrame:
    """Project ``cols`` once; later filters cannot push below this point."""
    return df.select(F.inline(F.array(F.struct(*cols))))


def _value_text(value: Column) -> Column:
    return F.when(F.is_valid_utf8(value), value.cast("string"))


_IMAGE_DDL = ", ".join(f"`{f}` VARIANT" for f in ROW_FIELDS)
_SOURCE_DDL = "`db` VARIANT, `table` VARIANT, `ts_ms` VARIANT"
_EVENT_DDL = (
    f"`op` VARIANT, `before` STRUCT<{_IMAGE_DDL}>, `after` STRUCT<{_IMAGE_DDL}>, `source` STRUCT<{_SOURCE_DDL}>"
)
# Fast path: the envelope parsed straight into structs whose leaves are
# VARIANT, so field types can still be checked.  A record whose payload,
# after image or source block is not an object does not fit this shape and
# is parsed again on the general path below (only those records).
_TYPED_DDL = f"{_EVENT_DDL}, `payload` STRUCT<{_EVENT_DDL}>"


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record's value.

    Output columns: the position (topic, partition, offset), ``timestamp``,
    any extra ``keep`` columns, and ``tombstone``, ``readable``, ``op``
    (text as written, NULL if missing or not text), ``has_after`` (after is
    a JSON object, ``{}`` included), the after-image fields ``tx_id``,
    ``account_id`` (text or NULL), ``amount_cents``, ``event_seq``,
    ``balance_after`` (strict 64-bit integers or NULL), ``created_at``
    (timestamp from ISO-8601 text or NULL), ``row_id`` (the changed row's
    id, from the after image, else the before image), ``after_id`` and
    ``before_id`` (the id in each image),
    ``source_db``/``source_table`` and ``source_ts_ms`` (the source commit
    time in epoch milliseconds).

    Each value is parsed once into typed structs; only values that do not
    fit that shape (malformed text, or a payload, after image or source that
    is not an object) are parsed again into VARIANT fields.  The
    parses are materialized (filters cannot copy them); field extraction is
    a plain projection, so unused fields are pruned.
    """
    carried = [*POSITION, "timestamp", *[k for k in keep if k not in (*POSITION, "timestamp")]]
    text = _value_text(F.col("value"))
    parsed = materialize(
        records,
        *[F.col(c) for c in carried],
        F.col("value").isNull().alias("tombstone"),
        text.alias("_text"),
        parse_object(text, _TYPED_DDL).alias("_parsed"),
    )
    typed = only_object(F.col("_parsed"))
    general = parse_object(F.col("_text"), ["op", "before", "after", "source", "payload"])
    reparsed = materialize(
        parsed,
        *[F.col(c) for c in carried],
        F.col("tombstone"),
        typed.alias("_f"),
        F.when(typed.isNull() & F.col("_text").isNotNull(), general).alias("_general"),
    )
    found = materialize(
        reparsed,
        *[F.col(c) for c in carried],
        F.col("tombstone"),
        F.col("_f"),
        only_object(F.col("_general")).alias("_g"),
    )
    fast = F.col("_f").isNotNull()
    readable = fast | F.col("_g").isNotNull()
    payload = as_object(F.col("_g.payload"), ["op", "before", "after", "source"])

    def pick(field: str, shape: list[str] | None) -> Column:
        fast_value = F.when(F.col("_f.payload").isNotNull(), F.col(f"_f.payload.{field}")).otherwise(F.col(f"_f.{field}"))
        general_value = F.when(payload.isNotNull(), payload[field]).otherwise(F.col(f"_g.{field}"))
        if shape is not None:
            general_value = as_object(general_value, shape)
        return F.when(fast, fast_value).otherwise(general_value)

    events = materialize(
        found,
        *[F.col(c) for c in carried],
        F.col("tombstone"),
        readable.alias("readable"),
        pick("op", None).alias("_op"),
        pick("after", ROW_FIELDS).alias("_a"),
        pick("before", ROW_FIELDS).alias("_b"),
        pick("source", ["db", "table", "ts_ms"]).alias("_s"),
    )
    a = F.col("_a")
    return events.select(
        *carried,
        "tombstone",
        "readable",
        json_text(F.col("_op")).alias("op"),
        (F.col("readable") & a.isNotNull()).alias("has_after"),
        *[json_text(a[f]).alias(f) for f in FACT_TEXT],
        *[json_long(a[f]).alias(f) for f in FACT_NUMBERS],
        iso_timestamp(a["created_at"]).alias("created_at"),
        F.coalesce(json_long(a["id"]), json_long(F.col("_b.id"))).alias("row_id"),
        json_long(a["id"]).alias("after_id"),
        json_long(F.col("_b.id")).alias("before_id"),
        json_text(F.col("_s.db")).alias("source_db"),
        json_text(F.col("_s.table")).alias("source_table"),
        json_long(F.col("_s.ts_ms")).alias("source_ts_ms"),
    )


def landed_once(df: DataFrame) -> DataFrame:
    """Identical landed copies (same topic, partition, offset) count once."""
    return df.dropDuplicates(POSITION)


def readable_events(decoded: DataFrame) -> DataFrame:
    """Records a consumer can read: not tombstones and a JSON object value."""
    return decoded.where(F.col("readable"))


def filter_inserts(decoded: DataFrame, ops: tuple[str, ...] = INSERT_OPS) -> DataFrame:
    """Keep creates and snapshot reads; the op match is exact and case-sensitive."""
    return decoded.where(F.col("readable") & F.col("op").isin(*ops))


def require_after(decoded: DataFrame) -> DataFrame:
    """Keep events whose after image is a JSON object (``{}`` counts)."""
    return decoded.where(F.col("has_after"))


def extract_facts(events: DataFrame, source: str = "spark") -> DataFrame:
    """Fact rows leaving missing or invalid values as NULL."""
    return events.select(
        *POSITION,
        F.lit(source).alias("source"),
        *FACT_TEXT,
        *FACT_NUMBERS,
    )


def extract_facts_zero_fill(events: DataFrame, source: str = "clickhouse_kafka") -> DataFrame:
    """Fact rows with missing text as '' and missing or invalid numbers as 0."""
    return events.select(
        *POSITION,
        F.lit(source).alias("source"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FACT_TEXT],
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in FACT_NUMBERS],
    )


def dead_letter_flag(records: DataFrame) -> DataFrame:
    """Add ``dead_letter``: a non-NULL value that is not one complete JSON object."""
    text = _value_text(F.col("value"))
    parsed = materialize(
        records,
        *[F.col(c) for c in records.columns],
        parse_object(text, []).alias("_parsed"),
    )
    readable = only_object(F.col("_parsed")).isNotNull()
    return parsed.select(
        *records.columns, (F.col("value").isNotNull() & ~readable).alias("dead_letter")
    )


def split_dead_letters(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (dead letters, the rest); together they hold every record once."""
    flagged = dead_letter_flag(landed_once(records))
    dead = flagged.where(F.col("dead_letter")).select(*POSITION, "value")
    rest = flagged.where(~F.col("dead_letter")).drop("dead_letter")
    return dead, rest


def deliveries(decoded: DataFrame) -> DataFrame:
    """Insert events a projection consumer applies, in the projection's terms.

    Kept: op exactly c or r with an object after image, and a non-empty
    tx_id and account_id.  A missing or invalid sequence or balance counts
    as 0, as the consumer zero-fills them.
    """
    ev = require_after(filter_inserts(decoded))
    return ev.where(non_empty(F.col("tx_id")) & non_empty(F.col("account_id"))).select(
        *POSITION,
        "tx_id",
        "account_id",
        F.coalesce("event_seq", F.lit(0).cast("long")).alias("event_seq"),
        F.coalesce("balance_after", F.lit(0).cast("long")).alias("balance_after"),
    )


RECORD_CLASSES = (
    "tombstone",
    "unreadable",
    "no_op",
    "other_op",
    "update",
    "delete",
    "no_after",
    "empty_ids",
    "bad_number",
    "ok",
)


def record_class(decoded: DataFrame) -> Column:
    """What a consumer can do with a record: the first matching class."""
    bad_number = F.lit(False)
    for c in FACT_NUMBERS:
        bad_number = bad_number | F.col(c).isNull()
    return (
        F.when(F.col("tombstone"), "tombstone")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("op").isNull(), "no_op")
        .when(~F.col("op").isin("c", "r", "u", "d"), "other_op")
        .when(F.col("op") == "u", "update")
        .when(F.col("op") == "d", "delete")
        .when(~F.col("has_after"), "no_after")
        .when(~(non_empty(F.col("tx_id")) & non_empty(F.col("account_id"))), "empty_ids")
        .when(bad_number, "bad_number")
        .otherwise("ok")
    )
