"""Change capture: table versions become keyed JSON change records.

Log tailing is expressed as a diff of two table versions: every row of the
version at capture start is a snapshot read (``r``), and rows that appear,
change or disappear afterwards become ``c``, ``u`` and ``d`` events with
full before and after images; a delete is followed by a tombstone.  Records
are keyed by account so that one account's records share one partition,
and offsets run 0, 1, 2, ... per partition (a chunked keyed scan, so no
task numbers a whole partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.scan import DEFAULT_CHUNK_WIDTH, chunk_of, dense_offsets

IMAGE = ["account_id", "tx_id", "amount_cents", "event_seq", "balance_after", "created_at"]
ROW = ["id", *IMAGE]
IMAGE_TYPE = (
    "struct<account_id:string,tx_id:string,amount_cents:bigint,"
    "event_seq:bigint,balance_after:bigint,created_at:timestamp>"
)
RANGE_WIDTH = 4096
SOURCE_DB = "ledger_db"
SOURCE_TABLE = "ledger_transaction"


def snapshot_events(table: DataFrame) -> DataFrame:
    """Every row of a table version once, as a snapshot read event (no before image)."""
    return table.select("id", F.lit("r").alias("op"), *IMAGE)


def _image(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in IMAGE])


def change_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert, update and delete events between two versions, matched by id.

    Rows equal in every column emit nothing; string comparison is exact.
    """
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in IMAGE]).withColumn("_old", F.lit(True))
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in IMAGE]).withColumn("_new", F.lit(True))
    both = o.join(n, "id", "full")
    before, after = _image("o_"), _image("n_")
    op = (
        F.when(F.col("_old").isNull(), "c")
        .when(F.col("_new").isNull(), "d")
        .when(~before.eqNullSafe(after), "u")
    )
    return both.select(
        "id",
        op.alias("op"),
        F.when(F.col("_old").isNotNull(), before).alias("before"),
        F.when(F.col("_new").isNotNull(), after).alias("after"),
    ).where(F.col("op").isNotNull())


def differing_ranges(old: DataFrame, new: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """The id ranges (``range``, of ``width`` ids) in which two versions of the table differ.

    Each range has a checksum of all its rows, made up where the rows are read, so only one row for each range is shuffled.  Equal
    rows of the two versions cancel out.  Two differing versions of a range pass for equal with a chance of about 2^-128.
    """
    empty = F.concat(*[F.col(c).isNull().cast("string") for c in IMAGE])  # hashes leave NULLs out

    def rows(table: DataFrame, sign: int) -> DataFrame:
        return table.select(
            F.floor(F.col("id") / width).alias("range"),
            F.lit(sign).alias("sign"),
            *[F.xxhash64(F.lit(salt), "id", *IMAGE, empty).alias(f"sum{salt}") for salt in (1, 2)],
        )

    sums = rows(old, 1).unionByName(rows(new, -1)).groupBy("range").agg(
        F.sum("sign").alias("surplus"), F.bit_xor("sum1").alias("sum1"), F.bit_xor("sum2").alias("sum2")
    )
    return sums.where("surplus != 0 OR sum1 != 0 OR sum2 != 0").select("range")


def within_ranges(table: DataFrame, ranges: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """The rows whose id lies in one of the given ranges."""
    return table.join(ranges, F.floor(F.col("id") / width).eqNullSafe(F.col("range")), "left_semi")


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, whatever the session time zone."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def _row_image(image: Column, id_col: Column) -> Column:
    """A row image as it appears in a change event; NULL stays NULL."""
    return F.when(
        image.isNotNull(),
        F.struct(
            id_col.alias("id"),
            *[image[c].alias(c) for c in IMAGE if c != "created_at"],
            iso_utc_millis(image["created_at"]).alias("created_at"),
        ),
    )


_JSON = {"ignoreNullFields": "false"}


def encode_envelope(events: DataFrame, wrapped: bool = False, commit_ms: str | None = None) -> DataFrame:
    """Serialize change events (id, op, before, after) to a JSON key and value.

    The key is ``{"account_id": ...}`` of the after image (the before image
    for deletes); the value holds op, before and after with a missing image
    written as JSON null.  ``wrapped`` puts each inside ``{"payload": ...}``.
    ``commit_ms`` names a column with each change's commit time, for ``source.ts_ms``.
    """
    account = F.coalesce(F.col("after.account_id"), F.col("before.account_id"))
    key = F.struct(account.alias("account_id"))
    commit = [F.col(commit_ms).alias("ts_ms")] if commit_ms else []
    value = F.struct(
        F.col("op").alias("op"),
        _row_image(F.col("before"), F.col("id")).alias("before"),
        _row_image(F.col("after"), F.col("id")).alias("after"),
        F.struct(F.lit(SOURCE_DB).alias("db"), F.lit(SOURCE_TABLE).alias("table"), *commit).alias("source"),
    )
    if wrapped:
        key = F.struct(key.alias("payload"))
        value = F.struct(value.alias("payload"))
    return events.select(
        "id",
        "op",
        F.to_json(key, _JSON).alias("key"),
        F.to_json(value, _JSON).alias("value"),
        account.alias("account_id"),
    )


def key_partition(key: Column, n: int) -> Column:
    """The partition of a record key: a stable hash of its bytes, modulo n."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def capture_changes(
    prior: DataFrame,
    current: DataFrame,
    partitions: int,
    prefix: str,
    wrapped: bool = False,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Change records for a table captured at ``prior`` and read again at ``current``.

    Per account: snapshot reads first, then inserts, updates and deletes,
    each in id order, a delete followed by its tombstone.  ``changes`` are the events between the two, if known.
    """
    reads = encode_envelope(
        prior.select("id", F.lit("r").alias("op"), F.lit(None).cast(IMAGE_TYPE).alias("before"), _image("").alias("after")),
        wrapped,
    ).withColumn("_phase", F.lit(0))
    found = change_events(prior, current) if changes is None else changes
    events = reads.unionByName(encode_envelope(found, wrapped).withColumn("_phase", F.lit(1)))
    values = F.when(F.col("op") == "d", F.array("value", F.lit(None).cast("string"))).otherwise(F.array("value"))
    records = events.select("id", "op", "key", "_phase", F.posexplode(values).alias("_sub", "value")).withColumn(
        "partition", key_partition(F.col("key"), partitions)
    )
    numbered = dense_offsets(
        records,
        keys=["partition"],
        order=["_phase", "id", "_sub"],
        chunk=[F.col("_phase"), chunk_of(F.greatest(F.col("id"), F.lit(0)), chunk_width)],
    )
    topic = f"{prefix}.{SOURCE_DB}.{SOURCE_TABLE}"
    return numbered.select(F.lit(topic).alias("topic"), "partition", "offset", "key", "value")


def insert_records(lines: DataFrame, wrapped: bool = False) -> DataFrame:
    """One insert (``c``) change record per appended ledger line."""
    events = lines.select(
        "id", F.lit("c").alias("op"), F.lit(None).cast(IMAGE_TYPE).alias("before"), _image("").alias("after")
    )
    return encode_envelope(events, wrapped)


def rebuild_table(decoded: DataFrame) -> DataFrame:
    """Materialize the captured table from its change records.

    Per row id the latest change wins, ordered by the source commit time
    (``source_ts_ms``) and then the record position, so a redelivered older
    event cannot overwrite a later update; a delete removes the row.  Uses
    one ``max_by`` aggregate per id (combined map-side).
    """
    from tallystream.operators.envelope import landed_once

    events = landed_once(decoded).where(
        F.col("readable") & F.col("op").isin("c", "r", "u", "d") & F.col("row_id").isNotNull()
    )
    row = F.struct(F.col("op"), *[F.col(c) for c in IMAGE])
    order = F.struct(F.col("source_ts_ms"), F.col("partition"), F.col("offset"))
    latest = events.groupBy("row_id").agg(F.max_by(row, order).alias("r"))
    return latest.where(F.col("r.op") != "d").select(
        F.col("row_id").alias("id"), *[F.col(f"r.{c}").alias(c) for c in IMAGE]
    )


def compare_tables(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Per id: 'match', 'differs', 'missing' (stored only) or 'extra' (rebuilt only)."""
    r = rebuilt.select("id", _image("").alias("_r"))
    s = stored.select("id", _image("").alias("_s"))
    both = r.join(s, "id", "full")
    status = (
        F.when(F.col("_r").isNull(), "missing")
        .when(F.col("_s").isNull(), "extra")
        .when(F.col("_r").eqNullSafe(F.col("_s")), "match")
        .otherwise("differs")
    )
    return both.select("id", status.alias("status"))
