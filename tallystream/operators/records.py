"""Reports and routing over the landed change topic.

All jobs take decoded records (see :mod:`tallystream.operators.envelope`)
or raw records, count identical landed copies once, and aggregate with
partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import as_object, json_text, only_object, parse_object
from tallystream.operators.capture import key_partition
from tallystream.operators.envelope import POSITION, landed_once, materialize, record_class
from tallystream.operators.scan import DEFAULT_CHUNK_WIDTH, chunk_of, dense_offsets, keyed_scan

DEFAULT_ALLOW = ("ledger_db.ledger_transaction",)


def route_tables(decoded: DataFrame, prefix: str, allow: Sequence[str] = DEFAULT_ALLOW) -> DataFrame:
    """Records of allow-listed ``db.table`` sources, each named ``prefix.db.table``."""
    qualified = F.concat_ws(".", F.col("source_db"), F.col("source_table"))
    kept = landed_once(decoded).where(
        F.col("readable")
        & F.col("source_db").isNotNull()
        & F.col("source_table").isNotNull()
        & qualified.isin(*allow)
    )
    return kept.select(
        F.col("topic").alias("source_topic"),
        "partition",
        "offset",
        F.concat_ws(".", F.lit(prefix), F.col("source_db"), F.col("source_table")).alias("topic"),
    )


def partition_by_key(
    records: DataFrame, partitions: int, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Assign every record to one of ``partitions`` by its key bytes, with dense offsets.

    Equal keys share a partition and keep their (partition, offset) order.
    """
    one = landed_once(records.select(*POSITION, "key")).withColumn(
        "new_partition", key_partition(F.col("key"), partitions)
    )
    numbered = dense_offsets(
        one,
        keys=["new_partition"],
        order=["partition", "offset", "topic"],
        chunk=[F.col("partition"), chunk_of(F.greatest(F.col("offset"), F.lit(0)), chunk_width)],
        name="new_offset",
    )
    return numbered.select(*POSITION, "new_partition", "new_offset")


def capture_lags(decoded: DataFrame) -> DataFrame:
    """Insert records with an ISO-8601 ``created_at``: partition and lag in ms."""
    counted = landed_once(decoded).where(
        F.col("readable") & (F.col("op") == "c") & F.col("created_at").isNotNull()
    )
    lag = F.unix_millis("timestamp") - F.unix_millis("created_at")
    return counted.select("partition", lag.alias("lag_ms"))


def capture_lag_report(
    decoded: DataFrame,
    quantiles: Sequence[int] = (50, 99),
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Exact capture-lag quantiles per partition.

    ``pX`` is the smallest lag with at least X% of the partition's lags at or
    below it.  Lags are counted per distinct value first, then a chunked
    running count over the value order finds each quantile, so no task holds
    a whole partition's lags.
    """
    lags = capture_lags(decoded)
    hist = lags.groupBy("partition", "lag_ms").agg(F.count(F.lit(1)).alias("n"))
    totals = lags.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"), F.max("lag_ms").alias("max_ms")
    )
    cum = keyed_scan(
        hist,
        keys=["partition"],
        order=["lag_ms"],
        chunk=[chunk_of(F.col("lag_ms") - F.lit(-(1 << 40)), chunk_width)],
        measures={"cum": ("sum", F.col("n"))},
    ).join(totals.select("partition", "events"), "partition")
    picks = cum.groupBy("partition").agg(
        *[
            F.min(F.when(F.col("cum") * 100 >= F.col("events") * q, F.col("lag_ms"))).alias(f"p{q}_ms")
            for q in quantiles
        ]
    )
    return totals.join(picks, "partition").select(
        "partition", "events", *[f"p{q}_ms" for q in quantiles], "max_ms"
    )


def capture_lag_quantiles_approx(
    decoded: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate capture-lag quantiles per partition (rank error about 1/accuracy)."""
    lags = capture_lags(decoded)
    names = [f"p{int(round(q * 100))}_ms" for q in quantiles]
    agg = lags.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag_ms", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "partition", "events", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def key_account(records: DataFrame) -> DataFrame:
    """Add ``account``: account_id from the record key JSON (inside payload if wrapped)."""
    text = F.when(F.is_valid_utf8("key"), F.col("key").cast("string"))
    parsed = materialize(records, *[F.col(c) for c in records.columns], parse_object(text, ["account_id", "payload"]).alias("_key"))
    key = only_object(F.col("_key"))
    payload = as_object(key["payload"], ["account_id"])
    account = F.when(payload.isNotNull(), json_text(payload["account_id"])).otherwise(json_text(key["account_id"]))
    return parsed.withColumn("account", account).drop("_key")


def partition_skew_report(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct accounts, and the dominant account."""
    one = key_account(landed_once(records.select(*POSITION, "key"))).select("topic", "partition", "account")
    per_account = one.groupBy("topic", "partition", "account").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("account").isNotNull(), F.struct((F.lit(0) - F.col("n")).alias("neg"), F.col("account").alias("account"))))
    return (
        per_account.groupBy("topic", "partition")
        .agg(
            F.sum("n").cast("long").alias("records"),
            F.count("account").alias("accounts"),
            top.alias("_top"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "accounts",
            F.col("_top.account").alias("top_account"),
            (F.lit(0) - F.col("_top.neg")).cast("long").alias("top_records"),
        )
    )


def record_quality_report(decoded: DataFrame) -> DataFrame:
    """How many records fall in each consumer-facing class."""
    return (
        landed_once(decoded)
        .groupBy(record_class(decoded).alias("class"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def consumer_progress(deliveries: DataFrame, records: DataFrame, processed: DataFrame) -> DataFrame:
    """Per topic partition: latest offset, last processed delivery and pending deliveries."""
    latest = records.groupBy("topic", "partition").agg(F.max("offset").alias("latest_offset"))
    done_ids = processed.select("tx_id").distinct().withColumn("_done", F.lit(True))
    one = landed_once(deliveries).join(done_ids, "tx_id", "left")
    last = one.groupBy("topic", "partition").agg(
        F.max(F.when(F.col("_done"), F.col("offset"))).alias("last_processed_offset")
    )
    counted = one.join(last, ["topic", "partition"]).groupBy("topic", "partition").agg(
        F.count_if(
            F.col("last_processed_offset").isNull() | (F.col("offset") > F.col("last_processed_offset"))
        ).alias("pending")
    )
    return (
        latest.join(last, ["topic", "partition"], "left")
        .join(counted, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            "latest_offset",
            "last_processed_offset",
            F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
        )
    )
