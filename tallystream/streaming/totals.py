"""Running per-account fact totals kept by a stateful streaming aggregation.

No watermark is set, so late rows always count.  Spark's state store keeps
one row per account across micro-batches (partially aggregated within each
batch before the shuffle); each batch writes the totals of the accounts it updated as a version of
the stored table, committed before the batch is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions import non_empty
from tallystream.sources.landing import land_in_order, read_file_stream
from tallystream.sources.keyed_state import HASH, KeyedTable
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import FACTS, read_table
from tallystream.streaming.runner import run_stream

TOTAL_COLUMNS = ["account_id", "facts", "amount_cents"]


def running_totals(facts: DataFrame) -> DataFrame:
    """Per-account row count and sum of non-null amounts (0 if none); works on streams."""
    return (
        facts.where(non_empty(F.col("account_id")))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("amount_cents").alias("_amount"))
        .select("account_id", "facts", F.coalesce("_amount", F.lit(0)).cast("long").alias("amount_cents"))
    )


def _totals(store: VersionedStore) -> KeyedTable:
    return KeyedTable(store, "totals", "account_id", exact=True)


def totals_batch_writer(store: VersionedStore):
    def write(updated: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.is_committed(version):
            return
        changed = updated.select(*TOTAL_COLUMNS, F.xxhash64("account_id").alias(HASH))
        store.commit(version, {"keyed": _totals(store).change(version, store.last_committed(before=version), changed)})

    return write


def stream_account_totals(spark: SparkSession, tables_dir: str, pieces: int = 4) -> DataFrame:
    """Per-account fact counts and amount totals, maintained as facts stream in."""
    root = new_run_dir(spark, "stream_account_totals")
    facts = read_table(spark, tables_dir, "tx_facts").withColumn("_t", F.unix_millis("ingested_at"))
    arrivals = land_in_order(facts, f"{root}/facts", "_t", pieces)
    store = VersionedStore(spark, f"{root}/state")
    none = spark.createDataFrame([], f"account_id string, facts bigint, amount_cents bigint, {HASH} bigint")
    store.commit(0, {"keyed": _totals(store).start(none)})
    landed_schema = T.StructType([*FACTS.fields, T.StructField("_t", T.LongType())])
    run_stream(
        lambda: running_totals(read_file_stream(spark, f"{root}/facts", landed_schema)),
        totals_batch_writer(store),
        f"{root}/checkpoint",
        arrivals,
        output_mode="update",
    )
    return store.snapshot("totals", store.last_committed()).select(*TOTAL_COLUMNS)

