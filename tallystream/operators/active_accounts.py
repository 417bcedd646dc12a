"""Rolling counts of active accounts from stored daily summaries.

A summary holds a HyperLogLog sketch of the accounts of one source and day.  Sketches merge, so the accounts of 30 days
come from 30 sketches, and a new day (or late facts of an old one) only adds summaries.  With 2^14 registers, the
standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import non_empty, utc_date

SKETCH_BITS = 14
WINDOWS = (1, 7, 30)


def summarize_days(facts: DataFrame) -> DataFrame:
    """(source, day, accounts): a sketch of the account ids that are neither NULL nor empty."""
    account = F.when(non_empty(F.col("account_id")), F.col("account_id"))
    return (
        facts.where(F.col("ingested_at").isNotNull())
        .groupBy("source", utc_date("ingested_at").alias("day"))
        .agg(F.hll_sketch_agg(account, SKETCH_BITS).alias("accounts"))
    )


def rolling_active_accounts(summaries: DataFrame) -> DataFrame:
    """Distinct accounts of the last 1, 7 and 30 days, for every source and day, and with source NULL for all sources.

    Facts without a source count for all sources only.  Days without facts have rows, too.
    """
    both = F.array(F.struct(F.lit(False).alias("all"), "source"), F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("source")))
    daily = (
        summaries.select("day", "accounts", F.explode(both).alias("of"))
        .where("of.all OR of.source IS NOT NULL")
        .groupBy("of", "day")
        .agg(F.hll_union_agg("accounts").alias("accounts"))
    )
    first, last = (F.lit(day).cast("date") for day in summaries.agg(F.min("day"), F.max("day")).first())
    every = daily.select("of").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    at = F.datediff("day", F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("of").orderBy("at")
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts").over(by_day.rangeBetween(1 - n, 0))), F.lit(0)).cast("long").alias(f"accounts_{n}d")
        for n in WINDOWS
    ]
    return every.join(daily, ["of", "day"], "left").withColumn("at", at).select("of.source", "day", *counts)
