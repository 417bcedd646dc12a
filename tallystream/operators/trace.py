"""Where each transaction has been: ledger, change topic, fact table and projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import non_empty

#: Each place in the order that a transaction passes them, and the name of its time there.
PLACES = {"ledger": "committed_at", "topic": "captured_at", "facts": "ingested_at", "projection": "applied_at"}


def trace_transactions(seen: dict[str, DataFrame]) -> DataFrame:
    """One row per tx_id with its earliest time at each place, and the first place that lacks it.

    ``seen`` has (tx_id, at) for each of ``PLACES``.  Rows are combined before the one shuffle, so repeats cost little.
    """
    rows = reduce(DataFrame.unionAll, [seen[place].select("tx_id", "at", F.lit(place).alias("place")) for place in PLACES])
    here = {place: F.col("place") == place for place in PLACES}
    found = rows.where(non_empty(F.col("tx_id"))).groupBy("tx_id").agg(
        *[F.min(F.when(here[place], F.col("at"))).alias(time) for place, time in PLACES.items()],
        *[F.bool_or(here[place]).alias(f"in_{place}") for place in PLACES],
    )
    missing = F.coalesce(*[F.when(~F.col(f"in_{place}"), place) for place in PLACES])
    return found.select("tx_id", *PLACES.values(), missing.alias("missing_at"))
