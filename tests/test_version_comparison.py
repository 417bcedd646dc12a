"""Comparing two ledger versions: every change is found, and equal ranges are left out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallystream.operators.capture import change_events, differing_ranges, within_ranges
from tallystream.sources.tables import LEDGER


@pytest.fixture(scope="module")
def old(spark):
    rows = spark.range(-5000, 95_000).select(
        "id",
        F.concat(F.lit("account "), F.col("id") % 100).alias("account_id"),
        F.concat(F.lit("t"), "id").alias("tx_id"),
        F.lit(5).cast("long").alias("amount_cents"),
        F.col("id").alias("event_seq"),
        F.col("id").alias("balance_after"),
        F.timestamp_seconds("id").alias("created_at"),
    )
    return rows.select(*LEDGER.names)


def test_few_changes_in_a_large_table(spark, old):
    edited = F.when(F.col("id") == 40_000, 7).otherwise(F.col("amount_cents")).cast("long")
    new = old.where("id != -3").withColumn("amount_cents", edited).union(old.where("id = 5").withColumn("id", F.lit(200_000).cast("long")))
    ranges = differing_ranges(old, new)
    assert sorted(r.range for r in ranges.collect()) == [-1, 40_000 // 4096, 200_000 // 4096]
    narrow = [within_ranges(version, ranges) for version in (old, new)]
    assert sum(rows.count() for rows in narrow) <= 4 * 4096 + 1
    assert {(r.id, r.op) for r in change_events(*narrow).collect()} == {(-3, "d"), (40_000, "u"), (200_000, "c")}


def test_equal_versions_have_no_differing_range(old):
    assert differing_ranges(old, old.repartition(3)).count() == 0


def test_a_value_that_moves_between_columns_is_a_change(spark):
    row = (1, "x", None, 5, 1, 5, None)
    moved = (1, None, "x", 5, 1, 5, None)
    tables = [spark.createDataFrame([r], LEDGER) for r in (row, moved)]
    assert differing_ranges(*tables).count() == 1
    assert differing_ranges(tables[0], tables[0].union(tables[0]).union(tables[0])).count() == 1
