"""Reconciling the read model and the stored spellings with the system of record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import store_key
from tallystream.operators.posting import keyed_running
from tallystream.operators.projection import keyed_projection

_AK = "_ak"


def reconcile_projection(projection: DataFrame, running: DataFrame) -> DataFrame:
    """Label each account in_sync, lagging, missing, orphan or mismatched.

    Accounts match under the store's collation and are spelled as in the
    running state when present there.
    """
    p = keyed_projection(projection).select(
        _AK,
        F.col("account_id").alias("_p_account"),
        F.col("last_event_seq").alias("projection_seq"),
        F.col("balance_cents").alias("projection_balance"),
    )
    r = keyed_running(running).select(
        _AK,
        F.col("account_id").alias("_r_account"),
        F.col("next_seq").alias("running_seq"),
        F.col("balance_cents").alias("running_balance"),
    )
    both = r.join(p, _AK, "full")
    status = (
        F.when(F.col("_p_account").isNull(), "missing")
        .when(F.col("_r_account").isNull(), "orphan")
        .when(
            (F.col("projection_seq") == F.col("running_seq"))
            & (F.col("projection_balance") == F.col("running_balance")),
            "in_sync",
        )
        .when(F.col("projection_seq") < F.col("running_seq"), "lagging")
        .otherwise("mismatched")
    )
    return both.select(
        F.coalesce("_r_account", "_p_account").alias("account_id"),
        status.alias("status"),
        "projection_seq",
        "running_seq",
        "projection_balance",
        "running_balance",
    )


def account_key_collisions(*spellings: DataFrame) -> DataFrame:
    """Spellings of one account that differ byte-wise but collide under the store's collation.

    Each input holds an ``account_id`` column, one row per occurrence.
    ``group_key`` is the group's smallest spelling in binary order.
    """
    occurrences = (
        reduce(DataFrame.unionByName, [s.select("account_id") for s in spellings])
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn(_AK, store_key("account_id"))
    )
    groups = (
        occurrences.groupBy(_AK)
        .agg(F.count(F.lit(1)).alias("_spellings"), F.min("account_id").alias("group_key"))
        .where(F.col("_spellings") >= 2)
    )
    return occurrences.join(groups, _AK).select("account_id", "group_key", "occurrences")


def projection_vs_ledger(projection: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each account's projected state with its last ledger line.

    Accounts match under the store's collation.  status: 'missing' (lines
    but no projection row), 'orphan' (projection row but no lines),
    'in_sync', 'behind' (projection sequence lower: the consumer trails the
    writer), 'ahead' (higher: lines were removed), or 'differs' (same
    sequence, different balance: a line was edited).  ``lag`` is the
    ledger's last sequence minus the projection's.
    """
    last = (
        lines.withColumn(_AK, store_key("account_id"))
        .groupBy(_AK)
        .agg(
            F.max_by(F.struct("event_seq", "balance_after", "account_id"), F.struct("event_seq", "id")).alias("l")
        )
        .select(
            _AK,
            F.col("l.account_id").alias("_l_account"),
            F.col("l.event_seq").alias("ledger_seq"),
            F.col("l.balance_after").alias("ledger_balance"),
        )
    )
    p = keyed_projection(projection).select(
        _AK,
        F.col("account_id").alias("_p_account"),
        F.col("last_event_seq").alias("projection_seq"),
        F.col("balance_cents").alias("projection_balance"),
    )
    both = last.join(p, _AK, "full")
    status = (
        F.when(F.col("_p_account").isNull(), "missing")
        .when(F.col("_l_account").isNull(), "orphan")
        .when(F.col("projection_seq") < F.col("ledger_seq"), "behind")
        .when(F.col("projection_seq") > F.col("ledger_seq"), "ahead")
        .when(F.col("projection_balance") == F.col("ledger_balance"), "in_sync")
        .otherwise("differs")
    )
    return both.select(
        F.coalesce("_p_account", "_l_account").alias("account_id"),
        status.alias("status"),
        "projection_seq",
        "ledger_seq",
        "projection_balance",
        "ledger_balance",
        (F.col("ledger_seq") - F.col("projection_seq")).alias("lag"),
    )
