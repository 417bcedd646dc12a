"""Ledger jobs: audits, constraint checks and account reports over ``ledger_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import ledger as lg
from tallystream.operators import month_close
from tallystream.plans.inputs import table

# Defaults for the parameterised reports: the clearing account, the whole
# activity span, and a cut-off in the middle of it.
DEFAULT_ACCOUNT = "acc-clearing-0001"
DEFAULT_FROM = "2026-01-01T00:00:00Z"
DEFAULT_TO = "2026-07-01T00:00:00Z"
DEFAULT_AS_OF = "2026-02-14T00:00:00Z"


def audit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence gaps, repeated sequences and balance-chain breaks per line."""
    return lg.audit_ledger(table(spark, tables_dir, "ledger_lines"))


def check_ledger_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null, length and uniqueness violations in the stored tables."""
    names = ["ledger_lines", "ledger_prior", "account_running", "account_projection", "processed_ids"]
    return lg.check_constraints({n: table(spark, tables_dir, n) for n in names})


def running_vs_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The writer's running state against the ledger's last line per account."""
    return lg.running_vs_ledger(table(spark, tables_dir, "ledger_lines"), table(spark, tables_dir, "account_running"))


def balance_as_of(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """Every account's balance as of a point in time."""
    return lg.balance_as_of(table(spark, tables_dir, "ledger_lines"), at)


def account_statement(
    spark: SparkSession,
    tables_dir: str,
    account_id: str = DEFAULT_ACCOUNT,
    start: str = DEFAULT_FROM,
    end: str = DEFAULT_TO,
) -> DataFrame:
    """One account's lines in a time range, in sequence order."""
    return lg.account_statement(table(spark, tables_dir, "ledger_lines"), account_id, start, end)


def overdraft_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that went below zero: when first, how deep, how often."""
    return lg.overdraft_report(table(spark, tables_dir, "ledger_lines"))


def ledger_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: lines, credits, debits and closing balance."""
    return lg.ledger_daily_rollup(table(spark, tables_dir, "ledger_lines"))


def close_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's month: opening and closing balance, movements, average balance and share of time overdrawn."""
    return month_close.close_months(table(spark, tables_dir, "ledger_lines"))
