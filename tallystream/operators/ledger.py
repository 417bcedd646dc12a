"""Checks and reports over the stored ledger and the writer's state.

Accounts compare exactly here (case and spaces count): these jobs audit what
is stored, byte for byte.  Per-account "last line" questions use
``max_by``/``min_by`` aggregates (partial aggregation, skew-safe); the one
neighbour question (``audit_ledger``) uses the chunked keyed lag.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import utc_date
from tallystream.operators.scan import DEFAULT_CHUNK_WIDTH, chunk_of, keyed_previous


def _last():
    """Order of lines within an account: sequence, then id."""
    return F.struct(F.col("event_seq"), F.col("id"))


def audit_ledger(lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Sequence gaps, repeated sequences and balance-chain breaks, one row per (line, issue).

    Lines are ordered per account by (event_seq, id).  A first line must have
    sequence 1 and, if so, a balance equal to its amount; later lines must
    follow the previous sequence by exactly 1 and its balance by the amount.
    """
    with_prev = keyed_previous(
        lines.select("id", "account_id", "event_seq", "amount_cents", "balance_after"),
        keys=["account_id"],
        order=["event_seq", "id"],
        chunk=[chunk_of(F.greatest(F.col("event_seq"), F.lit(0)), chunk_width)],
        values=["event_seq", "balance_after"],
    )
    first = F.col("prev_event_seq").isNull()
    gap = (first & (F.col("event_seq") != 1)) | (
        ~first & (F.col("event_seq") > F.try_add(F.col("prev_event_seq"), F.lit(1)))
    )
    repeat = ~first & (F.col("event_seq") == F.col("prev_event_seq"))
    expected = F.when(first, F.col("amount_cents")).otherwise(
        F.try_add(F.col("prev_balance_after"), F.col("amount_cents"))
    )
    chain_checked = ~first | (F.col("event_seq") == 1)
    balance_break = chain_checked & ~F.col("balance_after").eqNullSafe(expected)
    issues = F.array_compact(
        F.array(
            F.when(gap, F.lit("gap")),
            F.when(repeat, F.lit("repeat")),
            F.when(balance_break, F.lit("balance_break")),
        )
    )
    return with_prev.select("id", "account_id", "event_seq", F.explode(issues).alias("issue"))


# Stored-table rules: primary key, columns that may hold NULL, and the
# length limits of the row store.
CONSTRAINTS = {
    "ledger_lines": {"pk": "id", "nullable": (), "unique": ("id", "tx_id"),
                     "max_length": {"account_id": 64, "tx_id": 128}},
    "ledger_prior": {"pk": "id", "nullable": (), "unique": ("id", "tx_id"),
                     "max_length": {"account_id": 64, "tx_id": 128}},
    "account_running": {"pk": "account_id", "nullable": (), "unique": ("account_id",),
                        "max_length": {"account_id": 64}},
    "account_projection": {"pk": "account_id", "nullable": ("last_tx_id",), "unique": ("account_id",),
                           "max_length": {"account_id": 64, "last_tx_id": 128}},
    "processed_ids": {"pk": "tx_id", "nullable": (), "unique": ("tx_id",),
                      "max_length": {"tx_id": 128}},
}


def check_constraints(tables: dict[str, DataFrame], rules: dict | None = None) -> DataFrame:
    """Not-null, length and uniqueness violations, one row per (table, rule, column, value)."""
    rules = rules or CONSTRAINTS
    parts = []
    for name, df in tables.items():
        spec = rules[name]
        pk_text = F.col(spec["pk"]).cast("string")
        checks = []
        for c in df.columns:
            if c not in spec["nullable"]:
                checks.append(("not_null", c, F.col(c).isNull()))
        for c, limit in spec["max_length"].items():
            checks.append(("max_length", c, F.length(F.col(c)) > limit))
        flagged = df.select(
            pk_text.alias("_pk"),
            F.array_compact(
                F.array(
                    *[
                        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                        for rule, col, cond in checks
                    ]
                )
            ).alias("_hits"),
        ).where(F.size("_hits") > 0)
        row_rules = (
            flagged.select("_pk", F.explode("_hits").alias("h"))
            .groupBy("h.rule", "h.column_name", F.col("_pk").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rule", "column_name", "value", "rows")
        )
        parts.append(row_rules)
        for c in spec["unique"]:
            dup = (
                df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit("unique").alias("rule"),
                    F.lit(c).alias("column_name"),
                    "value",
                    "rows",
                )
            )
            parts.append(dup)
    return reduce(DataFrame.unionByName, parts)


def running_vs_ledger(lines: DataFrame, running: DataFrame) -> DataFrame:
    """The writer's stored state against the ledger lines it should summarise."""
    per_account = lines.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max_by(F.struct("event_seq", "balance_after"), _last()).alias("_last"),
    )
    both = per_account.join(running, "account_id", "full")
    status = (
        F.when(F.col("next_seq").isNull() & F.col("balance_cents").isNull(), "no_running")
        .when(F.col("lines").isNull(), "no_lines")
        .when(
            (F.col("next_seq") == F.col("_last.event_seq"))
            & (F.col("balance_cents") == F.col("_last.balance_after")),
            "in_sync",
        )
        .otherwise("differs")
    )
    return both.select(
        "account_id",
        "lines",
        F.col("_last.event_seq").alias("ledger_seq"),
        F.col("_last.balance_after").alias("ledger_balance"),
        F.col("next_seq").alias("running_seq"),
        F.col("balance_cents").alias("running_balance"),
        status.alias("status"),
    )


def balance_as_of(lines: DataFrame, at) -> DataFrame:
    """Every account's balance from its last line created at or before ``at``."""
    upto = lines.where(F.col("created_at") <= F.lit(at).cast("timestamp"))
    return (
        upto.groupBy("account_id")
        .agg(F.max_by(F.struct("balance_after", "event_seq", "id"), _last()).alias("r"))
        .select(
            "account_id",
            F.col("r.balance_after").alias("balance_cents"),
            F.col("r.event_seq").alias("event_seq"),
            F.col("r.id").alias("line_id"),
        )
    )


def account_statement(lines: DataFrame, account_id: str, start, end) -> DataFrame:
    """One account's lines with ``start <= created_at < end``, in sequence order."""
    return (
        lines.where(
            (F.col("account_id") == F.lit(account_id))
            & (F.col("created_at") >= F.lit(start).cast("timestamp"))
            & (F.col("created_at") < F.lit(end).cast("timestamp"))
        )
        .select("id", "event_seq", "amount_cents", "balance_after", "created_at")
        .orderBy("event_seq", "id")
    )


def overdraft_report(lines: DataFrame) -> DataFrame:
    """Accounts that went below zero: first time, deepest balance, negative lines."""
    negative = F.col("balance_after") < 0
    return (
        lines.groupBy("account_id")
        .agg(
            F.min_by(F.col("created_at"), F.when(negative, _last())).alias("first_negative_at"),
            F.min("balance_after").alias("min_balance"),
            F.count_if(negative).alias("negative_lines"),
        )
        .where(F.col("negative_lines") > 0)
    )


def ledger_daily_rollup(lines: DataFrame) -> DataFrame:
    """Per account and UTC day: lines, credits, debits and closing balance."""
    amount = F.col("amount_cents")
    return (
        lines.withColumn("day", utc_date("created_at"))
        .groupBy("account_id", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("long").alias("credits"),
            F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast("long").alias("debits"),
            F.max_by("balance_after", _last()).alias("closing_balance"),
        )
    )
