"""Closing the books: balances, movements, average balance and time overdrawn for each account and month.

An account's balance is that of its line with the highest sequence so far, which need not be the line created last.  So
lines are followed in order of creation, and the highest sequence yet gives the balance.  That is done for
each account and day at once, starting from what earlier days left, so a busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def balance(line: str) -> Column:
    """The balance a line left, or 0 before an account's first line."""
    return F.coalesce(F.col(line)["balance_after"], F.lit(0).cast("long"))


def daily_balances(ledger: DataFrame) -> DataFrame:
    """One row per account and UTC day with lines: its movements, its highest line, and its balance summed over time.

    ``held`` is the balance times days, and ``overdrawn`` the days below zero.
    """
    lines = ledger.where(F.col("created_at").isNotNull()).select(
        "account_id",
        F.unix_micros("created_at").alias("at"),
        F.expr(f"unix_micros(created_at) div {DAY}").alias("day"),
        "amount_cents",
        F.struct("event_seq", "id", "balance_after").alias("line"),
    )
    before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy("account_id", "day").agg(F.max("line").alias("line")).select(
        "account_id", (F.col("day") * DAY).alias("at"), "day", F.lit(None).cast("long").alias("amount_cents"), F.max("line").over(before).alias("line")
    )
    steps = lines.withColumn("lines", F.lit(1)).unionAll(carried.withColumn("lines", F.lit(0)))
    in_order = Window.partitionBy("account_id", "day").orderBy("at")
    share = (F.coalesce(F.lead("at").over(in_order), (F.col("day") + 1) * DAY) - F.col("at")) / F.lit(float(DAY))
    held = steps.withColumn("share", share).withColumn("line", F.max("line").over(in_order))
    return held.groupBy("account_id", "day").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.greatest("amount_cents", F.lit(0))).alias("credits"),
        F.sum(F.least("amount_cents", F.lit(0))).alias("debits"),
        F.max("line").alias("line"),
        F.sum(balance("line") * F.col("share")).alias("held"),
        F.sum(F.when(balance("line") < 0, F.col("share")).otherwise(0.0)).alias("overdrawn"),
    )


def close_months(ledger: DataFrame) -> DataFrame:
    """One row per account and UTC month, from the account's first line to the table's last month.

    Lines without a creation time are left out.  ``unexplained`` is what the movements leave open between the two balances.
    """
    latest = ledger.agg(F.expr(f"max(unix_micros(created_at)) div {DAY}")).first()[0]
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    days = daily_balances(ledger).withColumn("date", date).withColumn("month", F.trunc("date", "month").cast("date"))
    month_end = F.add_months("month", 1)
    in_month = Window.partitionBy("account_id", "month").orderBy("day")
    idle = F.datediff(F.coalesce(F.lead("date").over(in_month), month_end), F.col("date")) - 1
    months = (
        days.withColumn("idle", idle)
        .groupBy("account_id", "month")
        .agg(
            *[F.sum(c).alias(c) for c in ("lines", "credits", "debits")],
            F.max("line").alias("line"),
            F.min("date").alias("first"),
            F.sum(F.col("held") + balance("line") * F.col("idle")).alias("held"),
            F.sum(F.col("overdrawn") + F.when(balance("line") < 0, F.col("idle")).otherwise(0)).alias("overdrawn"),
        )
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    until = F.coalesce(
        F.add_months(F.lead("month").over(by_month), -1), F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.lit(latest).cast("int")), "month")
    )
    spans = months.select(
        "*",
        F.max("line").over(by_month).alias("closed"),
        F.max("line").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("opened"),
        F.sequence("month", until.cast("date"), F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    active = F.col("month") == F.col("of")
    length = F.datediff(F.add_months("month", 1), F.col("month"))
    lead_in = F.datediff("first", "month")
    opening, closing = F.when(active, balance("opened")).otherwise(balance("closed")), balance("closed")
    moved = {c: F.when(active, F.col(c)).otherwise(0).cast("long") for c in ("lines", "credits", "debits")}
    average = (F.col("held") + balance("opened") * lead_in) / length
    overdrawn = (F.col("overdrawn") + F.when(balance("opened") < 0, lead_in).otherwise(0)) / length
    return spans.select("*", F.explode("months").alias("of")).select(
        "account_id",
        F.col("of").alias("month"),
        opening.alias("opening_balance"),
        closing.alias("closing_balance"),
        *[F.coalesce(value, F.lit(0).cast("long")).alias(c) for c, value in moved.items()],
        (closing - opening - F.coalesce(moved["credits"], F.lit(0)) - F.coalesce(moved["debits"], F.lit(0))).alias("unexplained"),
        F.when(active, average).otherwise(closing.cast("double")).alias("average_balance"),
        F.when(active, overdrawn).otherwise((closing < 0).cast("double")).alias("overdrawn_share"),
    )
