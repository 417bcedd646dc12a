"""Analytics over the append-only fact table.

The fact table is fed by several independent ingest paths and keeps every
delivery: redeliveries, sink retries and the same transaction under several
sources.  These reports describe, reconcile and clean it.  Each is a
group-by with map-side partial aggregation (so a hot account or source is
combined before the shuffle) or a top-N that Spark plans as
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import checked_long, commit_time, non_empty, utc_date

FACT_COLUMNS = ["source", "tx_id", "account_id", "amount_cents", "event_seq", "balance_after"]
VALUES = ["account_id", "amount_cents", "event_seq", "balance_after"]
#: Frequent-items sketches that are left for the last merge.
SKETCHES = 32


def with_tx(facts: DataFrame) -> DataFrame:
    return facts.where(non_empty(F.col("tx_id")))


def with_account(facts: DataFrame) -> DataFrame:
    return facts.where(non_empty(F.col("account_id")))


def find_double_writes(facts: DataFrame) -> DataFrame:
    """Transactions stored in more than one fact row, within or across sources."""
    return (
        with_tx(facts)
        .groupBy("tx_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source").alias("sources"))
        .where(F.col("copies") > 1)
    )


def rollup_facts(facts: DataFrame) -> DataFrame:
    """Counts and amount sums by (source, UTC day), per source, and in total."""
    gid = F.grouping_id("source", "day")
    return (
        facts.withColumn("day", utc_date("ingested_at"))
        .rollup("source", "day")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.sum("amount_cents").alias("amount_cents"),
            gid.alias("_gid"),
        )
        .select(
            "source",
            "day",
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "facts",
            F.col("amount_cents").cast("long").alias("amount_cents"),
        )
    )


def distinct_accounts(facts: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts per source, plus a NULL-source row for all sources."""
    agg = (
        F.approx_count_distinct("account_id", rsd).alias("accounts")
        if approx
        else F.count_distinct("account_id").alias("accounts")
    )
    acc = with_account(facts).select("source", "account_id")
    per_source = acc.groupBy("source").agg(agg)
    overall = acc.agg(agg).select(F.lit(None).cast("string").alias("source"), "accounts")
    return per_source.unionByName(overall).select("source", F.col("accounts").cast("long"))


def account_counts(facts: DataFrame) -> DataFrame:
    return with_account(facts).groupBy("account_id").agg(F.count(F.lit(1)).alias("facts"))


def top_accounts(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most fact rows; ties by account_id (binary order)."""
    ranked = account_counts(facts).orderBy(F.col("facts").desc(), F.col("account_id").asc()).limit(k)
    order = Window.orderBy(F.col("facts").desc(), F.col("account_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "account_id", "facts"
    )


def top_accounts_approx(facts: DataFrame, k: int = 10, tracked: int = 100000) -> DataFrame:
    """Frequent accounts from a mergeable frequent-items sketch.

    A sketch keeps at most ``tracked`` counters, so memory stays bounded
    however many accounts exist; its count error shrinks as ``tracked``
    grows.  Input partitions are merged in ``SKETCHES`` groups first, so the
    last task merges that many sketches however large the input is.
    """
    groups = (
        with_account(facts)
        .select("account_id", (F.spark_partition_id() % SKETCHES).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(account_id, {int(tracked)})").alias("sketch"))
    )
    # Combining fails on no sketch at all; with a grouping key, no facts give no rows.
    merged = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    sketch = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    return sketch.select(F.inline("top")).select(
        F.col("item").alias("account_id"), F.col("count").cast("long").alias("facts")
    )


def recent_facts(facts: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently ingested fact rows (six columns)."""
    return facts.orderBy(
        F.col("ingested_at").desc_nulls_last(),
        F.col("tx_id").asc_nulls_last(),
        F.col("source").asc_nulls_last(),
    ).limit(n).select(*FACT_COLUMNS)


def reconcile_facts_to_ledger(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per transaction: missing (ledger only), unknown (facts only), match or differs.

    Facts are summarised per tx_id before the join (row count, NULL count,
    lowest and highest value tuple, combined map-side), so each side
    shuffles once: every fact row equals the ledger line exactly when none
    has a NULL and the lowest and highest tuples both equal the line.
    """
    values = F.struct(*[F.col(c) for c in VALUES])
    any_null = F.lit(False)
    for c in VALUES:
        any_null = any_null | F.col(c).isNull()
    summary = with_tx(facts).groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(any_null).alias("_nulls"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    lines = (
        ledger.where(non_empty(F.col("tx_id")))
        .groupBy("tx_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in VALUES]), F.col("id")).alias("_line"))
    )
    both = summary.join(lines, "tx_id", "full")
    same = (F.col("_nulls") == 0) & (F.col("_lo") == F.col("_line")) & (F.col("_hi") == F.col("_line"))
    status = (
        F.when(F.col("copies").isNull(), "missing")
        .when(F.col("_line").isNull(), "unknown")
        .when(F.coalesce(same, F.lit(False)), "match")
        .otherwise("differs")
    )
    return both.select(
        "tx_id", status.alias("status"), F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies")
    )


def source_coverage(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per source: rows, distinct tx_ids, how many are ledger tx_ids, ingest range."""
    totals = facts.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    pairs = with_tx(facts).select("source", "tx_id").distinct()
    known = ledger.select("tx_id").distinct().withColumn("_known", F.lit(1))
    matched = pairs.join(known, "tx_id", "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("distinct_tx"), F.count("_known").alias("ledger_tx")
    )
    return totals.join(matched, "source", "left").select(
        "source",
        "rows",
        F.coalesce("distinct_tx", F.lit(0)).cast("long").alias("distinct_tx"),
        F.coalesce("ledger_tx", F.lit(0)).cast("long").alias("ledger_tx"),
        "first_ingested_at",
        "last_ingested_at",
    )


def compare_ingest_paths(facts: DataFrame) -> DataFrame:
    """For tx_ids stored by two or more sources: do all their rows agree (NULL equals NULL)?"""
    values = F.struct(*[F.col(c) for c in VALUES])
    return (
        with_tx(facts)
        .groupBy("tx_id")
        .agg(
            F.count_distinct("source").alias("sources"),
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
        )
        .where(F.col("sources") >= 2)
        .select("tx_id", "sources", F.col("_lo").eqNullSafe(F.col("_hi")).alias("agree"))
    )


def _nulls_last(col: str) -> list[Column]:
    return [F.col(col).isNull(), F.col(col)]


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """One row per tx_id: earliest ingest, then source, then sequence and amount (NULLs last)."""
    cols = [*FACT_COLUMNS, "ingested_at"]
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(
        F.col("ingested_at"), F.col("source"), *_nulls_last("event_seq"), *_nulls_last("amount_cents")
    )
    return (
        with_tx(facts)
        .groupBy("tx_id")
        .agg(F.min_by(row, rank).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def _empty_text(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def check_fact_values(facts: DataFrame) -> DataFrame:
    """Per source: rows carrying missing, empty or zero-filled values."""
    any_null = F.col("amount_cents").isNull() | F.col("event_seq").isNull() | F.col("balance_after").isNull()
    all_zero = (F.col("amount_cents") == 0) & (F.col("event_seq") == 0) & (F.col("balance_after") == 0)
    return facts.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_empty_text("tx_id")).alias("tx_missing"),
        F.count_if(_empty_text("account_id")).alias("account_missing"),
        F.count_if(any_null).alias("null_numbers"),
        F.count_if(F.coalesce(all_zero, F.lit(False))).alias("zero_rows"),
    )


def facts_latest_balance(facts: DataFrame) -> DataFrame:
    """Each account's latest balance as the fact table sees it."""
    counted = with_account(facts).where(
        F.col("event_seq").isNotNull() & F.col("balance_after").isNotNull()
    )
    row = F.struct("event_seq", "balance_after", "tx_id")
    rank = F.struct(
        F.bitwise_not("event_seq"), F.bitwise_not(F.unix_micros("ingested_at")), F.col("tx_id")
    )
    return (
        counted.groupBy("account_id")
        .agg(F.min_by(row, rank).alias("r"))
        .select(
            "account_id",
            F.col("r.event_seq").alias("event_seq"),
            F.col("r.balance_after").alias("balance_cents"),
            F.col("r.tx_id").alias("tx_id"),
        )
    )


def account_totals(facts: DataFrame) -> DataFrame:
    """Per account: fact rows (repeats included) and the sum of non-null amounts."""
    return with_account(facts).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.coalesce(F.sum("amount_cents"), F.lit(0)).cast("long").alias("amount_cents"),
    )


def missing_facts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The first delivery of each transaction that ``stored`` holds under no source.

    ``candidates`` are fact rows with their topic position.  Ids compare exactly, and rows without one are left out.
    """
    first = with_tx(candidates).groupBy("tx_id").agg(
        F.min_by(F.struct("source", *VALUES), F.struct("topic", "partition", "offset")).alias("fact")
    )
    known = with_tx(stored).select("tx_id").distinct()
    return first.join(known, "tx_id", "left_anti").select("tx_id", "fact.*").select(*FACT_COLUMNS)


def correcting_facts(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each (tx_id, account_id) whose amounts add up differently in the two tables, a fact with the difference.

    Ids compare exactly, and NULL is an id like any other.  Both tables go through one group-by, combined before its shuffle.
    """
    pair = ["tx_id", "account_id"]
    line = F.struct("event_seq", "balance_after")
    posted = ledger.select(*pair, F.col("amount_cents").alias("target"), F.lit(None).cast("long").alias("actual"), "id", line.alias("line"))
    stored = facts.select(
        *pair, F.lit(None).cast("long").alias("target"), F.col("amount_cents").alias("actual"), F.lit(None).cast("long").alias("id"), line.alias("line")
    )
    wide = "decimal(38,0)"
    gap = F.coalesce(F.sum(F.col("target").cast(wide)), F.lit(0)) - F.coalesce(F.sum(F.col("actual").cast(wide)), F.lit(0))
    return (
        posted.unionAll(stored)
        .groupBy(*pair)
        .agg(gap.alias("gap"), F.max_by("line", "id").alias("line"))
        .where("gap != 0")
        .select(F.lit("correction").alias("source"), *pair, checked_long(F.col("gap"), "correction").alias("amount_cents"), "line.*")
    )


def stamp_ingest_time(facts: DataFrame, at=None) -> DataFrame:
    """Default a missing ``ingested_at`` to the write time (ms)."""
    return facts.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), commit_time(at)))
