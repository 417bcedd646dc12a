"""Fact-table jobs: append, report, reconcile and clean ``tx_facts``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import commit_time
from tallystream.operators import active_accounts as active
from tallystream.operators import facts as fx
from tallystream.operators import trace
from tallystream.operators.active_accounts import summarize_days
from tallystream.operators.envelope import filter_inserts, require_after
from tallystream.plans.decode_jobs import extract_facts_nullable
from tallystream.plans.inputs import decoded_records, table
from tallystream.sources.fact_files import FactFiles
from tallystream.sources.facts_store import append_facts as append
from tallystream.sources.store import VersionedStore, new_run_dir
from tallystream.sources.tables import table_path


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "tx_facts")


def append_facts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append tx_facts to an empty fact store and read the store back."""
    root = store_root or new_run_dir(spark, "append_facts")
    append(_facts(spark, tables_dir), root)
    return spark.read.parquet(root).select(*fx.FACT_COLUMNS, "ingested_at")


def find_double_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions stored in more than one fact row: copies and distinct sources."""
    return fx.find_double_writes(_facts(spark, tables_dir))


def rollup_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact counts and amount sums by source and UTC ingest day, with subtotals and a total."""
    return fx.rollup_facts(_facts(spark, tables_dir))


def distinct_accounts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per source and over all sources."""
    return fx.distinct_accounts(_facts(spark, tables_dir), approx=False)


def distinct_accounts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per source and overall, estimated with HyperLogLog (1% relative error)."""
    return fx.distinct_accounts(_facts(spark, tables_dir), approx=True)


def top_accounts_exact(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k accounts with the most fact rows, ranked."""
    return fx.top_accounts(_facts(spark, tables_dir), k)


def top_accounts_approx(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent accounts from a bounded-memory frequent-items sketch."""
    return fx.top_accounts_approx(_facts(spark, tables_dir), k)


def recent_facts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most recently ingested fact rows."""
    return fx.recent_facts(_facts(spark, tables_dir), n)


def reconcile_facts_to_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: missing, unknown, match or differs between facts and ledger."""
    return fx.reconcile_facts_to_ledger(_facts(spark, tables_dir), table(spark, tables_dir, "ledger_lines"))


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest source: rows, distinct transactions, how many are ledger lines, ingest time range."""
    return fx.source_coverage(_facts(spark, tables_dir), table(spark, tables_dir, "ledger_lines"))


def compare_ingest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For transactions stored by several sources: do their values agree?"""
    return fx.compare_ingest_paths(_facts(spark, tables_dir))


def dedupe_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean fact view: one row per transaction."""
    return fx.dedupe_facts(_facts(spark, tables_dir))


def check_fact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows with missing, empty or zero-filled values."""
    return fx.check_fact_values(_facts(spark, tables_dir))


def facts_latest_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's latest balance as the fact table sees it."""
    return fx.facts_latest_balance(_facts(spark, tables_dir))


def backfill_facts(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, at: datetime | None = None
) -> DataFrame:
    """Append the transactions that the fact table lacks from the retained topic; return the rows added.

    The stored table is read in place and what is added goes beside it under ``store_root``, so
    a second run there finds nothing to add.
    """
    store, last = _facts_in_place(spark, tables_dir, store_root or new_run_dir(spark, "backfill_facts"))
    missing = fx.missing_facts(extract_facts_nullable(spark, tables_dir), store.appends("facts", last))
    store.write(last + 1, appends={"facts": missing.withColumn("ingested_at", commit_time(at))})
    return store.appends("facts", last + 1, since=last)


def _facts_in_place(spark: SparkSession, tables_dir: str, root: str) -> tuple[VersionedStore, int]:
    """A store that starts from tx_facts where it is, and its last version."""
    store = VersionedStore(spark, root)
    if not store.is_committed(0):
        store.adopt({"facts": table_path(tables_dir, "tx_facts")})
        store.write(0)
    return store, store.last_committed()


def correct_fact_totals(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, at: datetime | None = None
) -> DataFrame:
    """Append facts that make the summed amounts agree with the ledger again; return the rows added.

    Double writes, missed transactions and later edits all show as a difference.  Existing facts stay, and a second
    run on the same store finds nothing to add.
    """
    store, last = _facts_in_place(spark, tables_dir, store_root or new_run_dir(spark, "correct_fact_totals"))
    rows = fx.correcting_facts(store.appends("facts", last), table(spark, tables_dir, "ledger_lines"))
    store.write(last + 1, appends={"facts": rows.withColumn("ingested_at", commit_time(at))})
    return store.appends("facts", last + 1, since=last)


def merge_fact_files(facts: FactFiles) -> DataFrame:
    """Merge the small files that streaming ingest left, while others read and append; return the table."""
    facts.merge()
    return facts.read()


def take_in_days(store: VersionedStore, facts: DataFrame) -> int:
    """Store the daily account summaries of facts that no version has yet; returns the new version."""
    last = store.last_committed()
    version = 0 if last is None else last + 1
    store.write(version, appends={"days": summarize_days(facts)})
    return version


def rolling_active_accounts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Active accounts of the last 1, 7 and 30 days, for each day, by source and in all.

    Summaries are stored by source and day.  The newest day is taken in on its own, as a daily run does, and
    older facts are not read for it.
    """
    store = VersionedStore(spark, store_root or new_run_dir(spark, "rolling_active_accounts"))
    facts = _facts(spark, tables_dir)
    newest = facts.agg(F.date_trunc("day", F.max("ingested_at"))).first()[0]
    if newest is not None:
        take_in_days(store, facts.where(F.col("ingested_at") < F.lit(newest)))
    version = take_in_days(store, facts if newest is None else facts.where(F.col("ingested_at") >= F.lit(newest)))
    return active.rolling_active_accounts(store.appends("days", version))


def trace_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each transaction passed the ledger, the topic, the facts and the projection, and where it got lost."""
    captured = require_after(filter_inserts(decoded_records(spark, tables_dir)))
    return trace.trace_transactions(
        {
            "ledger": table(spark, tables_dir, "ledger_lines").select("tx_id", F.col("created_at").alias("at")),
            "topic": captured.select("tx_id", F.col("timestamp").alias("at")),
            "facts": _facts(spark, tables_dir).select("tx_id", F.col("ingested_at").alias("at")),
            "projection": table(spark, tables_dir, "processed_ids").select("tx_id", F.col("applied_at").alias("at")),
        }
    )
