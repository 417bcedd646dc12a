"""Corrections to fact totals and rolling account counts, against plain Python over the same rows."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tallystream.operators.active_accounts import rolling_active_accounts, summarize_days
from tallystream.operators.facts import correcting_facts
from tallystream.plans import fact_jobs
from tallystream.sources.store import new_run_dir
from tallystream.sources.tables import FACTS, LEDGER, read_table


def sums(rows, *key):
    out = defaultdict(int)
    for r in rows:
        out[tuple(r[k] for k in key)] += r.amount_cents or 0
    return {k: v for k, v in out.items() if v}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrected_facts_add_up_to_the_ledger(spark, data_root, folder):
    tables, root = str(data_root / folder), new_run_dir(spark, "correction_test")
    added = fact_jobs.correct_fact_totals(spark, tables, root).collect()
    facts, ledger = (read_table(spark, tables, t).collect() for t in ("tx_facts", "ledger_lines"))
    assert added and {r.source for r in added} == {"correction"}
    for key in (("tx_id", "account_id"), ("account_id",)):
        assert sums([*facts, *added], *key) == sums(ledger, *key)
    assert fact_jobs.correct_fact_totals(spark, tables, root).count() == 0


def test_corrections_on_odd_ids(spark):
    at = datetime(2026, 1, 1)
    ledger = [(1, "a", "t", 5, 1, 5, at), (2, "a", "t", 7, 2, 12, at), (3, None, "", 1, 1, 1, at), (4, "b", "u", None, 1, 0, at)]
    facts = [("spark", "t", "a", 5, 1, 5, at), ("flink", "t", "A", 3, 1, 3, at), ("flink", "", None, 1, 1, 1, at), ("spark", None, None, None, 1, 1, at)]
    found = correcting_facts(spark.createDataFrame(facts, FACTS), spark.createDataFrame(ledger, LEDGER)).collect()
    assert {tuple(r) for r in found} == {("correction", "t", "a", 7, 2, 12), ("correction", "t", "A", -3, None, None)}


def exact_counts(rows):
    """Every account of each (source, day), counted over the last 1, 7 and 30 days."""
    rows = [r for r in rows if r.ingested_at]
    active, days = defaultdict(set), [r.ingested_at.date() for r in rows]
    for r in rows:
        for source in {r.source, None}:
            active[source, r.ingested_at.date()] |= {r.account_id} - {None, ""}
    calendar = [min(days) + timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    return {
        (source, day): [len(set().union(*(active.get((source, day - timedelta(i)), ()) for i in range(n)))) for n in (1, 7, 30)]
        for source in {source for source, _ in active}
        for day in calendar
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_counts_are_close(spark, data_root, folder):
    found = fact_jobs.rolling_active_accounts(spark, str(data_root / folder)).collect()
    exact = exact_counts(read_table(spark, str(data_root / folder), "tx_facts").collect())
    assert len(found) == len(exact)
    for r in found:
        for estimate, count in zip(r[2:], exact[r.source, r.day]):
            assert abs(estimate - count) <= 0.05 * count, r


def test_new_days_and_late_facts_only_add_summaries(spark):
    def facts(*rows):
        return spark.createDataFrame([("s", "t", account, 1, 1, 1, datetime(2026, 1, day)) for account, day in rows], FACTS)

    stored = summarize_days(facts(("a", 1), ("b", 1), (None, 2)))
    later = stored.unionAll(summarize_days(facts(("c", 9), ("a", 9), ("", 9)))).unionAll(summarize_days(facts(("d", 2), ("a", 1))))
    found = {r.day.day: r[2:] for r in rolling_active_accounts(later).where("source = 's'").collect()}
    assert found[1] == (2, 2, 2) and found[2] == (1, 3, 3) and found[8] == (0, 1, 3) and found[9] == (2, 2, 4)
    assert rolling_active_accounts(stored.limit(0)).count() == 0
