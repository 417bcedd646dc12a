"""Approximate reports stay within their stated error; plans stay JVM-side and parse once."""

from __future__ import annotations

import pytest
from tallystream.operators import envelope as env
from tallystream.operators.facts import top_accounts_approx
from tallystream.plans import decode_jobs, fact_jobs, ledger_jobs, posting_jobs
from tallystream.plans.inputs import decoded_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_distinct_accounts_approx_within_five_percent(spark, tables):
    exact = {r.source: r.accounts for r in fact_jobs.distinct_accounts_exact(spark, tables).collect()}
    approx = {r.source: r.accounts for r in fact_jobs.distinct_accounts_approx(spark, tables).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_top_accounts_approx_bounds(spark, tables):
    facts = spark.read.parquet(f"{tables}/tx_facts.parquet").where("coalesce(account_id, '') <> ''")
    counts = {r.account_id: r["count"] for r in facts.groupBy("account_id").count().collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    got = {r.account_id: r.facts for r in fact_jobs.top_accounts_approx(spark, tables, 10).collect()}
    assert len(got) <= 10
    for acc, est in got.items():
        assert abs(est - counts[acc]) <= 0.005 * n
    for acc, c in counts.items():
        if c > kth + 0.01 * n:
            assert acc in got


def test_top_accounts_approx_merges_in_groups(spark):
    facts = spark.range(0, 3000, 1, 100).selectExpr("concat('a', cast(sqrt(id) as int)) as account_id")
    top = top_accounts_approx(facts, 2)
    assert [(r.account_id, r.facts) for r in top.collect()] == [("a53", 107), ("a52", 105)]
    assert "approx_top_k_combine" in _plan(top)
    assert top_accounts_approx(facts.limit(0)).collect() == []


def test_lag_quantiles_approx_rank_error(spark, tables):
    lags = decoded_records(spark, tables)
    from tallystream.operators.records import capture_lags

    per_partition = {}
    for r in capture_lags(lags).collect():
        per_partition.setdefault(r.partition, []).append(r.lag_ms)
    got = decode_jobs.capture_lag_quantiles_approx(spark, tables).collect()
    for r in got:
        values = sorted(per_partition[r.partition])
        assert r.events == len(values)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def _plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_decoding_parses_each_value_once_without_python(spark, tables):
    kept = env.require_after(env.filter_inserts(decoded_records(spark, tables)))
    plan = _plan(env.extract_facts(kept))
    # One typed parse per record, plus a general parse guarded to run only for records the typed parse rejects.
    assert plan.count("from_json") == 2
    assert "THEN from_json" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["parse_post_requests", "update_running", "open_accounts"])
def test_requests_are_parsed_once(spark, tables, name):
    assert _plan(getattr(posting_jobs, name)(spark, tables)).count("from_json") == 1


def test_scans_prune_columns_and_push_filters(spark, tables):
    stmt = ledger_jobs.account_statement(spark, tables)
    plan = _plan(stmt)
    assert "EqualTo(account_id,acc-clearing-0001)" in plan
    assert "GreaterThanOrEqual(created_at," in plan
    rollup = _plan(fact_jobs.rollup_facts(spark, tables))
    assert "ReadSchema: struct<source:string,amount_cents:bigint,ingested_at:timestamp>" in rollup


def test_hot_account_uses_partial_aggregation(spark, tables):
    plan = _plan(fact_jobs.facts_latest_balance(spark, tables))
    assert plan.count("SortAggregate") + plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 2


def test_backfill_adds_each_missing_transaction_once(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        tables_dir, root = str(data_root / folder), str(tmp_path / folder)
        topic = {r.tx_id for r in decode_jobs.extract_facts_nullable(spark, tables_dir).collect() if r.tx_id}
        stored = {r.tx_id for r in spark.read.parquet(f"{tables_dir}/tx_facts.parquet").select("tx_id").collect()}
        added = fact_jobs.backfill_facts(spark, tables_dir, root).collect()
        assert sorted(r.tx_id for r in added) == sorted(topic - stored)
        assert all(r.source == "spark" and r.ingested_at for r in added)
        assert fact_jobs.backfill_facts(spark, tables_dir, root).count() == 0
