"""Requests posted, published and projected in one job equal the sequential rule."""

from __future__ import annotations

import json

import pytest
import sequential_rules as rules

from tallystream.functions import tx_id_for_request
from tallystream.plans.post_and_project import post_capture_project


def expected(spark, tables):
    """The projection by account key, with the tx_id of each line that a request posted."""

    def rows(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]

    requests = rows("post_requests", "request_id", "body")
    stored = rows("account_projection", "account_id", "balance_cents", "last_event_seq", "last_tx_id")
    final = rules.post_then_project(
        requests, rows("account_running", "account_id", "balance_cents", "next_seq"), stored, []
    )
    ids = spark.createDataFrame([(rid,) for rid in {r[0] for r in requests}], "id long")
    tx_ids = {r.id: r.tx for r in ids.select("id", tx_id_for_request(ids.id).alias("tx")).collect()}
    return {k: (a, b, s, tx_ids[t[1]] if isinstance(t, tuple) else t) for k, (a, b, s, t) in final.items()}


def projected(spark, tables):
    rows = post_capture_project(spark, tables).collect()
    found = {rules.fold(r.account_id): (r.account_id, r.balance_cents, r.last_event_seq, r.last_tx_id) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_the_sequential_rule(spark, data_root, folder):
    tables = str(data_root / folder)
    assert projected(spark, tables) == expected(spark, tables)


def test_a_new_account_takes_the_spelling_of_its_first_request(spark, tmp_path):
    # Made-up requests: each new account is spelled in two ways.
    bodies = [
        (i, json.dumps({"accountId": f"new-{i % 12}" if i < 12 else f"NEW-{i % 12}", "amountCents": i})) for i in range(24)
    ]
    tables = {
        "post_requests": (bodies, "request_id long, body string"),
        "account_running": ([("old", 5, 1)], "account_id string, balance_cents long, next_seq long"),
        "account_projection": (
            [("old", 5, 1, "t", None)],
            "account_id string, balance_cents long, last_event_seq long, last_tx_id string, updated_at timestamp",
        ),
        "processed_ids": ([("t", None)], "tx_id string, applied_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "post_requests":
            table = table.selectExpr("request_id", "current_timestamp() AS received_at", "body")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = projected(spark, str(tmp_path))
    assert found == expected(spark, str(tmp_path))
    assert {row[0] for row in found.values()} == {"old", *(f"new-{i}" for i in range(12))}
