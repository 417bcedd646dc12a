"""Streaming jobs equal their batch counterparts, also after a stop and restart."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from tallystream.plans import decode_jobs, posting_jobs, projection_jobs
from tallystream.streaming import capture, facts, fan_out, postings, projection, totals

FACT = ["topic", "partition", "offset", "source", "tx_id", "account_id", "amount_cents", "event_seq", "balance_after"]


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _state(df):
    return {r.account_id: (r.balance_cents, r.last_event_seq, r.last_tx_id) for r in df.collect()}


def _inserts_nullable(spark, tables):
    """Insert and read events as NULL-keeping facts, after image or not."""
    from tallystream.operators import envelope as env
    from tallystream.plans.inputs import decoded_records

    return env.extract_facts(env.filter_inserts(env.landed_once(decoded_records(spark, tables))), "spark")


def test_fact_paths_equal_batch_extraction(spark, tables):
    spark_path = facts.ingest_facts_spark(spark, tables)
    assert _bag(spark_path, FACT) == _bag(_inserts_nullable(spark, tables), FACT)
    flink = facts.ingest_facts_flink(spark, tables)
    assert _bag(flink, FACT) == _bag(decode_jobs.extract_facts_zero_fill(spark, tables, "flink"), FACT)
    engine = facts.ingest_facts_kafka_engine(spark, tables)
    inserts = decode_jobs.filter_insert_events(spark, tables).count()
    assert engine.count() == inserts
    assert engine.where("ingested_at is null").count() == 0
    union = facts.union_sources(spark, tables)
    assert _bag(union, FACT) == _bag(engine, FACT) + _bag(flink, FACT) + _bag(spark_path, FACT)


def test_fact_ingest_restart_adds_nothing_twice(spark, tables):
    resumed = facts.resume_facts_after_restart(spark, tables, stop_at_batch=1)
    assert _bag(resumed, FACT) == _bag(_inserts_nullable(spark, tables), FACT)


def test_dead_letter_stream_equals_batch(spark, tables):
    cols = ["topic", "partition", "offset"]
    assert _bag(facts.stream_dead_letters(spark, tables), cols) == _bag(
        decode_jobs.split_dead_letters(spark, tables), cols
    )


def test_projection_stream_equals_batch_and_survives_restart(spark, tables):
    batch = _state(projection_jobs.apply_projection(spark, tables))
    assert _state(projection.stream_projection(spark, tables)) == batch
    assert _state(projection.resume_projection_after_restart(spark, tables, stop_at_batch=1)) == batch


def test_posting_stream_equals_batch_and_survives_restart(spark, tables):
    cols = ["request_id", "account_id", "tx_id", "amount_cents", "event_seq", "balance_after"]
    batch = _bag(posting_jobs.post_transactions(spark, tables), cols)
    assert _bag(postings.stream_postings(spark, tables), cols) == batch
    assert _bag(postings.resume_postings_after_restart(spark, tables, stop_at_batch=2), cols) == batch


def test_account_totals_stream_equals_batch(spark, tables):
    from tallystream.operators.facts import account_totals
    from tallystream.plans.inputs import table

    cols = ["account_id", "facts", "amount_cents"]
    assert _bag(totals.stream_account_totals(spark, tables), cols) == _bag(
        account_totals(table(spark, tables, "tx_facts")), cols
    )


@pytest.mark.parametrize("stop_at_batch", [None, 1])
def test_stream_capture_publishes_every_line_once(spark, tables, stop_at_batch):
    records = capture.stream_capture(spark, tables, partitions=4, stop_at_batch=stop_at_batch).collect()
    lines = {r.id: r for r in spark.read.parquet(f"{tables}/ledger_lines.parquet").collect()}
    seen, per_partition, account_partition = set(), defaultdict(list), {}
    for r in records:
        v = json.loads(r.value)
        assert v["op"] == "c" and v["before"] is None
        line = lines[int(v["after"]["id"])]
        assert v["after"]["tx_id"] == line.tx_id
        assert json.loads(r.key) == {"account_id": line.account_id}
        assert account_partition.setdefault(line.account_id, r.partition) == r.partition
        seen.add(line.id)
        per_partition[r.partition].append((r.offset, line.id))
    assert seen == set(lines) and len(records) == len(lines)
    for rows in per_partition.values():
        rows.sort()
        assert [o for o, _ in rows] == list(range(len(rows)))
        assert [i for _, i in rows] == sorted(i for _, i in rows)


def test_fan_out_consumers_each_read_the_whole_topic(spark, tables):
    summary = {r.consumer: r for r in fan_out.fan_out_consumers(spark, tables).collect()}
    assert set(summary) == {"clickhouse_kafka", "flink", "spark", "projection"}
    assert summary["spark"].output_rows == _inserts_nullable(spark, tables).count()
    assert summary["projection"].output_rows == projection_jobs.apply_projection(spark, tables).count()


def test_projection_restart_before_write(spark, tables):
    batch = _state(projection_jobs.apply_projection(spark, tables))
    from tallystream.plans.projection_jobs import init_projection_store
    from tallystream.sources.store import new_run_dir
    from tallystream.sources.tables import table_path

    root = new_run_dir(spark, "test_restart")
    arrivals = facts.land_change_records(spark, tables, f"{root}/topic")
    store = init_projection_store(
        spark, f"{root}/state", table_path(tables, "account_projection"), table_path(tables, "processed_ids")
    )
    final = projection.run_projection_stream(
        spark, f"{root}/topic", store, f"{root}/checkpoint", arrivals=arrivals, stop_at_batch=2, before_write=True
    )
    assert _state(final) == batch


@pytest.mark.parametrize("by_key", [False, True])
def test_redelivered_request_in_a_later_batch_posts_once(spark, by_key):
    from pyspark.sql import functions as F

    from tallystream.plans.posting_jobs import init_posting_store
    from tallystream.sources.store import new_run_dir

    def requests(rows):
        # Made-up request bodies.
        return spark.createDataFrame(
            [(rid, f'{{"accountId": "a", "amountCents": {amt}}}') for rid, amt in rows], "request_id long, body string"
        ).withColumn("received_at", F.current_timestamp())

    running = spark.createDataFrame([], "account_id string, balance_cents long, next_seq long")
    store = init_posting_store(spark, new_run_dir(spark, "test_postings"), running, by_key)
    write = postings.posting_batch_writer(store)
    write(requests([(1, 10), (2, 20), (3, 30)]), 0)
    write(requests([(2, 20), (4, 40)]), 1)
    write(requests([(2, 20), (4, 40)]), 1)  # a replayed batch after a restart
    lines = sorted((r.request_id, r.event_seq, r.balance_after) for r in store.appends("ledger", 2).collect())
    assert lines == [(1, 1, 10), (2, 2, 30), (3, 3, 60), (4, 4, 100)]
    receipts = store.appends("receipts", 2).collect()
    assert sorted((r.request_id, r.event_seq, r.balance_after_cents) for r in receipts) == lines
    write(requests([(7, 5)]), 2)
    write(requests([(5, 1), (6, 2), (7, 5)]), 3)  # two arrive late, one again
    late = sorted((r.request_id, r.event_seq, r.balance_after) for r in store.appends("ledger", 4, since=2).collect())
    assert late == [(5, 6, 106), (6, 7, 108), (7, 5, 105)]


def test_rows_without_an_order_value_are_landed(spark, tmp_path):
    from tallystream.sources.landing import land_in_order

    rows = spark.createDataFrame([(1, "a"), (None, "b"), (9, "c")], "id long, name string")
    assert list(land_in_order(rows, f"{tmp_path}/landed", "id", pieces=3)) == [0, 1, 2]
    assert {r.name for r in spark.read.parquet(f"{tmp_path}/landed").collect()} == {"a", "b", "c"}


def test_a_piece_is_many_files_and_one_batch(spark, tmp_path):
    from tallystream.sources.landing import land_in_order, read_file_stream
    from tallystream.streaming.runner import run_stream

    rows = spark.range(1000).selectExpr("id", "CAST(id % 3 AS INT) AS part").repartition(4)
    topic, batches, files = str(tmp_path / "topic"), [], []

    def arrivals():
        for _ in land_in_order(rows, topic, "id", 2, "part"):
            files.append(len(spark.read.parquet(topic).inputFiles()))
            yield

    def note(batch, batch_id):
        batches.append(sorted(r.id for r in batch.collect()))

    run_stream(lambda: read_file_stream(spark, topic, rows.schema), note, str(tmp_path / "checkpoint"), arrivals())
    first, second = batches
    assert sorted(first + second) == list(range(1000))
    for part in range(3):
        assert max(i for i in first if i % 3 == part) < min(i for i in second if i % 3 == part)
    assert files[0] > 1


def test_a_followed_stream_takes_what_arrives_later(spark, tmp_path):
    from tallystream.sources.landing import read_file_stream
    from tallystream.streaming.runner import start_stream

    folder, seen = str(tmp_path / "in"), []
    spark.range(3).write.parquet(folder)
    query = start_stream(
        read_file_stream(spark, folder, spark.range(0).schema),
        lambda batch, _: seen.extend(r.id for r in batch.collect()),
        str(tmp_path / "checkpoint"),
        every="1 second",
    )
    query.processAllAvailable()
    spark.range(3, 5).write.mode("append").parquet(folder)
    query.processAllAvailable()
    query.stop()
    assert sorted(seen) == [0, 1, 2, 3, 4]


def test_following_the_topic_stores_each_record_once(spark, tables):
    assert _bag(facts.follow_change_topic(spark, tables), FACT) == _bag(_inserts_nullable(spark, tables), FACT)


def test_a_record_that_lands_again_later_counts_once(spark, tables, tmp_path):
    records = spark.read.parquet(f"{tables}/change_records.parquet").where("partition = 0 AND offset < 40")
    folder = str(tmp_path / "topic")
    records.where("offset < 30").write.parquet(folder)
    job = facts.follow_facts(spark, folder, str(tmp_path / "facts"), str(tmp_path / "checkpoint"), every="1 second")
    job.processAllAvailable()
    records.where("offset >= 20").write.mode("append").parquet(folder)
    job.processAllAvailable()
    job.stop()
    stored = [r.offset for r in facts.read_facts(spark, str(tmp_path / "facts")).collect()]
    assert len(stored) == len(set(stored)) and max(stored) >= 30
