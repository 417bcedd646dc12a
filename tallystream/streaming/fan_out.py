"""Independent consumers of one change topic.

The three fact ingest paths and the projection each run as their own
streaming query with their own checkpoint, so each reads the whole topic at
its own position and none waits for or affects another.  They run
concurrently in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.plans.projection_jobs import init_projection_store
from tallystream.sources.landing import read_change_stream
from tallystream.sources.store import new_run_dir
from tallystream.sources.tables import table_path
from tallystream.streaming.facts import PATHS, fact_batch_writer, land_change_records
from tallystream.streaming.projection import projection_batch_writer
from tallystream.streaming.runner import start_stream


def fan_out_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every consumer over the whole topic concurrently; one summary row per consumer.

    Columns: consumer, batches (micro-batches it committed), output_rows
    (fact rows written, or accounts in the final projection).
    """
    root = new_run_dir(spark, "fan_out_consumers")
    store = init_projection_store(
        spark,
        f"{root}/projection",
        table_path(tables_dir, "account_projection"),
        table_path(tables_dir, "processed_ids"),
    )
    writers = {path: fact_batch_writer(path, f"{root}/facts_{path}") for path in PATHS}
    writers["projection"] = projection_batch_writer(store)
    for _ in land_change_records(spark, tables_dir, f"{root}/topic"):
        running = [
            start_stream(read_change_stream(spark, f"{root}/topic"), writer, f"{root}/checkpoint_{name}", f"consumer_{name}")
            for name, writer in writers.items()
        ]
        for query in running:
            query.awaitTermination()
    outputs = [
        spark.read.parquet(f"{root}/facts_{path}")
        .agg(F.count(F.lit(1)).alias("output_rows"), F.count_distinct("batch").alias("batches"))
        .select(F.lit(path).alias("consumer"), "batches", "output_rows")
        for path in PATHS
    ]
    last = store.last_committed()
    projection = store.snapshot("projection", last).agg(F.count(F.lit(1)).alias("output_rows")).select(
        F.lit("projection").alias("consumer"), F.lit(last).cast("long").alias("batches"), "output_rows"
    )
    out = projection
    for o in outputs:
        out = out.unionByName(o)
    return out
