"""A SparkSession configured for the ledger jobs.

Adaptive query execution re-plans joins at run time (a side that turns out
small is broadcast; skewed join partitions are split), ANSI arithmetic
makes a 64-bit balance overflow fail the job instead of wrapping, and the
session time zone is UTC so dates and ISO texts are UTC.  The web UI is off
for batch runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Many shuffle partitions that AQE coalesces to ~256 MB each, so one
    # setting serves small and very large inputs.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, DEFAULTS[key])
    return spark


def build_session(master: str | None = None, app: str = "tallystream", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())
