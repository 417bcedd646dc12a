"""Versioned Parquet state with one commit marker per version.

Parquet folders cannot ``MERGE``, so keyed state (running balances, the
projection) is written as a full snapshot per version, and append-only
tables (ledger lines, processed ids, receipts) write only the rows a version
adds, as the ``v=<n>`` partition of one Parquet dataset.  A version becomes
visible when its marker ``_commits/v=<n>`` exists; the marker is written
after every table of the version, so all tables of a batch commit together
or not at all.  A retried version overwrites its own folders, and a
committed version is never rewritten.  Readers see only committed versions,
and appends are read with a partition filter ``v <= n`` that Spark prunes
at planning time.

State that many small batches change is kept as a :class:`~tallystream.sources.keyed_state.KeyedTable`
instead, which writes only the rows that a version changes.

Version 0 may *adopt* existing tables (the stored state a job starts from)
by recording their paths instead of copying them, so starting from a large
processed set or projection costs nothing.

Files are listed and markers written through Hadoop's ``FileSystem`` so the
same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.sources.keyed_state import KeyedTable


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and written state."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the session's shared folder."""
    return f"{work_root(spark)}/tallystream/{job}/{uuid.uuid4().hex}"


class VersionedStore:
    """Snapshot and append-only tables that commit together per version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/v={version}"

    def committed(self) -> list[int]:
        names = list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n[2:]) for n in names if n.startswith("v="))

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, self._marker(version))

    def last_committed(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed() if before is None or v < before]
        return versions[-1] if versions else None

    def _links(self) -> dict[str, str]:
        path = f"{self.root}/_links.json"
        if not hasattr(self, "_link_cache"):
            self._link_cache = json.loads(read_text(self.spark, path)) if path_exists(self.spark, path) else {}
        return self._link_cache

    def adopt(self, tables: dict[str, str]) -> None:
        """Use existing Parquet tables as the version-0 rows of ``tables`` (name -> path)."""
        write_text(self.spark, f"{self.root}/_links.json", json.dumps(tables))
        self._link_cache = dict(tables)

    def snapshot(self, name: str, version: int) -> DataFrame:
        linked = self._links().get(name)
        if version == 0 and linked:
            return self.spark.read.parquet(linked)
        keyed = self.note(version).get("keyed", {}).get(name)
        if keyed:
            return KeyedTable(self, name, keyed["key"], keyed["exact"]).rows(version)
        return self.spark.read.parquet(f"{self.root}/{name}/v={version}")

    def appends(self, name: str, upto: int, since: int | None = None) -> DataFrame:
        """Rows appended by committed versions ``since < v <= upto``."""
        linked = self._links().get(name)
        lo = 0 if since is None else since + 1
        parts = []
        if linked and lo == 0:
            parts.append(self.spark.read.parquet(linked))
            lo = 1
        if lo <= upto and (not linked or upto >= 1):
            base = f"{self.root}/{name}"
            if path_exists(self.spark, base):
                df = self.spark.read.option("basePath", base).parquet(base)
                cond = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(upto))
                parts.append(df.where(cond).drop("v"))
        if not parts:
            raise FileNotFoundError(f"no rows stored for {name} up to version {upto}")
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra.select(*out.columns))
        return out

    def table_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version}"

    def write_table(self, version: int, name: str, df: DataFrame, **options: str) -> None:
        """Write (or rewrite) one table of an uncommitted version."""
        path = self.table_path(name, version)
        df.write.mode("overwrite").options(**options).parquet(path)
        self._written.add(path)

    def remove_table(self, name: str, version: int) -> None:
        """Remove a table that is no longer needed, if this object wrote it."""
        path = self.table_path(name, version)
        if path in self._written:
            fs, p = _fs(self.spark, path)
            fs.delete(p, True)
            self._written.remove(path)

    def staged(self, name: str, version: int) -> DataFrame:
        """Read back a table written for a version that is not yet committed."""
        return self.spark.read.parquet(self.table_path(name, version))

    def note(self, version: int) -> dict:
        """The note a committed version was written with."""
        return json.loads(read_text(self.spark, self._marker(version)))

    def commit(self, version: int, note: dict | None = None) -> None:
        """Make a version visible; call after all of its tables are written.

        The marker is written under another name and renamed, so a crash
        never leaves an empty marker that readers would take for a commit.
        """
        draft = f"{self.root}/_commits/_draft-{uuid.uuid4().hex}"
        write_text(self.spark, draft, json.dumps(note or {"version": version}))
        fs, source = _fs(self.spark, draft)
        if not fs.rename(source, _fs(self.spark, self._marker(version))[1]):
            raise RuntimeError(f"cannot commit version {version} of {self.root}")

    def write(
        self,
        version: int,
        snapshots: dict[str, DataFrame] | None = None,
        appends: dict[str, DataFrame] | None = None,
        note: dict | None = None,
    ) -> None:
        """Write all tables of a version, then its commit marker."""
        if self.is_committed(version):
            return
        for name, df in {**(snapshots or {}), **(appends or {})}.items():
            self.write_table(version, name, df)
        self.commit(version, note)
