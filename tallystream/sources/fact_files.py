"""A fact table of many parts that can be merged while others read and append.

Streaming ingest leaves a few small files with every batch.  :class:`FactFiles` keeps a marker for each part (a folder
of Parquet files) and lets :meth:`FactFiles.merge` rewrite small parts as few large files, clustered like the fact store.

Nothing is ever changed in place and no lock is taken:

* An appended part counts once its marker exists.  The marker is written last and stays.
* A merge is one more marker, which names the new part and all parts that it replaces.  So it counts as a whole or not
  at all, and a merge that breaks off leaves only files that nobody reads.
* Of merges that replace the same part, the first by name counts, and what the others wrote is ignored.

So a reader sees each row exactly as often as it was appended, at any time.  Replaced parts are kept, as readers that
started earlier still need them.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.facts import FACT_COLUMNS, stamp_ingest_time
from tallystream.sources.facts_store import CLUSTER_BY, clustered
from tallystream.sources.store import _fs, list_names, path_exists, read_text, write_text
from tallystream.sources.tables import FACTS, empty

FILE_BYTES = 512 << 20
#: Row data that goes into one file at most.  Facts take up far less room in a file than on the way to the task that writes it.
TASK_BYTES = 512 << 20
#: What a row takes up besides its texts.
FIXED_ROW_BYTES = 96
#: Parts of at least this many files' size are left as they are, so a row is rewritten a few times at most.
SETTLED_FILES = 64


class FactFiles:
    """A fact table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _publish(self, kind: str, name: str, content: dict) -> None:
        """Write a marker under a draft name and rename it, so that no reader finds half of one."""
        marker = f"{self.root}/_{kind}/{name}"
        if path_exists(self.spark, marker):
            return
        draft = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        write_text(self.spark, draft, json.dumps(content))
        fs, target = _fs(self.spark, marker)
        fs.mkdirs(target.getParent())
        if not fs.rename(_fs(self.spark, draft)[1], target) and not fs.exists(target):
            raise RuntimeError(f"cannot publish {marker}")

    def append(self, facts: DataFrame, batch: str | None = None, at=None) -> None:
        """Add facts as a part of their own.  A batch that is appended again under its name is added once."""
        name = hashlib.sha256(batch.encode()).hexdigest() if batch else uuid.uuid4().hex
        if not path_exists(self.spark, f"{self.root}/_parts/{name}"):
            path = f"{self.root}/data/{uuid.uuid4().hex}"
            clustered(stamp_ingest_time(facts.select(*FACT_COLUMNS, "ingested_at"), at)).write.parquet(path)
            self._publish("parts", name, {"path": path})

    def adopt(self, folders: list[str]) -> None:
        """Take in folders of fact files that something else has finished writing, each as one part."""
        for path in folders:
            self._publish("parts", hashlib.sha256(path.encode()).hexdigest(), {"path": path})

    def live(self) -> dict[str, str | None]:
        """The parts that make up the table now.  A merged part comes with its path, an appended one without."""
        parts: dict[str, str | None] = dict.fromkeys(n for n in list_names(self.spark, f"{self.root}/_parts") if n[0] != ".")
        for name in sorted(n for n in list_names(self.spark, f"{self.root}/_merges") if n[0] != "."):
            merge = json.loads(read_text(self.spark, f"{self.root}/_merges/{name}"))
            if parts.keys() >= set(merge["replaces"]):
                for replaced in merge["replaces"]:
                    del parts[replaced]
                parts[name] = merge["path"]
        return parts

    def paths(self) -> dict[str, str]:
        """Where the files of each live part are."""
        return {
            name: path or json.loads(read_text(self.spark, f"{self.root}/_parts/{name}"))["path"] for name, path in self.live().items()
        }

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(FACTS).parquet(*paths) if paths else empty(self.spark, "tx_facts")

    def read(self) -> DataFrame:
        """Every fact as often as it was appended, as of now."""
        return self._read(list(self.paths().values()))

    def merge(self, file_bytes: int = FILE_BYTES, task_bytes: int = TASK_BYTES) -> int:
        """Rewrite small parts as files of about ``file_bytes``; returns how many parts were merged.

        Each file is written by one task.  Where its rows would be more than ``task_bytes``, files are made smaller.
        Rows are spread by the cluster key and then by row, so that equal rows, however many, fill several files.
        """
        paths = self.paths()
        sizes = {}
        for name, path in paths.items():
            fs, folder = _fs(self.spark, path)
            sizes[name] = fs.getContentSummary(folder).getLength()
        small = sorted(name for name, size in sizes.items() if size < SETTLED_FILES * file_bytes)
        if len(small) < 2:
            return 0
        facts = self._read([paths[part] for part in small])
        texts = F.octet_length(F.concat_ws("", "source", "tx_id", "account_id"))
        row_bytes = facts.agg(F.sum(texts + FIXED_ROW_BYTES)).first()[0] or 0
        files = max(1, -(-sum(sizes[name] for name in small) // file_bytes), -(-row_bytes // task_bytes))
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        path = f"{self.root}/data/{name}"
        (
            facts.withColumn("_row", F.monotonically_increasing_id())
            .repartitionByRange(files, *CLUSTER_BY, "_row")
            .sortWithinPartitions(*CLUSTER_BY)
            .drop("_row")
            .write.parquet(path)
        )
        self._publish("merges", name, {"path": path, "replaces": small})
        return len(small)
