"""Keyed state of which each version writes only the rows that it changed.

A :class:`KeyedTable` lives in a :class:`~tallystream.sources.store.VersionedStore`.  Version 0 holds the whole
table, and every later version only its new and changed rows, so the cost of a small batch on a large state follows the batch:

* Rows are laid out by a hash of their key, in buckets, with a Bloom filter of the hashes in each file's footer.
  A lookup of up to ``LOOKUP_KEYS`` keys is pushed down to the scan, which skips files (row groups) that can't hold any of them.
  Larger batches scan the hashes, and only rows that match one go further.
* After ``MERGE_EVERY`` versions their rows are merged into one table, and so on for merged tables, so a table is read from a
  number of parts that grows with the logarithm of its versions.

Which parts make up a table is part of the version's commit note, so a merge becomes visible with its version or not at all.
Parts that a committed version has merged are removed once the version after it is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import store_key

if TYPE_CHECKING:
    from tallystream.sources.store import VersionedStore

HASH = "_hash"
BUCKET_BITS = 10
LOOKUP_KEYS = 500
MERGE_EVERY = 8
BLOOM = {
    f"parquet.bloom.filter.enabled#{HASH}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(1 << 20),
}


def key_hash(key: str) -> Column:
    """An aggregate that gives a key's hash: equal for all spellings that the store's collation takes for one key.

    Spark's hash functions tell spellings apart.  A sketch of a single value doesn't, and holds little but its hash.
    """
    return F.xxhash64(F.theta_sketch_agg(store_key(key), 4)).alias(HASH)


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows with their key's hash."""
    return rows.groupBy(*rows.columns).agg(key_hash(key))


class KeyedTable:
    """One table of a store in which a version replaces all rows of the keys it changes.

    Most tables have one row for each key.  Rows come with ``_hash``, their key's hash.  Keys compare under the store's collation, or, if ``exact``, as they are.
    """

    def __init__(self, store: VersionedStore, name: str, key: str, exact: bool = False):
        self.store, self.name, self.key, self.exact = store, name, key, exact

    def parts(self, version: int) -> list[list]:
        """The written tables that make up a version, oldest first: table name, version and how often it was merged."""
        return self.store.note(version)["keyed"][self.name]["parts"]

    def _entry(self, parts: list[list]) -> dict[str, dict]:
        return {self.name: {"key": self.key, "exact": self.exact, "parts": parts}}

    def _compared(self) -> Column:
        return F.col(self.key) if self.exact else store_key(self.key)

    def _write(self, version: int, name: str, rows: DataFrame) -> None:
        bucket = F.shiftright(HASH, 64 - BUCKET_BITS)
        self.store.write_table(version, name, rows.repartition(bucket).sortWithinPartitions(HASH), **BLOOM)

    def _newest(self, parts: list[list], wanted: Callable[[DataFrame], DataFrame] = lambda part: part) -> DataFrame:
        """The last written rows of each key, from the ``wanted`` rows of each part."""
        first, *later = [wanted(self.store.staged(name, version)) for name, version, _ in parts]
        if not later:
            return first
        changes = reduce(DataFrame.unionByName, [part.select(*first.columns, F.lit(i).alias("_part")) for i, part in enumerate(later)])
        last = F.max("_part").over(Window.partitionBy(self._compared()))
        changed = changes.withColumn("_last", last).where("_part = _last").select(*first.columns)
        keys = changed.select(self._compared().alias("_key"), F.col(HASH).alias("_changed"))
        same = (F.col(HASH) == F.col("_changed")) & (self._compared() == F.col("_key"))
        return first.join(keys, same, "left_anti").unionByName(changed)

    def rows(self, version: int) -> DataFrame:
        """The whole table as a version left it."""
        return self._newest(self.parts(version)).drop(HASH)

    def lookup(self, version: int, keys: DataFrame) -> DataFrame:
        """The rows whose key has one of the hashes in ``keys`` (its column ``_hash``)."""
        spark = self.store.spark
        wanted = [str(row[0]) for row in keys.select(HASH).distinct().limit(LOOKUP_KEYS + 1).collect()]
        if len(wanted) > LOOKUP_KEYS:
            return self._newest(self.parts(version), lambda part: part.join(keys.select(HASH), HASH, "left_semi"))
        # Lists longer than this setting would reach the scan as a range only.
        spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", LOOKUP_KEYS)
        condition = f"{HASH} IN ({', '.join(wanted)})" if wanted else "false"
        return self._newest(self.parts(version), lambda part: part.where(condition))

    def start(self, rows: DataFrame) -> dict[str, dict]:
        """Write the whole table as version 0.  Returns its entry for the commit note's ``keyed``."""
        self._write(0, self.name, rows)
        return self._entry([[self.name, 0, None]])

    def change(self, version: int, previous: int, rows: DataFrame) -> dict[str, dict]:
        """Write all rows of the keys that a version adds or changes; they may have more columns.  Returns the table's entry for the note."""
        self._write(version, self.name, rows)
        parts, merged = self.parts(previous), 0
        before = self.store.last_committed(before=previous)
        for name, written, _ in self.parts(before) if before is not None else ():
            if [name, written] not in [part[:2] for part in parts]:
                self.store.remove_table(name, written)
        parts = [*parts, [self.name, version, 0]]
        while [part[2] for part in parts[-MERGE_EVERY:]] == [merged] * MERGE_EVERY:
            merged += 1
            name = f"{self.name}_merged_{merged}"
            self._write(version, name, self._newest(parts[-MERGE_EVERY:]))
            parts[-MERGE_EVERY:] = [[name, version, merged]]
        return self._entry(parts)
