"""An index of the content hashes that a table holds, filed by their first digits.

A load of a few items has to know whether their hashes are stored already.  The index
keeps hashes in one folder per prefix, so only folders whose prefix occurs among the new
items are read, however large the table has become.

Each update adds a folder `add=<n>`; after `merge_after` of them the next one writes all
hashes anew as `full=<n>`, which keeps the number of small files bounded.  Folders whose
write stopped halfway are ignored, and those that a merge replaced stay until they are
cleaned up.  One job at a time may write to a table and its index.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.folders import subfolders

SCHEMA = "id bigint, data_hash string, prefix string"


class HashIndex:
    """Hashes of a table with ascending `id` and a hexadecimal `data_hash`.

    With `digits` of 2 there are 256 prefixes, with 3 there are 4096, which suits tables
    of more than some ten billion rows.  It can't be changed once an index is written.
    """

    def __init__(self, spark: SparkSession, path: str, digits: int = 2, merge_after: int = 30):
        self.spark, self.path, self.digits, self.merge_after = spark, path, digits, merge_after
        self._load()

    def _load(self) -> None:
        found = sorted((int(name.partition("=")[2]), name) for kind in ("full=", "add=")
                       for name in subfolders(self.spark, self.path, kind, complete=True))
        start = max((i for i, (_, name) in enumerate(found) if name.startswith("full=")), default=0)
        self.parts = found[start:]

    def _prefix(self) -> Column:
        return F.coalesce(F.substring("data_hash", 1, self.digits), F.lit("none"))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(os.path.join(self.path, name))

    def hashes(self, prefixes: list[str] | None = None) -> DataFrame:
        """Indexed rows (id, data_hash, prefix), of some prefixes or all."""
        rows = self.spark.createDataFrame([], SCHEMA)
        for _, name in self.parts:
            rows = rows.unionByName(self._read(name))
        return rows if prefixes is None else rows.where(F.col("prefix").isin(prefixes))

    def last_id(self) -> int | None:
        """The largest indexed id.  Ids ascend, so the newest part holds it."""
        return self._read(self.parts[-1][1]).agg(F.max("id")).first()[0] if self.parts else None

    def catch_up(self, table: DataFrame) -> int:
        """Index the rows of `table` that came after the last indexed one; return the largest id.

        Called before each load, this also makes up for a load that stopped after it had
        appended its rows.  The filter on `id` skips files by their statistics.
        """
        last = self.last_id()
        new = (table if last is None else table.where(F.col("id") > last)).select("id", "data_hash")
        top = new.agg(F.max("id")).first()[0]
        if top is None:
            return last or 0
        merge = len(self.parts) >= self.merge_after
        if merge:
            new = new.unionByName(self.hashes().select("id", "data_hash"))
        number = self.parts[-1][0] + 1 if self.parts else 0
        # Adaptive execution gives small prefixes one file and splits large ones.
        (new.withColumn("prefix", self._prefix()).hint("rebalance", "prefix")
         .write.partitionBy("prefix").mode("overwrite")
         .parquet(os.path.join(self.path, f"{'full' if merge else 'add'}={number}")))
        self._load()
        return top

    def unknown(self, rows: DataFrame) -> DataFrame:
        """The rows whose `data_hash` is not indexed; only their prefixes are read."""
        prefixes = rows.select(self._prefix().alias("prefix")).distinct().collect()     # at most 16 ** digits + 1
        known = self.hashes([r.prefix for r in prefixes]).select("data_hash")
        return rows.join(known, "data_hash", "left_anti")
