"""Stored tables in one folder a day, of which a refresh writes only the days it touches.

A write adds a version folder `v=<n>` that holds `day=<yyyy-MM-dd>` folders for the days
that changed.  A reader takes each day from the newest complete version that has it, so
no write overwrites what someone reads, a write that stopped halfway is never seen, and
untouched days keep their files.  Superseded day folders stay until they are cleaned up.
One job at a time may write to a table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import stored
from paddock.sources.folders import subfolders


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete version numbers under a table folder, in order."""
    return sorted(int(name[2:]) for name in subfolders(spark, path, "v=", complete=True))


def day_of(time: Column) -> Column:
    """The folder a row belongs to; rows without a time share one."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("none"))


class DayTable:
    """A stored table whose rows are filed by the day of their `time` column."""

    def __init__(self, spark: SparkSession, path: str, time: str = "scraped_dt"):
        self.spark, self.path, self.time = spark, path, time
        self._load()

    def _load(self) -> None:
        self.versions = versions(self.spark, self.path)
        self.folders: dict[str, str] = {}       # the current folder of each day
        for version in self.versions:
            own = os.path.join(self.path, f"v={version}")
            self.folders |= {name[4:]: os.path.join(own, name) for name in subfolders(self.spark, own, "day=")}

    def read(self, days=None) -> DataFrame | None:
        """The rows of some days or all; None if nothing is stored for them."""
        folders = [f for day, f in sorted(self.folders.items()) if days is None or day in days]
        if not folders:
            return None
        # All files share one schema, so that of any folder does for all.
        return self.spark.read.schema(self.spark.read.parquet(folders[0]).schema).parquet(*folders)

    def newest(self, column: str) -> object:
        """The largest value of `column` in the newest day, or None without rows."""
        days = [day for day in self.folders if day != "none"]
        return self.read({max(days)}).agg(F.max(column)).first()[0] if days else None

    def last_written(self, column: str) -> object:
        """The largest value of `column` among the days that the last write touched."""
        if not self.versions:
            return None
        last = os.path.join(self.path, f"v={self.versions[-1]}")
        days = {day for day, folder in self.folders.items() if os.path.dirname(folder) == last}
        return self.read(days).agg(F.max(column)).first()[0] if days else None

    def write(self, rows: DataFrame) -> None:
        """Store `rows` as the whole content of the days they fall on."""
        target = os.path.join(self.path, f"v={self.versions[-1] + 1 if self.versions else 0}")
        # Adaptive execution gives small days one file and splits large ones.
        (rows.withColumn("day", day_of(F.col(self.time))).hint("rebalance", "day")
         .write.partitionBy("day").mode("overwrite").parquet(target))
        self._load()

    def update(self, delta: DataFrame, combine) -> None:
        """Replace the days that `delta` has rows for by `combine(stored rows or None, delta)`.

        Other days are neither read nor written.  `delta` is worked out once: the first
        rows of a table are written as they come, later ones after they were set aside.
        """
        if not self.folders:
            if not delta.isEmpty():
                self.write(combine(None, delta))
            return
        delta = stored(delta, "delta")
        days = {r.day for r in delta.select(day_of(F.col(self.time)).alias("day")).distinct().collect()}   # one row a day
        if days:
            self.write(combine(self.read(days), delta))

    def upsert(self, delta: DataFrame, key: str) -> None:
        """Add the rows of `delta`; those stored on the same day with an equal `key` go.

        A key must not move to another day.  Repeating an upsert changes nothing.
        """
        def combine(stored, delta):
            if stored is None:
                return delta
            return stored.join(delta.select(key), key, "left_anti").select(*delta.columns).unionByName(delta)

        self.update(delta, combine)
