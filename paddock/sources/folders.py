"""Listing table folders on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def subfolders(spark: SparkSession, path: str, prefix: str, complete: bool = False) -> list[str]:
    """Names of folders under `path` that begin with `prefix`, on any Hadoop file system.

    With `complete`, only those whose write has finished, which Spark marks with a
    `_SUCCESS` file.
    """
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = new_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return [p.getName() for p in found if p.getName().startswith(prefix)
            and not (complete and not fs.exists(new_path(p, "_SUCCESS")))]
