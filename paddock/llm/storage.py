"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from paddock.session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table under `spark.checkpoint.dir`, read back.

    What follows no longer depends on how `df` was computed, so a lost executor
    costs the reading of some files, and several uses compute it once.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
