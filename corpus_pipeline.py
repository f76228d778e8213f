"""From raw documents to a training mix, stage by stage.

Every stage takes the session, the documents that the stage before it kept and the
data folder, and returns the documents that go on.  Stages are written as Parquet
and read again, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.decontamination import find_leaks
from paddock.llm.exact_dedup import drop_exact_duplicates
from paddock.llm.mixing import repeat_mixed
from paddock.llm.near_dedup import drop_near_duplicates
from paddock.llm.storage import written
from paddock.llm.toxicity import score_severity, train_severity


def filtered(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs` that `keep` returns, with all columns as they were.

    Columns that only pass through bear other names meanwhile, so `keep` may add
    columns by any name.
    """
    names = [c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return keep(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on the folder's labels does not call toxic."""
    model = train_severity(docs, spark.read.parquet(os.path.join(root, "labels.parquet")))
    return filtered(docs, lambda own: score_severity(own, model).where("not toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of texts whose five-word shingles agree to 80 per cent or more."""
    return drop_near_duplicates(docs, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    return filtered(docs, lambda own: find_leaks(own, benchmark).where("size(leaks) = 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights.

    `copy` counts the copies of each; an earlier column of that name gives way.
    """
    return repeat_mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
