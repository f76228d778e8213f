"""Exact duplicates, found by merging sorted runs of text digests as a tree.

Every input partition gives one run: its digests in order.  Each round merges
up to `fan_in` neighbouring runs into one and keeps a single row per text, so a
text that fills a third of the corpus never sends more than `fan_in` rows to a
task.  The rounds end when one run, spread over the cluster by digest, is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import written
from paddock.llm.text import lower_ascii


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(text), 256)


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """Say for each row of `docs` (doc_id, text) which row of equal text stays.

    Returns one row per input row: doc_id, keep_id (the largest or smallest
    doc_id of the group, as `keep` says), group_size, kept and text_sha256.
    Texts are equal when identical after lower-casing A-Z, checked by digest and
    length; null and empty texts are one group.  Rows without a doc_id stay only
    if no row of their group has one, and repeated rows of the doc_id that stays
    are all marked `kept`.  Other columns of `docs` are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be largest or smallest, not {keep!r}")
    best = F.max if keep == "largest" else F.min
    normal = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                         F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"),
                         F.spark_partition_id().alias("run"))
    text = ["text_sha256", "n_bytes"]
    rows = written(normal.sortWithinPartitions(*text), "digest-runs")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.select(*text, "run", F.col("doc_id").alias("keep_id"),
                         F.lit(1).cast("long").alias("group_size"))
    while True:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy(*text, "run")
                  .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        if runs == 1:
            break
    return (rows.drop("run").join(merged.drop("run"), text, "left")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The rows of `docs` whose text is the first of its kind, repeated rows once."""
    stays = (exact_duplicates(docs, keep).where("kept")
             .select(F.concat_ws(":", "text_sha256", "doc_id").alias("_copy_key")))
    # Join and removal of repeated rows share one shuffle by text and doc_id.
    return (docs.withColumn("_copy_key", F.concat_ws(":", text_digest(F.col("text")), "doc_id"))
            .join(stays, "_copy_key", "left_semi").dropDuplicates(["_copy_key"])
            .select(*docs.columns))
