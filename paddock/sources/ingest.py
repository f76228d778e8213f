"""Loading delivered spider items into the item envelope.

The content hash is the SHA-256 of the item's canonical JSON: keys sorted,
`": "` and `", "` separators, non-ASCII escaped.  Delivered text varies in
key order and escaping, so it is re-serialised first.  That one step runs
in Python (vectorised over Arrow batches); hashing, routing, deduplication
and the anti join against stored history are Spark expressions and joins.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.extract import page_items
from paddock.operators.staging import ITEM_TYPES
from paddock.session import stored
from paddock.sources.hash_index import HashIndex
from paddock.sources.pages import parse_pages

CANONICAL_TYPE = T.StructType([
    T.StructField("canonical", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("has_type", T.BooleanType()),
])

ENVELOPE_OUTPUT = ["spider_name", "source_url", "raw_data", "crawl_run_id", "data_hash",
                   "item_type", "created_at"]


_CANONICAL = json.JSONEncoder(sort_keys=True)


def canonical_json(text: str | None):
    """(canonical JSON, type, url, has type) of one item, or None if unparseable."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    item_type = obj.get("type", "general")
    url = obj.get("url")
    return (_CANONICAL.encode(obj), None if item_type is None else str(item_type),
            "" if url is None else str(url), "type" in obj)


@F.pandas_udf(CANONICAL_TYPE)
def _canonical_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [canonical_json(t) for t in texts]
    return pd.DataFrame({
        "canonical": [r[0] if r else None for r in rows],
        "item_type": [r[1] if r else None for r in rows],
        "url": [r[2] if r else None for r in rows],
        "has_type": [r[3] if r else None for r in rows],
    })


def fingerprint_items(items: DataFrame, json_col: str = "item_json") -> DataFrame:
    """Add `raw_data` (canonical JSON), `data_hash`, `item_type`, `source_url`, `parsed`."""
    df = items.withColumn("_c", _canonical_udf(F.col(json_col)))
    return df.select(
        *items.columns,
        F.col("_c.canonical").alias("raw_data"),
        F.sha2(F.col("_c.canonical"), 256).alias("data_hash"),
        F.col("_c.item_type").alias("item_type"),
        F.col("_c.url").alias("source_url"),
        F.col("_c.canonical").isNotNull().alias("parsed"),
    )


def _acceptable(allowed=ITEM_TYPES) -> Column:
    return F.col("parsed") & F.coalesce(F.col("item_type").isin(list(allowed)), F.lit(False))


def route_items(fingerprinted: DataFrame, allowed=ITEM_TYPES):
    """Split into (accepted, rejected); rejected rows carry a `reason`."""
    accepted = fingerprinted.where(_acceptable(allowed))
    rejected = fingerprinted.where(~_acceptable(allowed)) \
        .withColumn("reason", F.when(~F.col("parsed"), "unparseable_json")
                    .otherwise(F.concat(F.lit("unknown_item_type:"),
                                        F.coalesce(F.col("item_type"), F.lit("null")))))
    return accepted, rejected


def first_delivery(accepted: DataFrame) -> DataFrame:
    """One row per hash: the earliest `emitted_at`, then the smallest `item_id`."""
    w = Window.partitionBy("data_hash").orderBy(F.col("emitted_at").asc_nulls_last(),
                                                F.col("item_id").asc_nulls_last())
    return accepted.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def new_envelope_rows(items: DataFrame, existing: DataFrame) -> DataFrame:
    """Accepted items whose hash is not yet stored, one per hash, as envelope rows.

    Only the hash column of the stored envelope is read for the anti join.
    """
    accepted, _ = route_items(fingerprint_items(items))
    winners = first_delivery(accepted)
    fresh = winners.join(existing.select("data_hash"), "data_hash", "left_anti")
    return fresh.select("spider_name", "source_url", "raw_data", "crawl_run_id", "data_hash",
                        "item_type", F.col("emitted_at").alias("created_at"))


def assign_ids(rows: DataFrame, top: int) -> DataFrame:
    """Give new rows ids above `top`, the largest stored id, deterministically within a run.

    The offset within the new rows comes from `monotonically_increasing_id` after a
    local sort by hash, so a retried task reproduces the same ids.
    """
    return (rows.sortWithinPartitions("data_hash")
            .withColumn("id", F.lit(int(top)) + 1 + F.monotonically_increasing_id())
            .withColumn("updated_at", F.col("created_at")))


def _has_table(spark, path: str) -> bool:
    """Whether a table has been written at `path`, on any Hadoop file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder)


def _fingerprinted_once(items: DataFrame) -> DataFrame:
    """`fingerprint_items`, written to the checkpoint folder for the readers of a load.

    Unlike cached blocks, which hold all columns of a whole input split, Parquet files
    are split by size and read by column.  Delivered text is kept only where no item
    could be accepted, as the others have their canonical JSON.
    """
    fp = fingerprint_items(items.select("item_id", "crawl_run_id", "spider_name", "emitted_at", "item_json"))
    return stored(fp.withColumns({"item_json": F.when(~_acceptable(), F.col("item_json")),
                                  "raw_data": F.when(_acceptable(), F.col("raw_data"))}), "fingerprinted")


def load_items(items: DataFrame, envelope_path: str, quarantine_path: str | None = None,
               index_path: str | None = None) -> dict:
    """Append new items to the envelope table at `envelope_path`.

    With `index_path`, stored hashes are looked up in a `HashIndex` there, which is made
    by the first load; without it, the hashes of the whole envelope are read.  An index
    holds for as long as rows enter the envelope through this function alone.

    Rejected deliveries go to `quarantine_path` with a reason.  Running the
    load again with the same items appends nothing to either table.  Returns the row counts
    (`appended`, `rejected`) and the appended rows themselves (`rows`, read
    from their copy in the checkpoint folder, not from the envelope).
    """
    spark = items.sparkSession
    existing = spark.read.parquet(envelope_path)
    accepted, rejected = route_items(_fingerprinted_once(items))
    winners = first_delivery(accepted)
    if index_path:
        index = HashIndex(spark, index_path)
        top, fresh = index.catch_up(existing), index.unknown(winners)
    else:
        top = existing.agg(F.max("id")).first()[0] or 0
        fresh = winners.join(existing.select("data_hash"), "data_hash", "left_anti")
    fresh = fresh.select("spider_name", "source_url", "raw_data", "crawl_run_id", "data_hash",
                         "item_type", F.col("emitted_at").alias("created_at"))
    # Materialise the new rows once, as Parquet in the shared checkpoint
    # folder, before the append: the ids are fixed there, and the append
    # never reads the table it is adding to.
    staged = stored(assign_ids(fresh, top).select(*existing.columns), "load")
    counts = {"appended": staged.count(), "rejected": 0, "rows": staged}
    if counts["appended"]:
        staged.write.mode("append").parquet(envelope_path)
    if quarantine_path:
        q = rejected.select("item_id", "crawl_run_id", "spider_name", "emitted_at",
                            "item_json", "reason")
        if _has_table(spark, quarantine_path):
            known = spark.read.parquet(quarantine_path).select("item_id").distinct()
            q = q.join(known, "item_id", "left_anti")
        # Written aside first, because the append must not read its own table.
        q = stored(q, "rejected")
        counts["rejected"] = q.count()
        if counts["rejected"]:
            q.write.mode("append").parquet(quarantine_path)
    return counts


def load_stored_pages(pages: DataFrame, envelope_path: str) -> dict:
    """Append the items of stored pages that the envelope lacks, as a crawl would.

    Pages are parsed once and their parse is written to the checkpoint folder,
    where every item type reads only the fields it needs.  Returns what
    `load_items` returns; `created_at` is when a page with the item was first fetched.
    """
    return load_items(page_items(stored(parse_pages(pages), "parsed-pages")), envelope_path)
