"""Structured Streaming forms of ingest, staging and crawl rates; `alerts` holds those of alerts.

Every stream is checkpointed, so a stopped query restarts where it left off.
Sinks written from `foreachBatch` put each micro-batch in its own
`batch_id=<n>` folder and overwrite only that folder, so a batch replayed
after a failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import staging as S
from paddock.operators.metrics import epoch_micros, ntz_from_micros, request_latency
from paddock.session import checkpoint_dir
from paddock.sources.ingest import first_delivery, fingerprint_items, route_items


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# ------------------------------------------------------------------ ingest

def ingest_batch(batch: DataFrame, batch_id: int, history: DataFrame, envelope_path: str,
                 quarantine_path: str) -> None:
    """Store one micro-batch of delivered items.

    A hash is written when it is not in the stored history and either not yet
    written by the stream or this delivery precedes the written one (earlier
    `emitted_at`, then smaller `item_id`); readers keep the first delivery per
    hash, so the table equals a batch load over all deliveries seen so far.
    """
    spark = batch.sparkSession
    fp = fingerprint_items(batch)
    accepted, rejected = route_items(fp)
    _write_batch(rejected.select("item_id", "crawl_run_id", "spider_name", "emitted_at",
                                 "item_json", "reason"), quarantine_path, batch_id)
    winners = first_delivery(accepted).join(history.select("data_hash"), "data_hash", "left_anti")
    written = _read_or_none(spark, envelope_path)
    if written is not None:
        prior = written.where(F.col("batch_id") != batch_id).groupBy("data_hash").agg(
            F.min(F.struct("created_at", "item_id")).alias("_first"))
        winners = (winners.join(prior, "data_hash", "left")
                   .where(F.col("_first").isNull()
                          | (F.struct(F.col("emitted_at"), F.col("item_id")) < F.col("_first")))
                   .drop("_first"))
    out = winners.select("spider_name", "source_url", "raw_data", "crawl_run_id", "data_hash",
                         "item_type", F.col("emitted_at").alias("created_at"), "item_id")
    _write_batch(out, envelope_path, batch_id)


def stored_envelope(spark: SparkSession, envelope_path: str) -> DataFrame:
    """The stream-written envelope with one row per hash (first delivery wins)."""
    df = spark.read.parquet(envelope_path)
    w = Window.partitionBy("data_hash").orderBy("created_at", "item_id")
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def stream_ingest(items: DataFrame, history: DataFrame, envelope_path: str,
                  quarantine_path: str, checkpoint: str, trigger_available_now: bool = True):
    """Start the ingest stream over a streaming DataFrame of delivered items."""
    writer = (items.writeStream
              .foreachBatch(lambda b, i: ingest_batch(b, i, history, envelope_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_items_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table folder (or a single Parquet file).

    The file source watches folders; a single file is addressed through a
    one-file glob so the source can still list it.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


# ----------------------------------------------------------------- staging

def stage_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Stage one micro-batch of envelope rows into all seven staging tables."""
    batch = batch.persist()
    for table, item_type in S.STAGING_TABLES.items():
        _write_batch(S.STAGERS[item_type](batch), os.path.join(out_root, table), batch_id)
    batch.unpersist()


def stream_stage(raw: DataFrame, out_root: str, checkpoint: str,
                 trigger_available_now: bool = True):
    writer = (raw.writeStream.foreachBatch(lambda b, i: stage_batch(b, i, out_root))
              .option("checkpointLocation", checkpoint))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def staged_tables(spark: SparkSession, out_root: str) -> dict:
    out = {}
    for table in S.STAGING_TABLES:
        df = _read_or_none(spark, os.path.join(out_root, table))
        if df is not None:
            out[table] = df.drop("batch_id")
    return out


# ------------------------------------------------------------- crawl rates

WINDOW = "300 seconds"
SLIDE = "60 seconds"


def _event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_ts", F.timestamp_micros(epoch_micros("ts")))


def rate_counts(events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per spider and sliding window: requests, errors, responses (repeats once)."""
    ev = _event_time(events)
    if events.isStreaming:
        ev = ev.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(
            [c for c in events.columns])
    else:
        ev = ev.dropDuplicates([c for c in events.columns])
    kind = F.col("kind")
    return (ev.groupBy("spider", F.window("event_ts", WINDOW, SLIDE).alias("w"))
            .agg(F.count_if(kind == "request").alias("requests"),
                 F.count_if(kind == "error").alias("errors"),
                 F.count_if(kind == "response").alias("responses")))


def latency_pairs(events: DataFrame) -> DataFrame:
    """Spider, response time and latency of every answered request, however late."""
    return request_latency(events).select(
        "spider", F.timestamp_micros(epoch_micros("resp_ts")).alias("r_ts"), "latency")


def rate_latency(pairs: DataFrame) -> DataFrame:
    """Mean latency per spider and sliding window of the response time."""
    return (pairs.groupBy("spider", F.window("r_ts", WINDOW, SLIDE).alias("w"))
            .agg(F.avg("latency").alias("mean_latency_seconds")))


def combine_rates(counts: DataFrame, latency: DataFrame) -> DataFrame:
    c = counts.select("spider", F.col("w.start").alias("ws"), F.col("w.end").alias("we"),
                      "requests", "errors", "responses")
    lt = latency.select("spider", F.col("w.start").alias("ws"), "mean_latency_seconds")
    out = c.join(lt, ["spider", "ws"], "left")
    return out.select("spider", ntz_from_micros(F.unix_micros("ws")).alias("window_start"),
                      ntz_from_micros(F.unix_micros("we")).alias("window_end"), "requests", "errors",
                      (F.col("errors") / 300.0).alias("error_rate"), "responses",
                      "mean_latency_seconds")


def crawl_rates(events: DataFrame) -> DataFrame:
    """Batch form: the result the stream converges to."""
    return combine_rates(rate_counts(events), rate_latency(latency_pairs(events)))


def stream_rates(events: DataFrame, out_root: str, checkpoint_root: str,
                 lateness: str = "1 hour", trigger_available_now: bool = True):
    """Start the counting stream (update mode) and the stream that stores exchanges (append).

    Requests and responses are stored as they come and paired when the rates are
    read, so a request may be answered after any time.
    """
    counts = rate_counts(events, lateness)
    cw = (counts.writeStream.outputMode("update")
          .foreachBatch(lambda b, i: _write_batch(b, os.path.join(out_root, "counts"), i))
          .option("checkpointLocation", os.path.join(checkpoint_root, "counts")))
    exchanges = events.where(F.col("kind").isin("request", "response"))
    pw = (exchanges.writeStream.format("parquet").outputMode("append")
          .option("path", os.path.join(out_root, "exchanges"))
          .option("checkpointLocation", os.path.join(checkpoint_root, "exchanges")))
    if trigger_available_now:
        cw, pw = cw.trigger(availableNow=True), pw.trigger(availableNow=True)
    return [cw.start(), pw.start()]


def streamed_rates(spark: SparkSession, out_root: str) -> DataFrame:
    """The rates after the streams have run: latest update per window, plus latency."""
    counts = spark.read.parquet(os.path.join(out_root, "counts"))
    w = Window.partitionBy("spider", "w").orderBy(F.col("batch_id").desc())
    counts = counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    exchanges = spark.read.parquet(os.path.join(out_root, "exchanges"))
    return combine_rates(counts, rate_latency(latency_pairs(exchanges)))
