"""Alert states kept up to date as metric samples stream in.

Each micro-batch stores its samples by the hour and evaluates again only the hours that
they can change: their own, and later ones whose trailing increases reach back to them.
Of an evaluated hour the runs of instants at which a rule holds are kept.  Alerts are
read by joining runs across hours, so they equal a batch evaluation of all samples
stored so far, in whatever order and pieces they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.metrics import (ALERT_RULES, GRID_SECONDS, RUN_KEYS, alert_intervals, held_instants,
                                       instant, instant_runs, joined_runs)
from paddock.sources.folders import subfolders

HOUR = 3600 // GRID_SECONDS        # instants in an hour

SAMPLE_SCHEMA = "ts timestamp_ntz, metric string, labels map<string,string>, value double"
RUN_SCHEMA = ("rule string, skey array<struct<key:string,value:string>>, wait int, first bigint, last bigint, "
              "hour bigint")


def _replace(df: DataFrame, path: str, *folders: str) -> None:
    """Write `df` and replace just the partitions it has rows for, so that a batch can be repeated."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))


def _reach(rule) -> int:
    """How many hours before its own the values of a rule look back."""
    return -(-rule.growth_seconds // 3600)


def alert_batch(batch: DataFrame, batch_id: int, path: str, rules=ALERT_RULES) -> None:
    """Store one micro-batch of samples and bring the runs of the hours it touches up to date."""
    spark, samples = batch.sparkSession, os.path.join(path, "samples")
    batch = batch.select("ts", "metric", "labels", "value", F.floor(instant("ts") / HOUR).alias("hour"))
    arrived = {r.hour for r in batch.select("hour").distinct().collect()}       # one row an hour
    if not arrived:
        return
    _replace(batch.withColumn("batch_id", F.lit(batch_id)), samples, "hour", "batch_id")
    stored = {int(name[5:]) for name in subfolders(spark, samples, "hour=")}
    furthest, usual = max(map(_reach, rules)), min(1, max(map(_reach, rules)))
    stale = {hour + k for hour in arrived for k in range(furthest + 1)} & stored
    needed = {hour - k for hour in stale for k in range(furthest + 1)} & stored
    recent = {hour - k for hour in stale for k in range(usual + 1)}
    # Only the metrics of rules that look back for long are read from hours further back.
    patient = sorted({m for r in rules if _reach(r) > usual for m in (r.metric, r.over) if m})
    inputs = (spark.read.schema(SAMPLE_SCHEMA + ", hour bigint").option("basePath", samples)
              .parquet(*[os.path.join(samples, f"hour={hour}") for hour in sorted(needed)])
              .where(F.col("hour").isin(sorted(recent & needed)) | F.col("metric").isin(patient)).drop("hour"))
    held = held_instants(inputs, rules).withColumn("hour", F.floor(F.col("at") / HOUR)).where(F.col("hour").isin(sorted(stale)))
    # A row without a rule for each hour replaces earlier runs of an hour that has none now.
    marks = spark.createDataFrame([(None, None, None, None, None, hour) for hour in sorted(stale)], RUN_SCHEMA)
    runs = instant_runs(held, [*RUN_KEYS, "hour"]).select(*marks.columns)
    _replace(runs.unionByName(marks).repartition("hour"), os.path.join(path, "runs"), "hour")


def stream_alerts(samples: DataFrame, path: str, checkpoint: str, rules=ALERT_RULES,
                  trigger_available_now: bool = True):
    """Start the stream that keeps alert states under `path`; one stream at a time may do so."""
    writer = (samples.writeStream.foreachBatch(lambda batch, number: alert_batch(batch, number, path, rules))
              .option("checkpointLocation", checkpoint))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_alerts(spark: SparkSession, path: str, hours: int | None = None) -> DataFrame:
    """Pending and firing intervals of all samples streamed so far, as `evaluate_alerts` gives them.

    With `hours`, only runs of the last so many hours are read; an alert that began
    earlier then starts with the first of them.
    """
    runs = os.path.join(path, "runs")
    stored = sorted(int(name[5:]) for name in subfolders(spark, runs, "hour="))
    if not stored:
        return alert_intervals(spark.createDataFrame([], RUN_SCHEMA))
    wanted = [hour for hour in stored if hours is None or hour > stored[-1] - hours]
    table = spark.read.schema(RUN_SCHEMA).option("basePath", runs).parquet(*[os.path.join(runs, f"hour={h}") for h in wanted])
    return alert_intervals(joined_runs(table.where("rule is not null"), RUN_KEYS))
