"""Streams over split inputs, stopped and restarted, equal the batch jobs."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows
from paddock.operators import staging as S
from paddock.sources import ingest as I
from paddock.sources import tables as T
from paddock.streaming import alerts as A
from paddock.streaming import jobs as J


def _write_in_pieces(df, folder, order_col, parts=3):
    w = df.withColumn("_piece", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        w.where(F.col("_piece") == i).drop("_piece").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def _stream_dir(spark, paths, target):
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(target, f"{i:03d}-{f}"))


def test_ingest_stream_equals_batch_across_restart(spark, small, tmp_path):
    items = T.crawl_items(spark, small)
    history = T.envelope(spark, small)
    pieces = _write_in_pieces(items, str(tmp_path / "pieces"), "item_id")
    src = str(tmp_path / "src")
    _stream_dir(spark, pieces[:2], src)
    env, quarantine, ckpt = (str(tmp_path / n) for n in ("env", "q", "ckpt"))
    stream = J.read_items_stream(spark, src, max_files=1)
    J.stream_ingest(stream, history, env, quarantine, ckpt).awaitTermination()
    # Restart from the checkpoint after more files arrive.
    _stream_dir(spark, pieces[2:], src)
    stream = J.read_items_stream(spark, src, max_files=1)
    J.stream_ingest(stream, history, env, quarantine, ckpt).awaitTermination()
    got = J.stored_envelope(spark, env).select("data_hash", "item_type", "created_at",
                                               "crawl_run_id")
    want = I.new_envelope_rows(items, history).select("data_hash", "item_type", "created_at",
                                                      "crawl_run_id")
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, why


def test_stage_stream_equals_batch(spark, small, tmp_path):
    raw = T.envelope(spark, small)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = J.read_items_stream(spark, os.path.join(small, "raw_scraped_data.parquet"))
    J.stream_stage(stream, out, ckpt).awaitTermination()
    staged = J.staged_tables(spark, out)
    for table, item_type in S.STAGING_TABLES.items():
        want = S.STAGERS[item_type](raw)
        got = staged[table].select(*want.columns)
        ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert ok, (table, why)


def test_rates_stream_equals_batch(spark, small, tmp_path):
    events = T.crawl_events(spark, small)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = J.read_items_stream(spark, os.path.join(small, "crawl_events.parquet"))
    for q in J.stream_rates(stream, out, ckpt):
        q.awaitTermination()
    got = [tuple(r) for r in J.streamed_rates(spark, out).collect()]
    want = [tuple(r) for r in J.crawl_rates(events).collect()]
    ok, why = same_rows(got, want)
    assert ok, why


SAMPLES = "ts timestamp_ntz, metric string, labels map<string,string>, value double"


def _stream_alerts(spark, parts, folder):
    """Stream some tables of samples one after the other, each with a stream of its own."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(folder / "samples"))
        stream = J.read_items_stream(spark, str(folder / "samples"), max_files=1)
        A.stream_alerts(stream, str(folder / "states"), str(folder / "checkpoint")).awaitTermination()
    return sorted(map(str, A.streamed_alerts(spark, str(folder / "states")).collect()))


def test_alerts_end_at_gaps(spark, tmp_path):
    # made-up `up` gauge of a cache: down twice for two samples, with nothing between
    start = dt.datetime(2024, 1, 1, 0, 50)
    rows = [(start + dt.timedelta(seconds=s), "up", {"job": "redis"}, 0.0) for s in (0, 15, 1500, 1515)]
    _stream_alerts(spark, [spark.createDataFrame(rows[:2], SAMPLES), spark.createDataFrame(rows[2:], SAMPLES)], tmp_path)
    alerts = A.streamed_alerts(spark, str(tmp_path / "states"))
    got = sorted((r.rule, r.state, (r.start - start).seconds, (r.end - start).seconds)
                 for r in alerts.where("rule <> 'NoDataToday'").collect())
    assert got == [(rule, "pending", s, s + 15) for rule in ("RedisDown", "ServiceDown") for s in (0, 1500)]


def test_a_late_sample_mends_an_alert(spark, tmp_path):
    # made-up `up` gauge: a late sample shows that the outage across the hour had a break
    start = dt.datetime(2024, 1, 1, 0, 58)
    rows = [(start + dt.timedelta(seconds=s), "up", {"job": "web"}, float(s > 240)) for s in range(0, 301, 15)]
    late = [(start + dt.timedelta(seconds=151), "up", {"job": "web"}, 1.0)]

    def outages(parts, folder):
        _stream_alerts(spark, [spark.createDataFrame(p, SAMPLES) for p in parts], folder)
        alerts = A.streamed_alerts(spark, str(folder / "states")).where("rule = 'ServiceDown'")
        return sorted((r.state, (r.start - start).seconds, (r.end - start).seconds) for r in alerts.collect())

    assert outages([rows[:8], rows[8:]], tmp_path / "whole") == [("firing", 120, 240), ("pending", 0, 105)]
    assert outages([rows, late], tmp_path / "mended") == [("firing", 120, 135), ("pending", 0, 105), ("pending", 165, 240)]
