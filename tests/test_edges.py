"""Single made-up inputs that once aborted a job or gave a wrong result."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.normalize import distance_furlongs, odds_decimal
from paddock.streaming.jobs import crawl_rates


def test_huge_numbers_give_null(spark):
    row = spark.createDataFrame([("9999999999999/1", "9999999999999M")], "odds string, distance string").select(
        odds_decimal("odds"), distance_furlongs("distance")).first()
    assert tuple(row) == (None, None)


def _samples(spark, metric, points):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=s), metric, {"instance": "a"}, float(v)) for s, v in points]
    return spark.createDataFrame(rows, "ts timestamp_ntz, metric string, labels map<string,string>, value double")


def test_answers_after_hours_count(spark):
    start = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame(
        [(start, "r", "s", "request", "1", "http://x/"), (start + dt.timedelta(hours=3), "r", "s", "response", "1", None)],
        "ts timestamp_ntz, run_id string, spider string, kind string, request_id string, url string")
    got = crawl_rates(events).where(F.col("responses") == 1).collect()
    assert len(got) == 5 and {r.mean_latency_seconds for r in got} == {10800.0}
