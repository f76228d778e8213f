"""The news mart from new articles alone equals a full rebuild, for any earlier state."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from paddock.functions import text as X
from paddock.plans.day_tables import DayTable
from paddock.plans.news_mart import coverage_means, coverage_sums, refresh_news_mart
from paddock.plans.warehouse import Warehouse
from paddock.sources import tables as T


@pytest.mark.parametrize("cut", [dt.datetime(2023, 1, 1), dt.datetime(2024, 9, 1), dt.datetime(2025, 10, 1)])
def test_refresh_equals_rebuild(spark, data_dir, tmp_path, cut):
    raw, path = T.envelope(spark, f"{data_dir}/odd"), str(tmp_path)
    refresh_news_mart(spark, raw.where(F.col("created_at") < F.lit(cut)), path)
    got = [tuple(r) for r in refresh_news_mart(spark, raw, path).collect()]
    want = [tuple(r) for r in coverage_means(coverage_sums(raw)).collect()]
    ok, why = same_rows(got, want)
    assert ok and want, why
    folders = DayTable(spark, path, "trend_date").folders
    assert same_rows([tuple(r) for r in refresh_news_mart(spark, raw, path).collect()], want)[0]
    assert DayTable(spark, path, "trend_date").folders == folders        # nothing was written again


def test_means_agree_with_the_sentiment_mart(spark, small):
    raw = T.envelope(spark, small)
    mart = coverage_means(coverage_sums(raw))
    trends = Warehouse(raw).mart_sentiment_trends.select(*mart.columns)
    assert same_rows([tuple(r) for r in mart.collect()], [tuple(r) for r in trends.collect()])[0]


def test_articles_that_name_people(spark):
    # Names are made up for this test.
    texts = {"Winner of trainer Ann Lee again": (1, 0), "TRAINED BY Ann Lee, ridden by Bo Ek": (1, 1),
             "the trainer ann lee": (0, 0), "Rider Bo E": (0, 0), "a strider Bo Ek": (0, 0), "Jockey  Bo Ek": (0, 0),
             "\u00e9trainer Ann Lee": (0, 0), "jockey Bo Ek": (0, 1), None: (0, 0)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", X.names_person_as("text", X.TRAINER_ROLES).alias("a"), X.names_person_as("text", X.JOCKEY_ROLES).alias("b"))
    assert {r.text: (r.a, r.b) for r in rows.collect()} == texts
