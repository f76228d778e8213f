"""The daily mart of news coverage, kept current from new articles alone.

Stored are sums that add up: for each day, source, track and category the number of
articles and the totals behind every mean.  A refresh scores only articles that the
sums lack and adds them to the days they were published on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.facts import fact_news
from paddock.operators.staging import stage_news
from paddock.operators.text import COVERAGE_MEANS, dated_articles, exact_mean, news_entities, news_sentiment
from paddock.plans.day_tables import DayTable
from paddock.session import stored as kept_aside

GROUP = ["trend_date", "news_source", "track_name", "category"]
TOTALS = [column for column, _ in COVERAGE_MEANS.values()]


def coverage_sums(raw: DataFrame) -> DataFrame:
    """Sums over the articles of some envelope rows, with the newest of these rows."""
    articles = dated_articles(news_entities(news_sentiment(fact_news(stage_news(raw)))))
    return articles.groupBy(F.to_date("published_date").alias("trend_date"), "news_source",
                            F.col("extracted_track_name").alias("track_name"), "category").agg(
        F.count("*").alias("total_articles"), *[F.sum(F.col(c).cast("decimal(17,3)")).cast("decimal(20,3)").alias(c) for c in TOTALS],
        F.max("scraped_dt").alias("last_created"), F.max("staging_id").alias("last_id"))


def _added(stored: DataFrame | None, delta: DataFrame) -> DataFrame:
    if stored is None:
        return delta
    return stored.unionByName(delta).groupBy(*GROUP).agg(
        F.sum("total_articles").alias("total_articles"), *[F.sum(c).cast("decimal(20,3)").alias(c) for c in TOTALS],
        F.max("last_created").alias("last_created"), F.max("last_id").alias("last_id"))


def refresh_news_mart(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Add the articles that the sums under `path` lack and return the mart.

    An article is new if it was created after all those counted, or loaded after them:
    every load numbers its rows above all stored ones.  So none counts twice, and another
    refresh without new articles writes nothing.
    """
    table = DayTable(spark, path, time="trend_date")
    stored = table.read()
    if stored is not None:
        created, last_id = stored.agg(F.max("last_created"), F.max("last_id")).first()
        raw = raw.where((F.col("created_at") > F.lit(created)) | (F.col("id") > F.lit(last_id)))
    delta = kept_aside(coverage_sums(raw), "coverage")      # small, and read more than once
    table.update(delta, _added)
    return coverage_means(table.read() if table.folders else delta)


def coverage_means(sums: DataFrame) -> DataFrame:
    """What the coverage of each group was like on average."""
    return sums.select(*GROUP, "total_articles", *[
        exact_mean(F.col(column), F.col("total_articles"), places).alias(name)
        for name, (column, places) in COVERAGE_MEANS.items()])
