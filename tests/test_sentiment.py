"""Sentiment per day and per track, worked out by hand for articles made up for the test."""

import datetime as dt
from decimal import Decimal

from paddock.operators import text as X

ARTICLE = ("published_date timestamp_ntz, news_source string, extracted_track_name string, extracted_track_key string, "
           "category string, overall_sentiment_score double, basic_sentiment_score double, "
           "racing_sentiment_score double, word_count int, text_quality_score double, overall_sentiment_label string, "
           "racing_terms_count int, has_trainer_mention int, has_jockey_mention int, has_major_track_mention int, "
           "sentiment_confidence decimal(10,3)")


def _articles(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(2025, 12, day, 9), "s", track, track.lower(), None, score, score / 2, score * 2, 100, quality,
          "positive" if score > 0 else "negative", 3 if score > 0 else 0, int(score > 0), 0, 1, Decimal("0.125"))
         for day, track, score, quality in rows], ARTICLE)


def test_daily_trends(spark):
    df = _articles(spark, [(1, "A", 0.5, 0.9), (1, "A", -0.1, 0.7), (2, "A", 0.1, 0.9), (2, "A", -1.0, 0.3)])
    first, second = X.sentiment_daily_trends(df).orderBy("trend_date").collect()
    assert [float(first[c]) for c in ("avg_sentiment_score", "avg_basic_sentiment", "avg_racing_sentiment",
                                      "positive_percentage", "negative_percentage", "neutral_percentage",
                                      "avg_quality_score", "sentiment_volatility")] \
        == [0.2, 0.1, 0.4, 50.0, 50.0, 0.0, 0.8, 0.4243]
    assert (second.total_articles, float(second.sentiment_7day_avg), second.sentiment_momentum,
            second.sentiment_volatility) == (1, 0.15, "declining", None)
    assert [str(first[c]) for c in X.COVERAGE_MEANS] == ["1.5", "0.500", "0.000", "1.000", "0.125"]
    assert (first.sentiment_momentum, first.sentiment_intensity, first.content_quality_tier) \
        == ("stable", "positive", "high_quality")


def test_track_summary(spark):
    rows = [(d, "A", 0.4, 0.5) for d in (1, 1, 5, 6, 7)] + [(30, "A", 1.0, 0.5)]
    rows += [(d, "B", -0.2, 0.9) for d in range(10, 15)] + [(1, "C", 1.0, 0.9)]
    got = {r.track_name: r for r in X.track_sentiment_summary(_articles(spark, rows)).collect()}
    assert set(got) == {"A", "B"}           # C has under five articles
    a, b = got["A"], got["B"]
    assert (a.total_articles, a.days_covered, a.first_date, a.last_date, a.recent_7d_articles, a.recent_30d_articles) \
        == (6, 5, dt.date(2025, 12, 1), dt.date(2025, 12, 30), 1, 4)
    assert (a.min_sentiment_score, a.max_sentiment_score, float(a.avg_sentiment_score), a.sentiment_trend) \
        == (0.4, 1.0, 0.5, "strongly_improving")
    assert [(r.sentiment_rank, r.volume_rank, r.quality_rank, r.sentiment_quartile, r.volume_quartile)
            for r in (a, b)] == [(1, 1, 2, 2, 2), (2, 2, 1, 1, 1)]


def test_insights_and_order_of_tracks(spark):
    # Track i is the i-th best liked of twelve and has 5 + i articles.
    rows = [(1 + n, f"T{i:02}", (13 - i) / 20, 0.5) for i in range(1, 13) for n in range(5 + i)]
    got = [(r.track_name, r.business_insight) for r in X.track_sentiment_summary(_articles(spark, rows)).collect()]
    want = ["low_visibility"] * 2 + ["high_positive_visibility"] * 3 + ["normal_coverage"] + ["reputation_risk"] * 6
    assert got == [(f"T{i:02}", insight) for i, insight in enumerate(want, 1)]


def test_days_come_newest_and_busiest_first(spark):
    df = _articles(spark, [(1, "A", 0.5, 0.9), (2, "A", 0.5, 0.9), (2, "B", 0.5, 0.9), (2, "B", 0.1, 0.9)])
    assert [(r.trend_date.day, r.track_name) for r in X.sentiment_daily_trends(df).collect()] == [(2, "B"), (2, "A"), (1, "A")]
