"""Sentiment and entity scoring on made-up articles with worked answers."""

import decimal

import pytest

from paddock.operators.text import news_entities, news_sentiment

# Made-up article texts.
ARTICLES = [
    ("a", "The colt Amber Lantern scored a victory in the Grade 1 stakes at Saratoga. "
          "The trainer said the 9 furlong win on dirt was excellent."),
    ("b", "The filly was pulled up at Keeneland with an injury after a poor start from the gate."),
    ("c", "A late scratch left only five runners and made the win look easy for everyone."),
    ("d", "Big win."),
]


@pytest.fixture(scope="module")
def scored(spark):
    news = spark.createDataFrame(ARTICLES, "news_key string, content string")
    ents = news_entities(news_sentiment(news))
    return {r.news_key: r for r in ents.collect()}


def test_metrics_and_scores(scored):
    a, b, c, d = (scored[k] for k in "abcd")
    assert (a.word_count, a.char_count, a.sentence_count) == (25, 132, 3)
    assert (b.word_count, b.char_count, b.sentence_count) == (17, 85, 2)
    assert (c.word_count, c.char_count, c.sentence_count) == (15, 78, 2)
    assert a.overall_sentiment_score == decimal.Decimal("1.0000")
    assert b.overall_sentiment_score == decimal.Decimal("-1.0000")
    assert c.overall_sentiment_score == decimal.Decimal("0.2000")
    assert (a.overall_sentiment_label, b.overall_sentiment_label,
            c.overall_sentiment_label) == ("positive", "negative", "neutral")
    assert a.text_quality_score == decimal.Decimal("0.700")
    assert b.text_quality_score == decimal.Decimal("0.668")
    assert c.text_quality_score == decimal.Decimal("0.660")
    assert (a.sentiment_confidence, b.sentiment_confidence, c.sentiment_confidence) == (
        decimal.Decimal("0.600"), decimal.Decimal("0.400"), decimal.Decimal("0.200"))
    assert d.is_quality_content is None and d.overall_sentiment_score is None


def test_entities(scored):
    a = scored["a"]
    assert a.extracted_track_name == "Saratoga"
    assert a.extracted_race_type == "Grade 1"
    assert a.extracted_distance == "9"
    assert a.extracted_surface == "Dirt"
    assert a.extracted_horse_names == "Amber, Lantern"
    assert a.racing_relevance_score == pytest.approx(0.6)
    assert a.entity_density == pytest.approx(12.0)
    # Gate failures are still tagged; their density is 0 without a word count.
    assert scored["d"].entity_density == 0.0
    assert scored["c"].extracted_horse_names is None
