"""News sentiment, entity tagging and the two sentiment marts.

Scoring is one projection over the news fact: articles that fail the
quality gate stay in the output with NULL in every added column, without a
filter-then-join-back.  Labels are decided on exact integer arithmetic, so
a score lying exactly on a threshold (0.6 x 1 + 0.4 x -1 = 0.2) is neutral.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import text as X
from paddock.operators.common import as_of_date


def _label(num: Column, den: Column, tenths: int) -> Column:
    """positive when num/den > tenths/10, negative when < -tenths/10."""
    return (F.when(num * 10 > den * tenths, "positive")
            .when(num * 10 < -den * tenths, "negative").otherwise("neutral"))


def _ratio(num: Column, den: Column, scale: int) -> Column:
    q = num.cast("decimal(20,0)") / den.cast("decimal(20,0)")
    return F.round(q, scale).cast(f"decimal(10,{scale})")


def news_sentiment(news: DataFrame, min_words: int = 10, max_words: int = 10000) -> DataFrame:
    """The news fact with sentiment scores, labels and text metrics added.

    Built in projections (cleaned text and metrics, term counts, scores) so the cleaned
    text is computed once per article.  Every article also says whether it names a
    trainer or a jockey (0 or 1).
    """
    content = F.col("content")
    t = F.trim(content)
    step1 = news.withColumns({
        "_words": X.word_count(content),
        "_chars": F.length(t),
        "_sentences": X.sentence_count(content),
        "_blank": content.isNull() | (t == ""),
        "_cased": X.clean_text(content),
    }).withColumns({
        "has_trainer_mention": X.names_person_as("_cased", X.TRAINER_ROLES),
        "has_jockey_mention": X.names_person_as("_cased", X.JOCKEY_ROLES),
        "_clean": F.lower("_cased"),
    })
    cleaned = F.col("_clean")
    step2 = step1.withColumns({
        "_p": X.count_occurrences(cleaned, X.POSITIVE_TERMS),
        "_n": X.count_occurrences(cleaned, X.NEGATIVE_TERMS),
        "_rp": X.weighted_presence(cleaned, X.RACING_POSITIVE),
        "_rn": X.weighted_presence(cleaned, X.RACING_NEGATIVE),
        "_major": X.flag(cleaned, X.MAJOR_TRACK_PATTERN),
        "_terms": X.count_present(cleaned, X.RACING_TERMS),
    })
    words, chars, sentences = F.col("_words"), F.col("_chars"), F.col("_sentences")
    pos, neg, rpos, rneg = F.col("_p"), F.col("_n"), F.col("_rp"), F.col("_rn")
    gate = (~F.col("_blank") & (words >= min_words) & (words <= max_words) & (chars >= 50))
    b = F.greatest(pos + neg, F.lit(1))
    d = F.greatest(rpos + rneg, F.lit(1))
    # overall = 0.6 (p-n)/b + 0.4 (rp-rn)/d = (3(p-n)d + 2(rp-rn)b) / 5bd
    overall_num = 3 * (pos - neg) * d + 2 * (rpos - rneg) * b
    overall_den = 5 * b * d
    word_len_ok = (chars >= 3 * words) & (chars <= 8 * words)
    quality_milli = F.least(
        F.lit(1000),
        4 * words + F.when(word_len_ok, 300).otherwise(150)
        + F.when(sentences > 1, 300).otherwise(150))
    total_terms = pos + neg + rpos + rneg

    def g(c: Column) -> Column:
        return F.when(gate, c)

    step3 = step2.withColumns({
        "overall_sentiment_score": g(_ratio(overall_num, overall_den, 4)),
        "basic_sentiment_score": g(_ratio(pos - neg, b, 4)),
        "racing_sentiment_score": g(_ratio(rpos - rneg, d, 4)),
        "overall_sentiment_label": g(_label(overall_num, overall_den, 2)),
        "basic_sentiment_label": g(_label(pos - neg, b, 1)),
        "racing_sentiment_label": g(_label(rpos - rneg, d, 1)),
        "word_count": g(words),
        "char_count": g(chars),
        "sentence_count": g(sentences),
        "avg_word_length": g(_ratio(chars, words, 2)),
        "text_quality_score": g((quality_milli.cast("decimal(10,0)") / 1000).cast("decimal(10,3)")),
        "has_major_track_mention": g(F.col("_major")),
        "racing_terms_count": g(F.col("_terms")),
        "sentiment_confidence": g((F.least(total_terms, F.lit(10)).cast("decimal(10,0)") / 10)
                                  .cast("decimal(10,3)")),
        "is_quality_content": g(F.lit(True)),
    })
    return step3.drop("_words", "_chars", "_sentences", "_blank", "_cased", "_clean", "_p", "_n", "_rp",
                      "_rn", "_major", "_terms")


SENTIMENT_COLUMNS = ["overall_sentiment_score", "basic_sentiment_score", "racing_sentiment_score",
                     "overall_sentiment_label", "basic_sentiment_label", "racing_sentiment_label",
                     "word_count", "char_count", "sentence_count", "avg_word_length",
                     "text_quality_score", "has_major_track_mention", "racing_terms_count",
                     "sentiment_confidence", "is_quality_content"]


def entity_columns(content: Column, low: Column) -> dict:
    """Entity expressions over the article text and its lower-cased copy."""
    return {
        "extracted_horse_names": X.horse_names(content),
        "capitalized_words_count": X.capitalized_count(content),
        "extracted_track_name": X.first_match(low, X.TRACK_RULES),
        "extracted_race_type": X.first_match(low, X.RACE_TYPE_RULES),
        "extracted_stakes_race": X.first_match(low, X.STAKES_RACE_RULES),
        "extracted_distance": X.distance_mention(content),
        "extracted_surface": X.first_match(low, X.SURFACE_RULES),
        **{f"has_{k}_reference": X.flag(content, v) for k, v in X.REFERENCE_PATTERNS.items()},
        "racing_terminology_count": F.coalesce(X.count_present(low, X.RACING_VOCABULARY),
                                               F.lit(0)),
    }


def _present(c: str) -> Column:
    return F.col(c).isNotNull().cast("int")


def news_entities(sentiment: DataFrame, news: DataFrame = None, tracks: DataFrame = None) -> DataFrame:
    """Sentiment rows with entity tags, track key, counts, density and relevance.

    Every article is tagged, including those that failed the quality gate.
    The track key is looked up in the tracks dimension when given.
    """
    # Lower-case the text once, in its own projection, for all rule lists.
    df = sentiment.withColumn("_low", F.lower("content"))
    df = df.withColumns(entity_columns(F.col("content"), F.col("_low"))).drop("_low")
    if tracks is not None:
        t = tracks.select(F.col("track_name").alias("_tn"),
                          F.col("track_key").alias("extracted_track_key"))
        df = df.join(t, df["extracted_track_name"] == t["_tn"], "left").drop("_tn")
    else:
        df = df.withColumn("extracted_track_key", F.lit(None).cast("string"))
    v = F.col("racing_terminology_count")
    named = _present("extracted_track_name") + _present("extracted_race_type") \
        + _present("extracted_stakes_race")
    refs = sum((F.col(f"has_{k}_reference") for k in X.REFERENCE_PATTERNS), F.lit(0))
    tenths = (v + 2 * _present("extracted_race_type") + 3 * _present("extracted_stakes_race")
              + 2 * _present("extracted_track_name") + F.col("has_trainer_reference")
              + F.col("has_jockey_reference"))
    return df.withColumns({
        "total_entities_count": (named + _present("extracted_distance")
                                 + _present("extracted_surface") + refs
                                 + F.least(v, F.lit(5))).cast("int"),
        "entity_density": F.when(F.col("word_count") > 0,
                                 ((named + v) * 100).cast("double") / F.col("word_count")).otherwise(0.0),
        "racing_relevance_score": F.when(v == 0, 0.0)
        .otherwise(F.least(tenths, F.lit(10)).cast("double") / 10.0),
    })


ENTITY_OUTPUT = ["news_key", "extracted_horse_names", "capitalized_words_count",
                 "extracted_track_name", "extracted_race_type", "extracted_stakes_race",
                 "extracted_distance", "extracted_surface", "has_trainer_reference",
                 "has_jockey_reference", "has_owner_reference", "has_breeder_reference",
                 "racing_terminology_count", "extracted_track_key", "total_entities_count",
                 "entity_density", "racing_relevance_score"]


def _intensity(avg: Column, strong: float, weak: float, pos: str, vpos: str, neg: str,
               vneg: str) -> Column:
    return (F.when(avg > strong, vpos).when(avg > weak, pos).when(avg < -strong, vneg)
            .when(avg < -weak, neg).otherwise("neutral"))


def _label_counts():
    lab = F.col("overall_sentiment_label")
    return [F.count(F.lit(1)).alias("total_articles"),
            F.count_if(lab == "positive").alias("positive_articles"),
            F.count_if(lab == "negative").alias("negative_articles"),
            F.count_if(lab == "neutral").alias("neutral_articles")]


def _pct(c: str) -> Column:
    return F.round(F.col(c).cast("decimal(20,0)") * 100 / F.col("total_articles"), 2) \
        .cast("decimal(10,2)")


# Means of the daily mart over the articles of a group: what is added up, and the places kept.
COVERAGE_MEANS = {
    "avg_racing_terms_per_article": ("racing_terms_count", 1),
    "pct_with_trainer_mention": ("has_trainer_mention", 3),
    "pct_with_jockey_mention": ("has_jockey_mention", 3),
    "pct_with_track_mention": ("has_major_track_mention", 3),
    "avg_sentiment_confidence": ("sentiment_confidence", 3),
}


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """A mean of exact numbers, halves rounded away from zero."""
    return F.round(total.cast("decimal(20,3)") / count.cast("decimal(10,0)"), places).cast(f"decimal(10,{places})")


def dated_articles(entities: DataFrame) -> DataFrame:
    """The articles that count in the marts: dated ones whose text is not too poor."""
    return entities.where(F.col("published_date").isNotNull()
                          & (F.col("text_quality_score") > 0.3))


def sentiment_daily_trends(entities: DataFrame) -> DataFrame:
    """Daily sentiment per news source, tagged track and category.

    The seven-row mean and the momentum use the unrounded daily mean, ordered
    by date and then category (NULLs last) within source and track.
    """
    daily = (dated_articles(entities)
             .groupBy(F.to_date("published_date").alias("trend_date"), "news_source",
                      F.col("extracted_track_name").alias("track_name"), "category")
             .agg(*_label_counts(),
                  F.avg("overall_sentiment_score").alias("_avg"),
                  F.avg("basic_sentiment_score").alias("_basic"),
                  F.avg("racing_sentiment_score").alias("_racing"),
                  F.avg("word_count").alias("_words"),
                  F.avg("text_quality_score").alias("_quality"),
                  *[F.sum(column).alias(f"_{name}") for name, (column, _) in COVERAGE_MEANS.items()],
                  F.stddev_samp(F.col("overall_sentiment_score").cast("double"))
                  .alias("_volatility")))
    w = Window.partitionBy("news_source", "track_name").orderBy(
        F.col("trend_date").asc(), F.col("category").asc_nulls_last())
    prev = F.lag("_avg").over(w)
    out = daily.select(
        "trend_date", "news_source", "track_name", "category", "total_articles",
        "positive_articles", "negative_articles", "neutral_articles",
        F.round("_avg", 4).cast("decimal(10,4)").alias("avg_sentiment_score"),
        F.round("_basic", 4).cast("decimal(10,4)").alias("avg_basic_sentiment"),
        F.round("_racing", 4).cast("decimal(10,4)").alias("avg_racing_sentiment"),
        F.round("_words", 2).cast("decimal(10,2)").alias("avg_word_count"),
        F.round("_quality", 4).cast("decimal(10,4)").alias("avg_quality_score"),
        _pct("positive_articles").alias("positive_percentage"),
        _pct("negative_articles").alias("negative_percentage"),
        _pct("neutral_articles").alias("neutral_percentage"),
        _intensity(F.col("_avg"), 0.3, 0.1, "positive", "very_positive", "negative",
                   "very_negative").alias("sentiment_intensity"),
        F.when(F.col("total_articles") >= 20, "high").when(F.col("total_articles") >= 10, "medium")
        .when(F.col("total_articles") >= 5, "low").otherwise("very_low").alias("volume_category"),
        F.when(F.col("_quality") >= 0.8, "high_quality").when(F.col("_quality") >= 0.6,
                                                              "medium_quality")
        .otherwise("low_quality").alias("content_quality_tier"),
        F.round("_volatility", 4).cast("decimal(10,4)").alias("sentiment_volatility"),
        F.round(F.avg("_avg").over(w.rowsBetween(-6, 0)), 4).cast("decimal(10,4)")
        .alias("sentiment_7day_avg"),
        F.when(F.col("_avg") > prev, "improving").when(F.col("_avg") < prev, "declining")
        .otherwise("stable").alias("sentiment_momentum"),
        *[exact_mean(F.col(f"_{name}"), F.col("total_articles"), places).alias(name)
          for name, (_, places) in COVERAGE_MEANS.items()],
    )
    return out.orderBy(F.col("trend_date").desc(), F.col("total_articles").desc())


def track_sentiment_summary(entities: DataFrame, as_of=None) -> DataFrame:
    """Per-track summary over the year before `as_of`, with ranks and insight.

    Ranks and quartiles are over a handful of aggregated tracks, so the global
    window runs on one small partition after the aggregation.
    """
    today = as_of_date(as_of)
    ts = F.col("published_date")
    since_year = F.add_months(today, -12).cast("timestamp_ntz")
    since30 = F.date_sub(today, 30).cast("timestamp_ntz")
    since7 = F.date_sub(today, 7).cast("timestamp_ntz")
    score = F.col("overall_sentiment_score")
    base = (dated_articles(entities)
            .where(F.col("extracted_track_name").isNotNull() & (ts >= since_year))
            .groupBy(F.col("extracted_track_name").alias("track_name"),
                     F.col("extracted_track_key").alias("track_key"))
            .agg(*_label_counts(),
                 F.count_distinct(F.to_date(ts)).alias("days_covered"),
                 F.min(F.to_date(ts)).alias("first_date"), F.max(F.to_date(ts)).alias("last_date"),
                 F.min(score).alias("min_sentiment_score"), F.max(score).alias("max_sentiment_score"),
                 F.stddev_samp(score.cast("double")).alias("_deviation"),
                 F.avg(score).alias("_avg"),
                 F.avg("text_quality_score").alias("_quality"),
                 F.avg(F.when(ts >= since30, score)).alias("_avg30"),
                 F.avg(F.when(ts >= since7, score)).alias("_avg7"),
                 F.count_if(ts >= since30).alias("recent_30d_articles"),
                 F.count_if(ts >= since7).alias("recent_7d_articles"))
            .where(F.col("total_articles") >= 5))
    everything = Window.partitionBy(F.lit(1))
    ranked = base.withColumns({
        "sentiment_rank": F.rank().over(Window.orderBy(F.col("_avg").desc())),
        "volume_rank": F.rank().over(Window.orderBy(F.col("total_articles").desc())),
        "quality_rank": F.rank().over(Window.orderBy(F.col("_quality").desc())),
        "volume_quartile": F.ntile(4).over(Window.orderBy("total_articles", "track_name")),
        "sentiment_quartile": F.ntile(4).over(Window.orderBy(F.col("_avg"), F.col("track_name"))),
        "_tracks": F.count(F.lit(1)).over(everything),
    })
    diff = F.col("_avg7") - F.col("_avg30")
    out = ranked.select(
        "track_name", "track_key", "total_articles", "days_covered",
        F.round("_avg", 4).cast("decimal(10,4)").alias("avg_sentiment_score"),
        "first_date", "last_date", "min_sentiment_score", "max_sentiment_score",
        F.round("_deviation", 4).cast("decimal(10,4)").alias("sentiment_deviation"),
        "positive_articles", "negative_articles", "neutral_articles",
        *[_pct(f"{label}_articles").alias(f"{label}_percentage") for label in ("positive", "negative", "neutral")],
        F.round("_avg30", 4).cast("decimal(10,4)").alias("recent_30d_sentiment"),
        F.round("_avg7", 4).cast("decimal(10,4)").alias("recent_7d_sentiment"),
        "recent_7d_articles", "recent_30d_articles",
        F.when(diff > 0.1, "strongly_improving").when(diff > 0.05, "improving")
        .when(diff < -0.1, "strongly_declining").when(diff < -0.05, "declining")
        .otherwise("stable").alias("sentiment_trend"),
        _intensity(F.col("_avg"), 0.2, 0.05, "positive", "very_positive", "negative",
                   "very_negative").alias("overall_sentiment_category"),
        F.col("sentiment_rank").cast("int").alias("sentiment_rank"),
        F.col("volume_rank").cast("int").alias("volume_rank"),
        F.col("quality_rank").cast("int").alias("quality_rank"),
        F.col("sentiment_quartile").cast("int").alias("sentiment_quartile"),
        F.col("volume_quartile").cast("int").alias("volume_quartile"),
        F.round(F.col("total_articles").cast("decimal(20,0)") / F.col("days_covered"), 2)
        .cast("decimal(10,2)").alias("articles_per_day"),
        F.when((F.col("sentiment_rank") <= 5) & (F.col("volume_rank") <= 10),
               "high_positive_visibility")
        .when(F.col("sentiment_rank") >= F.col("_tracks") - 5, "reputation_risk")
        .when(F.col("volume_rank") <= 5, "high_media_attention")
        .when(F.col("total_articles") < 10, "low_visibility")
        .otherwise("normal_coverage").alias("business_insight"),
    )
    return out.orderBy("sentiment_rank", "volume_rank", "track_name")
