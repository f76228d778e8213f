"""Facts: races, runners, results, payouts, speed figures and news.

Race-level facts keep the latest staged version of each natural key (latest
`scraped_dt`, then greatest `data_hash`), so a re-scrape with changed odds
replaces the earlier row instead of duplicating the key.  Keys are
surrogate keys of the natural fields; foreign keys are set only when the
referenced row exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import item_key, surrogate_key
from paddock.operators.common import latest_per_key, lookup_key

RACE = ["track_name", "race_date", "race_number"]
RUNNER = RACE + ["horse_name"]
def fact_tail():
    return [F.col("id").alias("staging_id"), "data_hash", "scraped_dt"]

LATEST = ["scraped_dt", "data_hash"]


def race_key():
    return surrogate_key(*RACE)


def _exists(df: DataFrame, col: str, ref: DataFrame, ref_col: str, out: str) -> DataFrame:
    """`out` = `col` when that value exists in `ref[ref_col]`, else NULL."""
    keys = ref.select(F.col(ref_col).alias("_ref")).distinct()
    return (df.join(keys, df[col] == keys["_ref"], "left")
            .withColumn(out, F.col("_ref")).drop("_ref"))


def latest_runners(staged: DataFrame, key: str) -> DataFrame:
    """The latest staged row per horse in race, with its key under the name `key`."""
    return latest_per_key(staged, RUNNER, LATEST).withColumn(key, surrogate_key(*RUNNER))


def fact_races(cards: DataFrame, tracks: DataFrame) -> DataFrame:
    df = latest_per_key(cards, RACE, LATEST).withColumn("race_key", race_key())
    df = lookup_key(df, "track_name", tracks, "track_name", "track_key", "track_key")
    return df.select("race_key", "track_key", *RACE, "race_time", "race_distance",
                     "distance_furlongs", "surface_type", "race_restrictions", "race_purse",
                     "purse_amount", "race_wager", "race_report", *fact_tail())


def fact_race_entries(entries: DataFrame, races: DataFrame, horses: DataFrame,
                      trainers: DataFrame, jockeys: DataFrame) -> DataFrame:
    df = latest_runners(entries, "entry_key").withColumn("_rk", race_key())
    df = _exists(df, "_rk", races, "race_key", "race_key").drop("_rk")
    h = horses.select(F.col("horse_name").alias("_h"), "horse_key",
                      F.col("current_owner_key").alias("owner_key"),
                      F.col("current_owner").alias("owner_name"))
    df = df.join(h, df["horse_name"] == h["_h"], "left").drop("_h")
    df = lookup_key(df, "trainer", trainers, "trainer_name", "trainer_key", "trainer_key")
    df = lookup_key(df, "jockey", jockeys, "jockey_name", "jockey_key", "jockey_key")
    return df.select("entry_key", "race_key", "horse_key", "trainer_key", "jockey_key",
                     "owner_key", *RUNNER, "trainer", "jockey", "owner_name", "post_position",
                     "speed_figure", "odds", "odds_decimal", *fact_tail())


def fact_race_results(results: DataFrame, races: DataFrame, horses: DataFrame) -> DataFrame:
    df = latest_runners(results, "result_key").withColumn("_rk", race_key())
    df = _exists(df, "_rk", races, "race_key", "race_key").drop("_rk")
    df = lookup_key(df, "horse_name", horses, "horse_name", "horse_key", "horse_key")
    return df.select("result_key", "race_key", "horse_key", *RUNNER, "finish_position",
                     "is_winner", "in_money", "win_payout", "place_payout", "show_payout",
                     *fact_tail())


def fact_race_payouts(payouts: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per staged payout; `race_key` is computed from the track name."""
    df = payouts.withColumns({"payout_key": item_key(), "race_key": race_key()})
    df = lookup_key(df, "track_name", tracks, "track_name", "track_key", "track_key")
    return df.select("payout_key", "race_key", "track_key", *RACE,
                     *[f"{n}_payout" for n in ("win", "place", "show", "exacta", "trifecta", "superfecta")],
                     "win_horse_name", "place_horses", "show_horses",
                     *[f"{n}_combination" for n in ("exacta", "trifecta", "superfecta")],
                     "total_pool", "win_pool", *fact_tail())


def fact_speed_figures(speed: DataFrame, horses: DataFrame, tracks: DataFrame,
                       trainers: DataFrame, jockeys: DataFrame, owners: DataFrame) -> DataFrame:
    complete = F.col("track_name").isNotNull() & F.col("race_date").isNotNull() \
        & F.col("race_number").isNotNull()
    df = speed.withColumns({"speed_figure_key": item_key(),
                            "race_key": F.when(complete, race_key())})
    df = lookup_key(df, "horse_name", horses, "horse_name", "horse_key", "horse_key")
    df = lookup_key(df, "track_name", tracks, "track_name", "track_key", "track_key")
    df = lookup_key(df, "trainer_name", trainers, "trainer_name", "trainer_key", "trainer_key")
    df = lookup_key(df, "jockey_name", jockeys, "jockey_name", "jockey_key", "jockey_key")
    df = lookup_key(df, "owner_name", owners, "owner_name", "owner_key", "owner_key")
    return df.select("speed_figure_key", "horse_key", "track_key", "race_key", "trainer_key",
                     "jockey_key", "owner_key", "horse_name", *RACE, "trainer_name",
                     "jockey_name", "owner_name", "hrn_speed_figure", "power_ranking",
                     "last_race_speed", "avg_speed_last_3_races", "ranking_change",
                     "surface_type", "distance", "race_class", "last_race_date_raw", *fact_tail())


def fact_news(news: DataFrame) -> DataFrame:
    """One row per staged article version; `source_url` becomes `article_url`."""
    return news.select(item_key().alias("news_key"), "title", "content", "summary", "author",
                       "category", "news_source", "published_date",
                       F.col("source_url").alias("article_url"), "tags", *fact_tail())
