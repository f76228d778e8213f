"""Dimensions: one row per track, trainer, jockey, owner and horse.

Each is one aggregation over staging rows (Spark adds the map-side partial
aggregate), keyed by the MD5 of the name.  They are rebuilt in full.
Counts follow the source system: `total_entries`, `total_rides` and
`total_horses` count staging rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import surrogate_key
from paddock.operators.staging import STAGE_RACE_ENTRIES_SQL
from paddock.operators.common import as_of_ts, lookup_key, with_activity

DIM_TAIL = ["update_dt", "last_seen_dt", "is_active", "create_dt"]


def _finish(df: DataFrame, as_of) -> DataFrame:
    df = df.withColumn("last_seen_dt", F.to_date("update_dt"))
    return with_activity(df, "last_seen_dt", as_of).withColumn("create_dt", as_of_ts(as_of))


def _people(staged: DataFrame, name_col: str, out_name: str, key_name: str, count_name: str,
            as_of) -> DataFrame:
    df = (staged.where(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
          .groupBy(F.col(name_col).alias(out_name))
          .agg(F.count(F.lit(1)).alias(count_name), F.max("scraped_dt").alias("update_dt")))
    df = _finish(df, as_of).withColumn(key_name, surrogate_key(out_name))
    return df.select(key_name, out_name, count_name, *DIM_TAIL)


def dim_trainers(entries: DataFrame, as_of=None) -> DataFrame:
    return _people(entries, "trainer", "trainer_name", "trainer_key", "total_entries", as_of)


def dim_jockeys(entries: DataFrame, as_of=None) -> DataFrame:
    return _people(entries, "jockey", "jockey_name", "jockey_key", "total_rides", as_of)


def dim_owners(speed: DataFrame, as_of=None) -> DataFrame:
    """Owners named in speed rows; `total_horses` counts rows, not horses."""
    return _people(speed, "owner_name", "owner_name", "owner_key", "total_horses", as_of)


TRACK_ATTRS = ["track_abbreviation", "track_city", "track_state", "track_description",
               "track_website"]


def dim_tracks(track_info: DataFrame, entries: DataFrame, as_of=None) -> DataFrame:
    """Tracks from track info and entries, merged by name.

    Attributes are the greatest non-NULL value among the track's info rows;
    the country is any non-USA country found, else USA.
    """
    info = track_info.select("track_name", *TRACK_ATTRS, "track_country", "scraped_dt")
    seen = entries.select("track_name", "scraped_dt")
    df = (info.unionByName(seen, allowMissingColumns=True)
          .groupBy("track_name")
          .agg(*[F.max(c).alias(c) for c in TRACK_ATTRS],
               F.coalesce(F.max(F.when(F.col("track_country") != "USA", F.col("track_country"))),
                          F.lit("USA")).alias("track_country"),
               F.max("scraped_dt").alias("update_dt")))
    df = _finish(df, as_of).withColumn("track_key", surrogate_key("track_name"))
    return df.select("track_key", "track_name", "track_abbreviation", "track_city", "track_state",
                     "track_country", "track_description", "track_website", *DIM_TAIL)


def dim_horses(entries: DataFrame, results: DataFrame, speed: DataFrame,
               trainers: DataFrame, jockeys: DataFrame, owners: DataFrame,
               as_of=None) -> DataFrame:
    """Horses from entries, results and speed rows, in one aggregation.

    The sire comes from entry and speed rows; the "current" attributes come
    from speed rows only and are the greatest value seen, not the latest.
    `sire_key` is set only when the sire is itself a horse here.
    """
    e = entries.select("horse_name", F.col("sire").alias("sire_name"), "scraped_dt")
    r = results.select("horse_name", "scraped_dt")
    s = speed.select("horse_name", "sire_name",
                     F.col("hrn_speed_figure").alias("current_speed_figure"),
                     F.col("power_ranking").alias("current_power_ranking"),
                     F.col("trainer_name").alias("current_trainer"),
                     F.col("jockey_name").alias("current_jockey"),
                     F.col("owner_name").alias("current_owner"),
                     F.col("horse_age").alias("age"), F.col("horse_sex").alias("sex"),
                     "career_earnings", "scraped_dt")
    attrs = ["sire_name", "current_speed_figure", "current_power_ranking", "current_trainer",
             "current_jockey", "current_owner", "age", "sex", "career_earnings"]
    df = (e.unionByName(r, allowMissingColumns=True).unionByName(s, allowMissingColumns=True)
          .where(F.col("horse_name").isNotNull() & (F.col("horse_name") != ""))
          .groupBy("horse_name")
          .agg(*[F.max(c).alias(c) for c in attrs], F.max("scraped_dt").alias("update_dt")))
    df = df.withColumn("horse_key", surrogate_key("horse_name"))
    sires = df.select(F.col("horse_name").alias("_sire"), F.col("horse_key").alias("sire_key"))
    df = df.join(sires, df["sire_name"] == sires["_sire"], "left").drop("_sire")
    df = lookup_key(df, "current_trainer", trainers, "trainer_name", "trainer_key",
                    "current_trainer_key")
    df = lookup_key(df, "current_jockey", jockeys, "jockey_name", "jockey_key",
                    "current_jockey_key")
    df = lookup_key(df, "current_owner", owners, "owner_name", "owner_key", "current_owner_key")
    df = _finish(df, as_of).withColumns({"dam_key": F.lit(None).cast("string"),
                                         "dam_name": F.lit(None).cast("string")})
    return df.select("horse_key", "horse_name", "sire_key", "sire_name", "dam_key", "dam_name",
                     "current_speed_figure", "current_power_ranking", "current_trainer",
                     "current_trainer_key", "current_jockey", "current_jockey_key",
                     "current_owner", "current_owner_key", "age", "sex", "career_earnings",
                     *DIM_TAIL)


# Reference SQL (DuckDB) for the trainer dimension at the default clock
# (2026-01-01), over the staged entries SQL.
DIM_TRAINERS_SQL = "with stg as (" + STAGE_RACE_ENTRIES_SQL + ")" + r"""
select md5(trainer) as trainer_key, trainer as trainer_name, count(*) as total_entries,
       max(scraped_dt) as update_dt, max(scraped_dt)::date as last_seen_dt,
       coalesce(max(scraped_dt)::date >= date '2026-01-01' - interval 365 day, false) as is_active,
       timestamp '2026-01-01 00:00:00' as create_dt
from stg where trainer is not null and trainer <> ''
group by trainer
"""
