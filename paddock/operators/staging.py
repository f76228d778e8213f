"""Staging: typed tables from the stored item envelope.

Each `stage_*` function reads envelope rows of one item type, parses the JSON
payload once into an all-text struct (an absent key and a JSON null both
give NULL), applies guarded conversions and drops rows that lack the fields
the type needs.  Staging is a narrow projection: no shuffle, and the item
type filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import normalize as N

ENVELOPE_COLUMNS = ["id", "spider_name", "source_url", "data_hash", "created_at"]

ITEM_FIELDS = {
    "race_entry": ["track_name", "race_date", "race_number", "horse_name", "post_position",
                   "speed_figure", "sire", "trainer", "jockey", "odds"],
    "race_card": ["track_name", "race_date", "race_number", "race_time", "race_distance",
                  "race_restrictions", "race_purse", "race_wager", "race_report"],
    "race_result": ["track_name", "race_date", "race_number", "finish_position", "horse_name",
                    "win_payout", "place_payout", "show_payout"],
    "race_payout": ["track_name", "race_date", "race_number", "pool", "finish", "two_dollar_payout",
                    "total_pool", "win_pool", "win_payout", "place_payout", "show_payout",
                    "exacta_payout", "trifecta_payout", "superfecta_payout", "win_horse",
                    "place_horses", "show_horses", "exacta_combination", "trifecta_combination",
                    "superfecta_combination"],
    "hrn_speed_result": ["track_name", "race_date", "race_number", "horse_name", "sire", "age",
                         "hrn", "hrn_speed_figure", "speed_figure", "power_ranking", "ranking",
                         "jockey", "trainer", "owner", "last_race_speed", "avg_speed_last_3",
                         "surface", "distance", "race_class", "ranking_change", "sex", "earnings",
                         "record", "last_race_date"],
    "track_info": ["track_name", "track_location", "track_description", "track_website",
                   "track_abbreviation"],
    "news": ["title", "author", "publication_date", "content", "news_source", "category",
             "summary", "source", "tags"],
}

ITEM_TYPES = ["race_entry", "track_info", "race_card", "race_result", "race_payout", "news",
              "hrn_speed_result"]


def payload_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def scan_items(raw: DataFrame, item_type: str, fields=None) -> DataFrame:
    """Envelope rows of one type with payload fields as text columns `p.<field>`.

    `created_at` is renamed `scraped_dt`.  The JSON text is parsed once.
    """
    fields = fields or ITEM_FIELDS[item_type]
    return (
        raw.where(F.col("item_type") == item_type)
        .select(*ENVELOPE_COLUMNS[:-1], F.col("created_at").alias("scraped_dt"),
                F.from_json("raw_data", payload_schema(fields)).alias("p"))
    )


def p(field: str) -> Column:
    return F.col(f"p.{field}")


def _missing_text(c: Column) -> Column:
    return c.isNull() | (c == "")


def _race_columns():
    return [
        N.trimmed(p("track_name")).alias("track_name"),
        N.parse_date(p("race_date")).alias("race_date"),
        N.guarded_int(F.trim(p("race_number"))).alias("race_number"),
    ]


TAIL = ["source_url", "data_hash", "scraped_dt"]


def stage_race_entries(raw: DataFrame) -> DataFrame:
    """Typed runners with numeric odds; needs horse, track and date."""
    df = scan_items(raw, "race_entry").select(
        "id", "spider_name", *_race_columns(),
        N.trimmed(p("horse_name")).alias("horse_name"),
        N.guarded_int(p("post_position")).alias("post_position"),
        N.guarded_int(p("speed_figure")).alias("speed_figure"),
        N.trimmed(p("sire")).alias("sire"),
        N.trimmed(p("trainer")).alias("trainer"),
        N.trimmed(p("jockey")).alias("jockey"),
        N.trimmed(p("odds")).alias("odds"),
        N.odds_decimal(p("odds")).alias("odds_decimal"),
        *TAIL,
    )
    df = df.withColumns({
        "missing_horse_name": _missing_text(F.col("horse_name")),
        "missing_track_name": _missing_text(F.col("track_name")),
        "missing_race_date": F.col("race_date").isNull(),
    })
    return df.where(~(F.col("missing_horse_name") | F.col("missing_track_name")
                      | F.col("missing_race_date"))).select(
        "id", "spider_name", "track_name", "race_date", "race_number", "horse_name",
        "post_position", "speed_figure", "sire", "trainer", "jockey", "odds", "odds_decimal",
        "missing_horse_name", "missing_track_name", "missing_race_date", *TAIL)


def stage_race_cards(raw: DataFrame) -> DataFrame:
    """Typed races with purse amount, distance in furlongs and surface."""
    dist = p("race_distance")
    df = scan_items(raw, "race_card").select(
        "id", "spider_name", *_race_columns(),
        N.parse_iso_timestamp(p("race_time")).alias("race_time"),
        N.trimmed(dist).alias("race_distance"),
        N.trimmed(p("race_restrictions")).alias("race_restrictions"),
        N.trimmed(p("race_purse")).alias("race_purse"),
        N.trimmed(p("race_wager")).alias("race_wager"),
        N.trimmed(p("race_report")).alias("race_report"),
        N.purse_amount(p("race_purse")).alias("purse_amount"),
        N.distance_furlongs(dist).alias("distance_furlongs"),
        N.surface_type(dist).alias("surface_type"),
        *TAIL,
    )
    df = df.withColumns({
        "missing_track_name": _missing_text(F.col("track_name")),
        "missing_race_date": F.col("race_date").isNull(),
        "missing_race_number": F.col("race_number").isNull(),
    })
    return df.where(~(F.col("missing_track_name") | F.col("missing_race_date")
                      | F.col("missing_race_number"))).select(
        "id", "spider_name", "track_name", "race_date", "race_number", "race_time",
        "race_distance", "race_restrictions", "race_purse", "race_wager", "race_report",
        "purse_amount", "distance_furlongs", "surface_type", "missing_track_name",
        "missing_race_date", "missing_race_number", *TAIL)


def stage_race_results(raw: DataFrame) -> DataFrame:
    """Finishing positions with raw and numeric win, place and show payouts."""
    df = scan_items(raw, "race_result").select(
        "id", "spider_name", *_race_columns(),
        N.trimmed(p("horse_name")).alias("horse_name"),
        F.trim(p("finish_position")).try_cast("int").alias("finish_position"),
        N.trimmed(p("win_payout")).alias("win_payout_raw"),
        N.trimmed(p("place_payout")).alias("place_payout_raw"),
        N.trimmed(p("show_payout")).alias("show_payout_raw"),
        N.money(p("win_payout")).alias("win_payout"),
        N.money(p("place_payout")).alias("place_payout"),
        N.money(p("show_payout")).alias("show_payout"),
        *TAIL,
    )
    df = df.withColumns({
        "is_winner": F.col("finish_position") == 1,
        "in_money": F.col("finish_position") <= 3,
        "missing_horse_name": _missing_text(F.col("horse_name")),
        "missing_track_name": _missing_text(F.col("track_name")),
        "missing_race_date": F.col("race_date").isNull(),
        "missing_finish_position": F.col("finish_position").isNull(),
    })
    return df.where(~(F.col("missing_horse_name") | F.col("missing_track_name")
                      | F.col("missing_race_date") | F.col("missing_finish_position"))).select(
        "id", "spider_name", "track_name", "race_date", "race_number", "horse_name",
        "finish_position", "win_payout_raw", "place_payout_raw", "show_payout_raw",
        "win_payout", "place_payout", "show_payout", "is_winner", "in_money",
        "missing_horse_name", "missing_track_name", "missing_race_date",
        "missing_finish_position", *TAIL)


def _pool_is(name: str) -> Column:
    return F.lower(p("pool")).contains(name)


def stage_race_payouts(raw: DataFrame) -> DataFrame:
    """Pool payouts from wide items, or from long items (one pool per item)."""
    long_form = p("pool").isNotNull()

    def long_value(pool: str, c: Column) -> Column:
        return F.when(long_form & _pool_is(pool), c)

    def payout(name: str) -> Column:
        wide = N.money(p(f"{name}_payout"))
        if name in ("exacta", "trifecta", "superfecta"):
            return F.coalesce(wide, long_value(name, N.money(p("two_dollar_payout"))))
        return wide

    def combination(name: str) -> Column:
        return F.coalesce(N.trimmed(p(f"{name}_combination")),
                          long_value(name, N.trimmed(p("finish"))))

    df = scan_items(raw, "race_payout").select(
        "id", "spider_name", *_race_columns(),
        *[payout(n).alias(f"{n}_payout")
          for n in ("win", "place", "show", "exacta", "trifecta", "superfecta")],
        N.trimmed(p("win_horse")).alias("win_horse_name"),
        N.trimmed(p("place_horses")).alias("place_horses"),
        N.trimmed(p("show_horses")).alias("show_horses"),
        *[combination(n).alias(f"{n}_combination") for n in ("exacta", "trifecta", "superfecta")],
        N.digits_amount(p("total_pool")).alias("total_pool"),
        N.digits_amount(p("win_pool")).alias("win_pool"),
        *TAIL,
    )
    return df.where(F.col("track_name").isNotNull() & F.col("race_date").isNotNull()
                    & F.col("race_number").isNotNull())


def stage_speed_results(raw: DataFrame) -> DataFrame:
    """Speed figures, rankings and form lines; needs a horse name (empty kept)."""
    t = N.trimmed
    return scan_items(raw, "hrn_speed_result").where(p("horse_name").isNotNull()).select(
        "id", "spider_name",
        t(p("horse_name")).alias("horse_name"),
        *_race_columns(),
        N.first_valid(N.guarded_int(p("hrn_speed_figure")), N.guarded_int(p("speed_figure")),
                      N.leading_int(p("hrn"))).alias("hrn_speed_figure"),
        N.first_valid(N.guarded_int(p("power_ranking")),
                      N.guarded_int(p("ranking"))).alias("power_ranking"),
        t(p("jockey")).alias("jockey_name"),
        t(p("trainer")).alias("trainer_name"),
        t(p("owner")).alias("owner_name"),
        t(p("sire")).alias("sire_name"),
        N.guarded_int(p("last_race_speed")).alias("last_race_speed"),
        N.guarded_decimal(p("avg_speed_last_3"), 5, 2).alias("avg_speed_last_3_races"),
        t(p("surface")).alias("surface_type"),
        t(p("distance")).alias("distance"),
        t(p("race_class")).alias("race_class"),
        N.guarded_int(p("ranking_change"), N.SIGNED_DIGITS).alias("ranking_change"),
        N.guarded_int(p("age")).alias("horse_age"),
        t(p("sex")).alias("horse_sex"),
        N.money(p("earnings"), 12, 2).alias("career_earnings"),
        t(p("record")).alias("race_record"),
        t(p("last_race_date")).alias("last_race_date_raw"),
        *TAIL,
    )


def stage_track_info(raw: DataFrame) -> DataFrame:
    """Track attributes with country, state code and city from the location text."""
    loc = p("track_location")
    df = scan_items(raw, "track_info").select(
        "id", "spider_name",
        N.trimmed(p("track_name")).alias("track_name"),
        N.trimmed(p("track_abbreviation")).alias("track_abbreviation"),
        N.trimmed(p("track_description")).alias("track_description"),
        p("track_website").alias("track_website"),
        N.location_country(loc).alias("track_country"),
        N.location_state(loc).alias("track_state"),
        N.location_city(loc).alias("track_city"),
        *TAIL,
    ).withColumn("missing_track_name", _missing_text(F.col("track_name")))
    return df.where(~F.col("missing_track_name")).select(
        "id", "spider_name", "track_name", "track_abbreviation", "track_description",
        "track_website", "track_country", "track_state", "track_city", "missing_track_name", *TAIL)


def stage_news(raw: DataFrame) -> DataFrame:
    """News articles with one-line title and content, date and source."""
    return scan_items(raw, "news").where(p("title").isNotNull()).select(
        "id", "spider_name",
        N.one_line(p("title")).alias("title"),
        N.one_line(p("content")).alias("content"),
        p("author").alias("author"),
        p("category").alias("category"),
        N.parse_published(p("publication_date")).alias("published_date"),
        p("summary").alias("summary"),
        F.coalesce(p("news_source"), p("source")).alias("news_source"),
        p("tags").alias("tags"),
        *TAIL,
    )


STAGERS = {
    "race_entry": stage_race_entries,
    "race_card": stage_race_cards,
    "race_result": stage_race_results,
    "race_payout": stage_race_payouts,
    "hrn_speed_result": stage_speed_results,
    "track_info": stage_track_info,
    "news": stage_news,
}

STAGING_TABLES = {
    "stg_race_entries": "race_entry",
    "stg_race_cards": "race_card",
    "stg_race_results": "race_result",
    "stg_race_payouts": "race_payout",
    "stg_hrn_speed_results": "hrn_speed_result",
    "stg_track_info": "track_info",
    "stg_news": "news",
}


# Reference SQL (DuckDB) for staged race entries, used to test the job.
STAGE_RACE_ENTRIES_SQL = r"""
with p as (
  select id, spider_name, source_url, data_hash, created_at as scraped_dt,
         raw_data->>'track_name' as t, raw_data->>'race_date' as d,
         raw_data->>'race_number' as n, raw_data->>'horse_name' as h,
         raw_data->>'post_position' as pp, raw_data->>'speed_figure' as sf,
         raw_data->>'sire' as sire, raw_data->>'trainer' as trainer,
         raw_data->>'jockey' as jockey, raw_data->>'odds' as odds
  from raw_scraped_data where item_type = 'race_entry'
), typed as (
  select id, spider_name, trim(t, ' ') as track_name,
         coalesce(case when regexp_full_match(trim(d, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(d, ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(d, ' '), '%B %d, %Y')::date) as race_date,
         case when regexp_full_match(trim(n, ' '), '[0-9]+') then try_cast(trim(n, ' ') as integer) end as race_number,
         trim(h, ' ') as horse_name,
         case when regexp_full_match(pp, '[0-9]+') then try_cast(pp as integer) end as post_position,
         case when regexp_full_match(sf, '[0-9]+') then try_cast(sf as integer) end as speed_figure,
         trim(sire, ' ') as sire, trim(trainer, ' ') as trainer, trim(jockey, ' ') as jockey,
         trim(odds, ' ') as odds,
         case when regexp_full_match(odds, '[0-9]+/[0-9]+') then
                case when try_cast(split_part(odds, '/', 2) as double) = 0 then null
                     else round(try_cast(split_part(odds, '/', 1) as double)
                                / try_cast(split_part(odds, '/', 2) as double), 6) end
              when regexp_full_match(odds, '[0-9]+[.][0-9]+') then round(try_cast(odds as double), 6)
         end as odds_decimal,
         source_url, data_hash, scraped_dt
  from p
)
select id, spider_name, track_name, race_date, race_number, horse_name, post_position,
       speed_figure, sire, trainer, jockey, odds, odds_decimal,
       false as missing_horse_name, false as missing_track_name, false as missing_race_date,
       source_url, data_hash, scraped_dt
from typed
where coalesce(horse_name, '') <> '' and coalesce(track_name, '') <> '' and race_date is not null
"""

# Reference SQL (DuckDB) for staged race results.
STAGE_RACE_RESULTS_SQL = r"""
with p as (
  select id, spider_name, source_url, data_hash, created_at as scraped_dt,
         raw_data->>'track_name' as t, raw_data->>'race_date' as d,
         raw_data->>'race_number' as n, raw_data->>'horse_name' as h,
         raw_data->>'finish_position' as fp, raw_data->>'win_payout' as w,
         raw_data->>'place_payout' as pl, raw_data->>'show_payout' as sh
  from raw_scraped_data where item_type = 'race_result'
), typed as (
  select *, trim(t, ' ') as track_name, trim(h, ' ') as horse_name,
         coalesce(case when regexp_full_match(trim(d, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(d, ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(d, ' '), '%B %d, %Y')::date) as race_date,
         case when regexp_full_match(trim(n, ' '), '[0-9]+') then try_cast(trim(n, ' ') as integer) end as race_number,
         try_cast(trim(fp, ' ') as integer) as finish_position
  from p
)
select id, spider_name, track_name, race_date, race_number, horse_name, finish_position,
       trim(w, ' ') as win_payout_raw, trim(pl, ' ') as place_payout_raw, trim(sh, ' ') as show_payout_raw,
       case when w not in ('', '-') and regexp_matches(w, '[0-9]')
            then try_cast(regexp_replace(w, '[^0-9.]', '', 'g') as decimal(10,2)) end as win_payout,
       case when pl not in ('', '-') and regexp_matches(pl, '[0-9]')
            then try_cast(regexp_replace(pl, '[^0-9.]', '', 'g') as decimal(10,2)) end as place_payout,
       case when sh not in ('', '-') and regexp_matches(sh, '[0-9]')
            then try_cast(regexp_replace(sh, '[^0-9.]', '', 'g') as decimal(10,2)) end as show_payout,
       finish_position = 1 as is_winner, finish_position <= 3 as in_money,
       false as missing_horse_name, false as missing_track_name, false as missing_race_date,
       false as missing_finish_position, source_url, data_hash, scraped_dt
from typed
where coalesce(horse_name, '') <> '' and coalesce(track_name, '') <> ''
  and race_date is not null and finish_position is not null
"""
