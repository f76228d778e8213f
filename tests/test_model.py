"""Staging, dimensions, facts and reports, worked out by hand for a few items made up for the test."""

import datetime as dt
import json
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from paddock.operators import reshape as H
from paddock.plans.warehouse import Warehouse

RACE = {"track_name": "Glen Park", "race_date": "2025-06-01", "race_number": "2"}
KEY = "Glen Park-2025-06-01-2"
ENVELOPE = ("id long, spider_name string, source_url string, raw_data string, crawl_run_id string, data_hash string, "
            "item_type string, created_at timestamp_ntz, updated_at timestamp_ntz")


def key(text):
    return md5(text.encode()).hexdigest()


def item(url, data_hash):
    return key(key(f"{url}-{data_hash}"))


ITEMS = [  # id, day of June 2025, item type, fields
    (1, 1, "race_entry", RACE | {"horse_name": "Amber", "post_position": "1", "trainer": "Alder", "jockey": "Birch", "sire": "Cedar", "odds": "5/2"}),
    (2, 2, "race_entry", RACE | {"horse_name": "Amber", "post_position": "1", "trainer": "Alder", "jockey": "Birch", "sire": "Dune", "odds": "3/1"}),
    (3, 2, "race_entry", RACE | {"horse_name": "Cedar", "post_position": "1A", "trainer": "Elm", "jockey": "", "odds": "SCR"}),
    (4, 2, "race_entry", RACE | {"race_number": "3", "horse_name": "Amber", "trainer": "Alder", "jockey": "Birch"}),
    (5, 1, "race_card", RACE | {"race_distance": "6F, Dirt", "race_purse": "$50,000"}),
    (6, 2, "race_result", RACE | {"finish_position": 1, "horse_name": "Amber", "win_payout": "$7.00", "place_payout": "-"}),
    (7, 3, "race_result", RACE | {"finish_position": 4, "horse_name": "Ghost", "win_payout": ""}),
    (8, 3, "race_payout", RACE | {"pool": "$2 Exacta", "finish": "1-2", "two_dollar_payout": "$1,020.50", "total_pool": "$90,000"}),
    (9, 3, "race_payout", {"track_name": "Nowhere", "race_date": "June 2, 2025", "race_number": "1", "win_payout": "$4.20", "win_horse": " Fir ",
                           "place_payout": "N/A", "total_pool": "0", "win_pool": "120"}),
    (10, 3, "hrn_speed_result", RACE | {"horse_name": "Amber", "hrn": "113*", "trainer": "Alder", "owner": "Oak", "age": "4", "surface": "Dirt",
                                        "earnings": "$1,000.50", "ranking_change": "-3", "avg_speed_last_3": "98.5"}),
    (11, 4, "hrn_speed_result", {"horse_name": "Amber", "speed_figure": "99", "hrn": "50", "owner": "Ash", "trainer": "Unknown One", "ranking": "7"}),
    (12, 4, "track_info", {"track_name": "Glen Park", "track_location": "Ulverly, KY", "track_description": "Long.", "track_abbreviation": "GP"}),
    (13, 4, "track_info", {"track_name": "Moor End", "track_location": "Leeds, England", "track_description": "Wet."}),
    (14, 4, "news", {"title": "Big\nday\r", "author": "Kit", "publication_date": "June 3, 2025", "content": "One\r\nTwo", "source": "Post"}),
    (15, 4, "news", {"title": None, "content": "No title"}),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = []
    for number, day, kind, fields in ITEMS:
        time = dt.datetime(2025, 6, day, 12)
        url = f"http://x/{number}"
        rows.append((number, "s", url, json.dumps(fields | {"type": kind, "url": url}), "r", f"h{number}", kind, time, time))
    return Warehouse(spark.createDataFrame(rows, ENVELOPE), as_of=dt.date(2026, 6, 3))


def rows_of(df, *columns, by="id"):
    return {r[by]: tuple(r[c] for c in columns) for r in df.collect()}


def test_staged_payouts_speed_and_news(model):
    payouts = rows_of(model.stg_race_payouts, "race_date", "win_payout", "place_payout", "exacta_payout", "exacta_combination",
                      "trifecta_payout", "win_horse_name", "total_pool", "win_pool")
    assert payouts == {
        8: (dt.date(2025, 6, 1), None, None, Decimal("1020.50"), "1-2", None, None, Decimal(90000), None),
        9: (dt.date(2025, 6, 2), Decimal("4.20"), None, None, None, None, "Fir", Decimal(0), Decimal(120))}
    speed = rows_of(model.stg_hrn_speed_results, "hrn_speed_figure", "power_ranking", "horse_age", "career_earnings",
                    "ranking_change", "avg_speed_last_3_races", "owner_name", "race_number")
    assert speed == {10: (113, None, 4, Decimal("1000.50"), -3, Decimal("98.50"), "Oak", 2), 11: (99, 7, None, None, None, None, "Ash", None)}
    news = rows_of(model.stg_news, "title", "content", "published_date", "news_source", "author")
    assert news == {14: ("Big day", "One Two", dt.datetime(2025, 6, 3), "Post", "Kit")}
    fact = model.fct_news.first()
    assert (fact.news_key, fact.article_url, fact.staging_id) == (item("http://x/14", "h14"), "http://x/14", 14)


def test_people_and_tracks(model):
    def people(df, name, count):
        return rows_of(df, name.replace("_name", "_key"), count, "last_seen_dt", "is_active", by=name)

    assert people(model.dim_trainers, "trainer_name", "total_entries") == {
        "Alder": (key("Alder"), 3, dt.date(2025, 6, 2), False), "Elm": (key("Elm"), 1, dt.date(2025, 6, 2), False)}
    assert people(model.dim_jockeys, "jockey_name", "total_rides") == {"Birch": (key("Birch"), 3, dt.date(2025, 6, 2), False)}
    # 3 June 2025 is the last day within 365 days of the clock.
    assert people(model.dim_owners, "owner_name", "total_horses") == {
        "Oak": (key("Oak"), 1, dt.date(2025, 6, 3), True), "Ash": (key("Ash"), 1, dt.date(2025, 6, 4), True)}
    tracks = rows_of(model.dim_tracks, "track_key", "track_abbreviation", "track_city", "track_state", "track_country", by="track_name")
    assert tracks["Glen Park"] == (key("Glen Park"), "GP", "Ulverly", "KY", "USA")
    assert set(tracks) == {"Glen Park", "Moor End"} and tracks["Moor End"][4] != "USA"


def test_horses_and_their_pedigree(model):
    horses = rows_of(model.dim_horses, "sire_name", "sire_key", "current_speed_figure", "current_power_ranking", "current_trainer",
                     "current_trainer_key", "current_owner", "current_owner_key", "age", "last_seen_dt", by="horse_name")
    assert set(horses) == {"Amber", "Cedar", "Ghost"}
    # The greatest values count: sire Dune, who is no horse here, and a trainer who has no entries.
    assert horses["Amber"] == ("Dune", None, 113, 7, "Unknown One", None, "Oak", key("Oak"), 4, dt.date(2025, 6, 4))
    assert horses["Ghost"][:3] == (None, None, None)
    first = Warehouse(model.raw.where("id <> 2"))
    assert rows_of(first.dim_horses, "sire_name", "sire_key", by="horse_name")["Amber"] == ("Cedar", key("Cedar"))


def test_facts_and_their_keys(model):
    entries = rows_of(model.fct_race_entries, "staging_id", "race_key", "horse_key", "trainer_key", "jockey_key", "owner_name",
                      "owner_key", "odds", "post_position", by="entry_key")
    assert entries == {
        key(KEY + "-Amber"): (2, key(KEY), key("Amber"), key("Alder"), key("Birch"), "Oak", key("Oak"), "3/1", 1),
        key(KEY + "-Cedar"): (3, key(KEY), key("Cedar"), key("Elm"), None, None, None, "SCR", None),
        key("Glen Park-2025-06-01-3-Amber"): (4, None, key("Amber"), key("Alder"), key("Birch"), "Oak", key("Oak"), None, None)}
    results = rows_of(model.fct_race_results, "race_key", "horse_key", "finish_position", "is_winner", "win_payout", "place_payout", by="result_key")
    assert results == {key(KEY + "-Amber"): (key(KEY), key("Amber"), 1, True, Decimal("7.00"), None),
                       key(KEY + "-Ghost"): (key(KEY), key("Ghost"), 4, False, None, None)}
    payouts = rows_of(model.fct_race_payouts, "payout_key", "race_key", "track_key", by="staging_id")
    assert payouts == {8: (item("http://x/8", "h8"), key(KEY), key("Glen Park")),
                       9: (item("http://x/9", "h9"), key("Nowhere-2025-06-02-1"), None)}
    figures = rows_of(model.fct_horse_speed_figures, "speed_figure_key", "race_key", "horse_key", "track_key", "trainer_key",
                      "jockey_key", "owner_key", by="staging_id")
    assert figures == {10: (item("http://x/10", "h10"), key(KEY), key("Amber"), key("Glen Park"), key("Alder"), None, key("Oak")),
                       11: (item("http://x/11", "h11"), None, key("Amber"), None, None, None, key("Ash"))}


def test_columns_to_rows_and_back_together(spark):
    wide = spark.createDataFrame([(1, 5, None, "x"), (2, 6, 2.5, "y")], "id int, a int, b double, c string")
    assert sorted(map(tuple, H.unpivot(wide, ["id"], remove=["c"]).collect())) == [(1, "a", "5"), (1, "b", None), (2, "a", "6"), (2, "b", "2.5")]
    both = H.union_tables({"left": wide.select("id", "a"), "right": wide.select(F.col("id").cast("string").alias("ID"), "c")})
    assert both.dtypes == [("_source_relation", "string"), ("id", "int"), ("a", "int"), ("c", "string")]
    assert sorted(map(str, map(tuple, both.collect()))) == [
        "('left', 1, 5, None)", "('left', 2, 6, None)", "('right', 1, None, 'x')", "('right', 2, None, 'y')"]


def test_tables_chosen_by_name_and_rows(spark):
    tables = {n: spark.range(3) for n in ("stg_news", "STG_cards", "fct_news")}
    assert H.tables_like(tables, "stg%") == ["stg_news", "STG_cards"] and H.tables_like(tables, "%news", "f__%") == ["stg_news"]
    both = H.union_tables(tables, include=H.tables_like(tables, "stg%"), where="id > 0")
    assert sorted(map(tuple, both.collect())) == [("STG_cards", 1), ("STG_cards", 2), ("stg_news", 1), ("stg_news", 2)]


def test_spines_of_other_units(spark):
    day = spark.sql("select date'2024-01-31' as a, date'2024-04-01' as b")
    def spine(unit, end="b"):
        return [r.t for r in H.date_spine(day, F.min("a"), F.max(end), "t", unit).orderBy("t").collect()]
    assert spine("month") == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert spine("week")[:2] == [dt.date(2024, 1, 31), dt.date(2024, 2, 7)] and len(spine("day")) == 61
    assert len(spine("hour")) == 61 * 24 and spine("day", "a") == []


def test_arithmetic_with_missing_values(spark):
    rows = spark.createDataFrame([(1, 2), (None, 2), (3, None), (3, 0)], "a int, b int")
    got = rows.select(H.safe_add("a", "b"), H.safe_subtract("a", "b"), H.safe_divide(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(3, -1, 0.5), (2, -2, None), (3, 3, None), (3, 3, None)]


def test_articles_link_to_the_tracks_they_name(spark):
    from paddock.operators.text import news_entities, news_sentiment
    articles = spark.createDataFrame([("a", "A day at Saratoga with many runners"), ("b", "Racing at Del Mar"), ("c", "No track")],
                                     "news_key string, content string")
    tracks = spark.createDataFrame([("Saratoga", "k1"), ("Elsewhere", "k2")], "track_name string, track_key string")
    got = rows_of(news_entities(news_sentiment(articles), tracks=tracks), "extracted_track_name", "extracted_track_key", by="news_key")
    assert got == {"a": ("Saratoga", "k1"), "b": ("Del Mar", None), "c": (None, None)}
