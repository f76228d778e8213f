"""Render made-up race-day and article pages, extract them, and compare."""

import datetime as dt
import json
from collections import Counter

import pytest

# Made-up runners: (post, horse, figure, sire, trainer, jockey, odds, use_link)
RUNNERS = [("1", "Amber Lantern", "101", "Old Harbor", "T. Alder", "J. Birch", "5/2", True),
           ("2", "Café Noël", "88", "Bold Comet", "S. Núñez", "K. Dalby", "SCR", False),
           ("3", "Rock & Roll", "", "Quiet Echo", "A. Abney", "M. Pardoe", "10/1", True)]


def race_day_html():
    rows = []
    for post, horse, fig, sire, trainer, jockey, odds, link in RUNNERS:
        name = (f'<a class="horse-link" href="/h/1">{horse.replace("&", "&amp;")}</a>' if link
                else horse.replace("&", "&amp;"))
        small = f' <span class="small">({fig})</span>' if fig else ""
        rows.append(
            f'<tr><td data-label="Post Position">{post}</td>'
            f'<td data-label="Horse / Sire"><h4>{name}{small}</h4><p>{sire}</td>'
            f'<td data-label="Trainer / Jockey"><p>{trainer}</p><p>{jockey}</p></td>'
            f'<td data-label="Morning Line Odds"><p> {odds} </p></td></tr>')
    return (
        "<html><head><script>var x='</p>';</script></head><body><main>"
        "<h1>Glen  Park Entries &amp; Results for Saturday, December 07, 2024</h1>"
        '<div class="track-info-header">Glen Park - Ulverly, KY</div>'
        '<div class="track-info"><div class="col-lg-8"><p>A long stretch.</div></div>'
        '<a class="track-info-link" href="https://glen.example">Site</a>'
        '<div class="my-5"><div class="race-header"><h2>Race # 4</h2>'
        '<time datetime="2024-12-07T12:29:00">12:29</time></div>'
        '<div class="race-distance">6F, Dirt</div><div class="race-purse">$50,000</div>'
        '<ul class="report-data"><p><strong>Report</strong><br>Held on  well.</p></ul>'
        '<table class="table-entries"><tbody>' + "".join(rows) + "</tbody></table>"
        '<table class="table-payouts"><tbody><tr><td>Amber Lantern</td><td>1</td><td>$3.40</td>'
        '<td>$2.40</td><td>$2.10</td></tr><tr><td>Rock &amp; Roll</td><td>2</td><td></td>'
        '<td>$2.60</td><td>$2.20</td></tr></tbody></table>'
        '<table class="table-speed"><tbody><tr><td>4</td><td>101</td><td>Amber Lantern</td>'
        '<td>Old Harbor</td><td>4</td></tr><tr><td>4</td><td></td><td>Rock &amp; Roll</td>'
        '<td>Quiet Echo</td><td>5</td></tr></tbody></table>'
        "</div></main></body></html>")


def article_html():
    return ("<html><body><main><article><h1>Big <b>Day</b></h1>"
            '<span class="byline">By Kit Jardell</span><time datetime="2025-06-27 15:08:41">x</time>'
            "<div><p>First line <b>bold</b> tail.<p>Second   one</div></article></main></body></html>")


@pytest.fixture(scope="module")
def pages(spark):
    t = dt.datetime(2024, 12, 6, 23)
    return spark.createDataFrame(
        [("https://e.example/entries-results/glen-park/2024-12-07", race_day_html(), t),
         ("https://e.example/news/1", article_html(), t),
         ("https://e.example/news/2", "", t)],
        "url string, html string, fetched_at timestamp_ntz")


def test_items_of_stored_pages_load_once(spark, pages, tmp_path):
    from paddock.sources.ingest import load_stored_pages
    envelope = str(tmp_path / "envelope")
    spark.createDataFrame([], "id bigint, spider_name string, source_url string, raw_data string, "
                              "crawl_run_id string, data_hash string, item_type string, "
                              "created_at timestamp_ntz, updated_at timestamp_ntz").write.parquet(envelope)
    again = pages.selectExpr("url", "html", "fetched_at + interval 1 day as fetched_at")
    rows = load_stored_pages(pages.unionByName(again), envelope)["rows"].collect()
    assert {r.created_at for r in rows} == {dt.datetime(2024, 12, 6, 23)}
    items = [json.loads(r.raw_data) for r in rows]
    assert Counter(i["type"] for i in items) == {
        "track_info": 1, "race_card": 1, "race_entry": 3, "race_result": 2, "hrn_speed_result": 2, "news": 1}
    race = {"url": "https://e.example/entries-results/glen-park/2024-12-07", "track_name": "Glen Park",
            "race_date": "2024-12-07", "race_number": "4"}
    assert race | {"type": "race_result", "finish_position": 1, "horse_name": "Amber Lantern",
                   "win_payout": "$3.40", "place_payout": "$2.40", "show_payout": "$2.10"} in items
    assert race | {"type": "hrn_speed_result", "hrn": "101", "horse_name": "Amber Lantern", "sire": "Old Harbor",
                   "age": "4"} in items
    news = next(i for i in items if i["type"] == "news")
    assert (news["news_source"], news["title"]) == ("e.example", "Big Day")
    assert load_stored_pages(again, envelope)["appended"] == 0
