"""Content hashing, routing and first-writer deduplication of delivered items."""

import datetime as dt
import json

from paddock.sources import ingest as I


def test_hash_matches_known_item(spark):
    # made-up item with the canonical key order and spacing
    item = {"type": "race_entry", "track_name": "Saratoga", "race_date": "2024-08-03",
            "race_number": "1", "horse_name": "Amber Lantern", "post_position": "1",
            "speed_figure": "101", "sire": "Old Harbor", "trainer": "T. Alder",
            "jockey": "J. Birch", "odds": "5/2", "url": "https://example.com/saratoga/2024-08-03"}
    shuffled = json.dumps(dict(reversed(list(item.items()))), separators=(",", ":"))
    df = spark.createDataFrame([(1, "r", "s", dt.datetime(2024, 1, 1), shuffled)],
                               "item_id bigint, crawl_run_id string, spider_name string, "
                               "emitted_at timestamp_ntz, item_json string")
    row = I.fingerprint_items(df).first()
    assert row.data_hash == "d743ff409f244c1be53ae1d0362e87e9d4140e932607b33fc3ede433d215d6d9"
    assert row.source_url == "https://example.com/saratoga/2024-08-03"


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, crawl_run_id string, spider_name string, "
                                       "emitted_at timestamp_ntz, item_json string")


def test_route_dedup_and_idempotence(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    a = '{"type": "news", "title": "Caf\\u00e9", "url": null}'
    a_raw = '{"url": null, "title": "Café", "type": "news"}'   # same content, raw non-ASCII
    rows = [
        (3, "r1", "s", t0 + dt.timedelta(hours=2), a),
        (2, "r2", "s", t0 + dt.timedelta(hours=1), a_raw),
        (5, "r3", "s", t0 + dt.timedelta(hours=1), a),
        (7, "r4", "s", t0, '{"type": "Race_Entry"}'),          # mis-cased type
        (8, "r5", "s", t0, '{"type:": "power_ranking"}'),      # no type field
        (9, "r6", "s", t0, '{"type": "news", "title": '),      # truncated JSON
    ]
    items = _items(spark, rows)
    empty = spark.createDataFrame([], "id bigint, data_hash string")
    out = I.new_envelope_rows(items, empty).collect()
    assert len(out) == 1
    assert out[0].crawl_run_id == "r2" and out[0].source_url == ""
    assert out[0].raw_data == '{"title": "Caf\\u00e9", "type": "news", "url": null}'
    _, rejected = I.route_items(I.fingerprint_items(items))
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["unknown_item_type:Race_Entry", "unknown_item_type:general",
                       "unparseable_json"]
    # Loading twice appends nothing the second time.
    env = str(tmp_path / "envelope")
    spark.createDataFrame([], "id bigint, spider_name string, source_url string, raw_data string, "
                              "crawl_run_id string, data_hash string, item_type string, "
                              "created_at timestamp_ntz, updated_at timestamp_ntz") \
        .write.parquet(env)
    first = I.load_items(items, env, str(tmp_path / "q"))
    second = I.load_items(items, env, str(tmp_path / "q"))
    assert first["appended"] == 1 and second["appended"] == 0
    assert spark.read.parquet(env).count() == 1


def test_a_load_caches_nothing_and_keeps_rejected_text(spark, tmp_path):
    # Cached blocks hold a whole input split each; the made-up items below are one accepted and one rejected.
    t0 = dt.datetime(2024, 1, 1)
    items = _items(spark, [(1, "r", "s", t0, '{"type": "news", "title": "a"}'), (2, "r", "s", t0, "{broken")])
    env = str(tmp_path / "envelope")
    spark.createDataFrame([], "id bigint, spider_name string, source_url string, raw_data string, "
                              "crawl_run_id string, data_hash string, item_type string, "
                              "created_at timestamp_ntz, updated_at timestamp_ntz").write.parquet(env)
    asked = []
    cache, type(items).cache = type(items).cache, lambda df: asked.append(df) or df
    try:
        out = I.load_items(items, env, str(tmp_path / "q"))
    finally:
        type(items).cache = cache
    assert not asked and (out["appended"], out["rejected"]) == (1, 1)
    assert [r.item_json for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["{broken"]
