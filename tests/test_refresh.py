"""Incremental staging equals a full rebuild for any earlier state of the table."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from paddock.operators import staging as S
from paddock.plans import refresh as RF
from paddock.plans.day_tables import DayTable
from paddock.sources import tables as T


@pytest.mark.parametrize("cut", [dt.datetime(2023, 1, 1), dt.datetime(2024, 6, 1),
                                 dt.datetime(2025, 6, 1), dt.datetime(2027, 1, 1)])
def test_incremental_equals_full(spark, data_dir, tmp_path, cut):
    raw = T.envelope(spark, f"{data_dir}/odd")
    table = str(tmp_path / "stg_race_cards")
    DayTable(spark, table).write(S.stage_race_cards(raw.where(F.col("created_at") < F.lit(cut))))
    got = RF.refresh_table(spark, raw, "race_card", table)
    want = S.stage_race_cards(raw)
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, why
    # Running the refresh again changes nothing.
    again = RF.refresh_table(spark, raw, "race_card", table)
    assert again.count() == want.count()


def test_a_small_load_touches_only_its_days(spark, data_dir, tmp_path):
    """Days without new rows keep their files; the table equals a full rebuild."""
    raw, table = T.envelope(spark, f"{data_dir}/sf0.01"), str(tmp_path / "stg_race_results")
    late = F.col("id") % 50 == 0           # a load that holds a few old items and all of the last days
    last = F.col("created_at") > F.lit(dt.datetime(2025, 12, 20))
    RF.refresh_table(spark, raw.where(~late & ~last).withColumn("id", F.lit(0).cast("long")), "race_result", table)
    before = DayTable(spark, table).folders
    got = RF.refresh_table(spark, raw, "race_result", table, by_load=True).drop("id")
    after = DayTable(spark, table).folders
    # All ids were above the stored ones, so every day was staged again.
    assert set(before) <= set(after) and not set(before.values()) & set(after.values())
    want = S.stage_race_results(raw).drop("id")
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])[0]

    few = raw.where(late | last).withColumn("id", F.col("id") + 1_000_000)
    RF.refresh_table(spark, few.unionByName(raw), "race_result", table, by_load=True)
    touched = {r.day for r in S.stage_race_results(few).select(F.date_format("scraped_dt", "yyyy-MM-dd").alias("day")).collect()}
    final = DayTable(spark, table).folders
    assert {day for day in final if final[day] != after.get(day)} == touched and 0 < len(touched) < len(final) / 2
    assert DayTable(spark, table).read().count() == want.count()


def test_a_write_that_stopped_is_not_seen(spark, tmp_path):
    """A version without its completion mark is ignored, then replaced."""
    rows = spark.sql("select 'a' as data_hash, timestamp_ntz'2025-01-01 10:00:00' as scraped_dt, 1L as id")
    table = DayTable(spark, str(tmp_path))
    assert table.read() is None and table.newest("id") is None
    table.upsert(rows, "data_hash")
    rows.withColumn("id", F.lit(9)).write.parquet(str(tmp_path / "v=1" / "day=2025-01-01"))    # no mark in v=1
    table = DayTable(spark, str(tmp_path))
    assert table.read().first().id == 1
    table.upsert(rows.withColumn("id", F.lit(2).cast("long")), "data_hash")
    table.upsert(rows.where("false"), "data_hash")
    assert [r.id for r in DayTable(spark, str(tmp_path)).read().collect()] == [2]


def test_schema_change_fails(spark, data_dir, tmp_path):
    raw = T.envelope(spark, f"{data_dir}/sf0.001")
    table = str(tmp_path / "stg_race_entries")
    DayTable(spark, table).write(S.stage_race_entries(raw).drop("odds_decimal"))
    with pytest.raises(RF.SchemaChanged):
        RF.refresh_table(spark, raw, "race_entry", table)


def test_late_items_are_staged(spark, data_dir, tmp_path):
    """Items created before the newest staged row but loaded after it are staged too."""
    from paddock.sources.ingest import load_items
    root, envelope = f"{data_dir}/sf0.01", str(tmp_path / "raw")
    T.envelope(spark, root).write.parquet(envelope)
    RF.refresh_staging(spark, spark.read.parquet(envelope), str(tmp_path))
    quarantine = str(tmp_path / "rejected")
    first = load_items(T.crawl_items(spark, root), envelope, quarantine)
    again = load_items(T.crawl_items(spark, root), envelope, quarantine)
    assert first["appended"] > 0 and first["rejected"] > 0
    assert (again["appended"], again["rejected"]) == (0, 0)
    raw = spark.read.parquet(envelope)
    staged = RF.refresh_staging(spark, raw, str(tmp_path))
    for table, item_type in S.STAGING_TABLES.items():
        assert staged[table].count() == S.STAGERS[item_type](raw).count(), table


@pytest.mark.parametrize("item_type", ["news", "race_result"])
def test_feeds_read_back(spark, data_dir, tmp_path, item_type):
    """JSON Lines returns every payload as stored; CSV returns its values as text."""
    raw = T.envelope(spark, f"{data_dir}/sf0.001").withColumn(
        "raw_data", F.regexp_replace("raw_data", r"^\{", '{"a new field": 7, "data_hash": "x", '))
    stored = raw.where(F.col("item_type") == item_type).collect()
    want = {}
    for r in stored:
        item = json.loads(r.raw_data)
        del item["data_hash"]
        want[r.data_hash] = (r.created_at, item)

    def feed(fmt):
        RF.export_items(raw, item_type, str(tmp_path / fmt), fmt)
        return {r.data_hash: (r.created_at, json.loads(r.payload))
                for r in RF.read_feed(spark, str(tmp_path / fmt), fmt).collect()}

    assert feed("jsonl") == want and want
    assert feed("csv") == {h: (t, {k: str(v) for k, v in item.items() if v is not None})
                           for h, (t, item) in want.items()}


def test_new_rows_of_a_stored_table_are_worked_out_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(6).selectExpr("cast(id as string) data_hash", "timestamp_ntz'2024-01-01' + make_dt_interval(id % 3) scraped_dt")
    table = DayTable(spark, str(tmp_path / "table"))
    table.upsert(rows.where("false"), "data_hash")
    assert not table.versions
    table.upsert(rows.where("data_hash < '3'"), "data_hash")
    table.upsert(rows.mapInArrow(count, rows.schema), "data_hash")
    assert seen.value == 6
    assert sorted(r.data_hash for r in table.read().collect()) == list("012345")
