"""Scheduled jobs: incremental staging refresh, full rebuilds, nightly and weekly runs.

Tables live as Parquet folders under a warehouse folder, one per table.  A
job never overwrites the folder it reads: each refresh writes a new version
folder `<table>/v=<n>` and readers take the highest complete version (a
`_SUCCESS` marker is written last by Spark).  A version of a staging table holds only
the days that changed (see `day_tables`).  Re-running a job after a stop writes the same
content again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import staging as S
from paddock.plans.day_tables import DayTable, versions
from paddock.plans.warehouse import Warehouse


class SchemaChanged(ValueError):
    """The staged rows no longer have the target table's columns and types."""


def read_latest(spark: SparkSession, path: str):
    """The newest complete version of a table folder, or None when there is none."""
    found = versions(spark, path)
    return spark.read.parquet(os.path.join(path, f"v={found[-1]}")) if found else None


def write_version(df: DataFrame, path: str) -> str:
    """Write `df` as the next version of the table folder and return its path."""
    found = versions(df.sparkSession, path)
    target = os.path.join(path, f"v={found[-1] + 1 if found else 0}")
    df.write.mode("overwrite").parquet(target)
    return target


def _same_schema(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == \
        [(f.name, f.dataType) for f in b.schema.fields]


def new_rows(raw: DataFrame, table: DayTable, lookback: dt.timedelta, by_load: bool) -> DataFrame:
    """The envelope rows that a staging table may lack.

    Those are rows created after the table's high-water mark (its latest `scraped_dt`,
    minus `lookback`), or all for an empty table.  The mark is one value, read from the
    table's newest day, and becomes a literal filter, so the scan skips files and row
    groups below it.  With `by_load`, rows whose `id` is above the table's largest count
    too: every load numbers its rows above all stored ones, so items created early but
    loaded late are not missed.  The largest `id` is looked for in what was written last; should it lie elsewhere,
    some rows are only staged again.
    """
    mark = table.newest("scraped_dt")
    if mark is None:
        return raw
    new = F.col("created_at") > F.lit(mark - lookback)
    if by_load:
        new = new | (F.col("id") > F.lit(table.last_written("id")))
    return raw.where(new)


def refresh_table(spark: SparkSession, raw: DataFrame, item_type: str, table_path: str,
                  lookback: dt.timedelta = dt.timedelta(0), by_load: bool = False) -> DataFrame:
    """Bring one stored staging table up to date from the envelope and return it.

    New rows replace stored ones with the same `data_hash`.  The envelope holds a hash
    once, with the time it was created, so both lie on the same day; days without new
    rows are neither read nor written.
    """
    table = DayTable(spark, table_path)
    delta = S.STAGERS[item_type](new_rows(raw, table, lookback, by_load))
    stored = table.read()
    if stored is not None and not _same_schema(delta, stored):
        raise SchemaChanged(f"staged {item_type} rows do not match the target table's schema")
    table.upsert(delta, "data_hash")
    return table.read() if table.folders else delta


def refresh_staging(spark: SparkSession, raw: DataFrame, warehouse_path: str,
                    lookback: dt.timedelta = dt.timedelta(0)) -> dict:
    """Bring all staging tables up to date with everything that loads have appended."""
    return {table: refresh_table(spark, raw, item_type, os.path.join(warehouse_path, table),
                                 lookback, by_load=True)
            for table, item_type in S.STAGING_TABLES.items()}


class StoredWarehouse(Warehouse):
    """A warehouse whose staging tables are read from stored table folders."""

    def __init__(self, raw: DataFrame, staged: dict, as_of=None):
        super().__init__(raw, as_of)
        for name, df in staged.items():
            self.__dict__[name] = df


MODEL_TABLES = [t for t in Warehouse.TABLES if not t.startswith("stg_")]


def rebuild_models(spark: SparkSession, raw: DataFrame, staged: dict, warehouse_path: str,
                   as_of=None) -> dict:
    """Rebuild dimensions, facts and text marts in dependency order, each written once.

    Each layer is read back from its written folder before the next layer
    uses it, which also cuts the lineage the next layer carries.
    """
    w = StoredWarehouse(raw, staged, as_of)
    written = {}
    for name in MODEL_TABLES:
        path = write_version(w.table(name), os.path.join(warehouse_path, name))
        df = spark.read.parquet(path)
        w.__dict__[name] = df
        written[name] = df
    return written


def _summary(spark: SparkSession, tables: dict, step: str) -> DataFrame:
    rows = [(step, name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "step string, table_name string, rows bigint")


def nightly_refresh(spark: SparkSession, items: DataFrame, envelope_path: str,
                    warehouse_path: str, crawl_runs: DataFrame | None = None,
                    as_of=None) -> DataFrame:
    """Ingest new items, refresh staging incrementally, rebuild models, run the tests.

    Returns one row per written table with its row count, followed by one row
    per data test (`step` = `test`, `rows` = failing rows).
    """
    from paddock.plans.data_tests import run_suite
    from paddock.operators.reports import races_missing_results
    from paddock.sources.ingest import load_items
    load_items(items, envelope_path, os.path.join(warehouse_path, "_quarantine"), os.path.join(warehouse_path, "_hashes"))
    raw = spark.read.parquet(envelope_path)
    staged = refresh_staging(spark, raw, warehouse_path)
    models = rebuild_models(spark, raw, staged, warehouse_path, as_of)
    tables = {**staged, **models, "raw_scraped_data": raw}
    if crawl_runs is not None:
        tables["crawl_runs"] = crawl_runs
    extra = {"assert_race_entries_have_results": (
        "fct_race_entries", races_missing_results(models["fct_races"], models["fct_race_entries"],
                                                  models["fct_race_results"], as_of))}
    tests = run_suite(spark, tables, extra=extra,
                      failures_path=os.path.join(warehouse_path, "_test_failures"))
    summary = _summary(spark, {**staged, **models}, "build")
    return summary.unionByName(tests.select(F.lit("test").alias("step"),
                                            F.col("test_name").alias("table_name"),
                                            F.col("failures").alias("rows")))


def weekly_backfill(spark: SparkSession, items: DataFrame, envelope_path: str,
                    warehouse_path: str, days: int = 7, as_of=None) -> DataFrame:
    """Re-stage the last `days` days and rebuild the models.

    Late-arriving items are loaded first; staging then re-reads every envelope
    row created within `days` of the newest staged row, replacing rows by hash,
    so items stored late but scraped earlier are picked up.
    """
    from paddock.sources.ingest import load_items
    load_items(items, envelope_path, os.path.join(warehouse_path, "_quarantine"), os.path.join(warehouse_path, "_hashes"))
    raw = spark.read.parquet(envelope_path)
    staged = refresh_staging(spark, raw, warehouse_path, dt.timedelta(days=days))
    models = rebuild_models(spark, raw, staged, warehouse_path, as_of)
    return _summary(spark, {**staged, **models}, "backfill")


FEED_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _payload(text: str):
    return F.parse_json(text).cast("map<string,variant>")


def export_items(raw: DataFrame, item_type: str, path: str, fmt: str = "jsonl",
                 rows_per_file: int = 1_000_000) -> None:
    """Write the stored items of one type as a UTF-8 JSON Lines or CSV feed.

    Each record holds all fields of the payload as top-level values plus `data_hash`
    and `created_at`.  JSON Lines keeps their types.  CSV holds text, with a header of
    all field names in use, sorted, and an empty cell for an absent or null value;
    `rows_per_file` bounds its files, which have to be read by one task each.
    """
    own = {"data_hash": F.col("data_hash"), "created_at": F.date_format("created_at", FEED_TIME)}
    rows = raw.where(F.col("item_type") == item_type).select(
        F.map_filter(_payload("raw_data"), lambda k, _: ~k.isin(*own)).alias("p"),
        *[value.alias(name) for name, value in own.items()])
    if fmt == "jsonl":
        record = F.map_concat("p", F.create_map(*[c for n in own for c in (F.lit(n), F.col(n).cast("variant"))]))
        rows.select(F.to_json(record, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)
    elif fmt == "csv":
        # One row for each field name in use, not for each item.
        names = [r.name for r in rows.select(F.explode(F.map_keys("p")).alias("name")).distinct().collect()]
        cells = {n: F.col("p")[n].cast("string") for n in names} | {n: F.col(n) for n in own}
        (rows.select(*[cells[n].alias(n) for n in sorted(cells)]).write.mode("overwrite")
         .options(header=True, escape='"', encoding="UTF-8", nullValue="", maxRecordsPerFile=rows_per_file,
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    else:
        raise ValueError(f"unknown feed format {fmt}")


def read_feed(spark: SparkSession, path: str, fmt: str = "jsonl") -> DataFrame:
    """Read a feed written by `export_items` back as (data_hash, created_at, payload)."""
    if fmt == "jsonl":
        record = _payload("value")
        rows = spark.read.text(path).select(
            *[record[n].cast("string").alias(n) for n in ("data_hash", "created_at")],
            F.map_filter(record, lambda k, _: ~k.isin("data_hash", "created_at")).alias("p"))
    else:
        # Any mark other than "" tells empty cells, which are null, from quoted empty texts.
        rows = spark.read.options(header=True, multiLine=True, escape='"', nullValue="\0").csv(path)
        rows = rows.withColumn("p", F.struct(*[c for c in rows.columns if c not in ("data_hash", "created_at")]))
    return rows.select("data_hash", F.to_timestamp("created_at", FEED_TIME).cast("timestamp_ntz").alias("created_at"),
                       F.to_json("p", {"ignoreNullFields": "false"} if fmt == "jsonl" else None).alias("payload"))
