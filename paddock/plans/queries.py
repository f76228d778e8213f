"""Named jobs over a data folder.

Each function takes a session and the folder that holds the stored tables
(`<name>.parquet` each) and returns a lazy DataFrame.  Parameters that a
scheduler would pass (clock, date range, thresholds) are keyword arguments
with the defaults used in production runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import form, ratings
from paddock.operators.common import union_all
from paddock.operators.facts import latest_runners
from paddock.operators.mentions import name_mentions
from paddock.operators.staging import STAGE_RACE_ENTRIES_SQL as _ENTRIES
from paddock.operators.staging import STAGE_RACE_RESULTS_SQL as _RESULTS
from paddock.operators.text import ENTITY_OUTPUT, SENTIMENT_COLUMNS
from paddock.plans.warehouse import Warehouse
from paddock.sources import tables as T


def warehouse(spark: SparkSession, root: str, as_of=None) -> Warehouse:
    return Warehouse(T.envelope(spark, root), as_of)


# ---------------------------------------------------------------- staging

def stage_race_entries(spark, root):
    return warehouse(spark, root).stg_race_entries


def stage_race_cards(spark, root):
    return warehouse(spark, root).stg_race_cards


def stage_race_results(spark, root):
    return warehouse(spark, root).stg_race_results


def stage_race_payouts(spark, root):
    return warehouse(spark, root).stg_race_payouts


def stage_speed_results(spark, root):
    return warehouse(spark, root).stg_hrn_speed_results


def stage_track_info(spark, root):
    return warehouse(spark, root).stg_track_info


def stage_news(spark, root):
    return warehouse(spark, root).stg_news


# ------------------------------------------------------- dimensions, facts
#
# Dimensions and facts are rebuilt in full: each job overwrites its table
# folder `<warehouse_path>/<table>` and returns the table as written.  Without
# a warehouse path the table goes to a fresh folder under the session's
# shared checkpoint folder.

def publish_table(spark: SparkSession, df: DataFrame, name: str,
                  warehouse_path: str | None = None) -> DataFrame:
    """Overwrite table folder `name` under `warehouse_path` with `df`; read it back."""
    import os
    from paddock.streaming.jobs import scratch_folder
    path = os.path.join(warehouse_path or scratch_folder(spark, "warehouse"), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_dim_trainers(spark, root, as_of=None, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root, as_of).dim_trainers, "dim_trainers",
                         warehouse_path)


def build_dim_jockeys(spark, root, as_of=None, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root, as_of).dim_jockeys, "dim_jockeys",
                         warehouse_path)


def build_dim_owners(spark, root, as_of=None, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root, as_of).dim_owners, "dim_owners",
                         warehouse_path)


def build_dim_tracks(spark, root, as_of=None, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root, as_of).dim_tracks, "dim_tracks",
                         warehouse_path)


def build_dim_horses(spark, root, as_of=None, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root, as_of).dim_horses, "dim_horses",
                         warehouse_path)


def build_fct_races(spark, root, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root).fct_races, "fct_races", warehouse_path)


def build_fct_race_entries(spark, root, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root).fct_race_entries, "fct_race_entries",
                         warehouse_path)


def build_fct_race_results(spark, root, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root).fct_race_results, "fct_race_results",
                         warehouse_path)


def build_fct_race_payouts(spark, root, warehouse_path=None):
    stored = publish_table(spark, warehouse(spark, root).fct_race_payouts, "fct_race_payouts",
                           warehouse_path)
    return stored.select("payout_key", "race_key", "track_key", "track_name", "race_date", "race_number",
                         "win_payout", "exacta_payout", "total_pool", "staging_id", "data_hash", "scraped_dt")


def build_fct_speed_figures(spark, root, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root).fct_horse_speed_figures,
                         "fct_horse_speed_figures", warehouse_path)


def build_fct_news(spark, root, warehouse_path=None):
    return publish_table(spark, warehouse(spark, root).fct_news, "fct_news", warehouse_path)


# ------------------------------------------------------------------- text

def news_sentiment(spark, root):
    return warehouse(spark, root).fct_news_with_sentiment.select("news_key", *SENTIMENT_COLUMNS)


def news_entities(spark, root):
    return warehouse(spark, root).fct_news_entities.select(*ENTITY_OUTPUT)


def sentiment_daily_trends(spark, root):
    return warehouse(spark, root).mart_sentiment_trends.select(
        "trend_date", "news_source", "track_name", "category", "total_articles", "positive_articles",
        "negative_articles", "neutral_articles", "avg_sentiment_score", "positive_percentage",
        "sentiment_intensity", "volume_category", "content_quality_tier", "sentiment_volatility",
        "sentiment_7day_avg", "sentiment_momentum")


def track_sentiment_summary(spark, root, as_of=None):
    return warehouse(spark, root, as_of).mart_track_sentiment_summary.select(
        "track_name", "track_key", "total_articles", "days_covered", "avg_sentiment_score",
        "recent_7d_articles", "recent_30d_articles", "sentiment_trend", "overall_sentiment_category",
        "sentiment_rank", "volume_rank", "sentiment_quartile", "articles_per_day", "business_insight")


# ---------------------------------------------------------------- reports


def runner_form(spark, root):
    w = warehouse(spark, root)
    return form.runner_form(latest_runners(w.stg_race_entries, "entry_key"),
                            latest_runners(w.stg_race_results, "result_key"))


def betting_returns(spark, root):
    w = warehouse(spark, root)
    return form.betting_returns(latest_runners(w.stg_race_entries, "entry_key"),
                                latest_runners(w.stg_race_results, "result_key"))


def track_bias(spark, root):
    w = warehouse(spark, root)
    return form.track_bias(w.fct_races, latest_runners(w.stg_race_entries, "entry_key"),
                           latest_runners(w.stg_race_results, "result_key"))


def horse_ratings(spark, root):
    w = warehouse(spark, root)
    return ratings.horse_ratings(latest_runners(w.stg_race_entries, "entry_key"),
                                 latest_runners(w.stg_race_results, "result_key"))


def news_connections(spark, root):
    """Which known horses, trainers and jockeys every article names, and how often."""
    w = warehouse(spark, root)
    names = union_all(dim.select(F.lit(kind).alias("kind"), F.col(f"{kind}_name").alias("name")) for kind, dim in
                      (("horse", w.dim_horses), ("trainer", w.dim_trainers), ("jockey", w.dim_jockeys)))
    return name_mentions(w.fct_news, names, "news_key")


# ------------------------------------------------------------- ingestion

def ingest_crawl_items(spark, root):
    """Envelope rows that loading the delivered items would append."""
    from paddock.sources.ingest import new_envelope_rows
    return new_envelope_rows(T.crawl_items(spark, root), T.envelope(spark, root))


# ------------------------------------------------------------ crawl metrics


# ----------------------------------------------------------------- checks

RANGES = {
    "stg_race_entries": [("post_position", 1, 20), ("speed_figure", 0, 150),
                         ("odds_decimal", 0, 100)],
    "stg_race_cards": [("race_number", 1, 15), ("distance_furlongs", 2, 20)],
    "stg_race_results": [("finish_position", 1, 20), ("win_payout", 2, 1000),
                         ("place_payout", 2, 500), ("show_payout", 2, 200)],
    "stg_race_payouts": [("race_number", 1, 15), ("win_payout", 2, 10000)],
    "stg_hrn_speed_results": [("hrn_speed_figure", 0, 150), ("power_ranking", 1, 500)],
}


def check_accepted_ranges(spark, root):
    w = warehouse(spark, root)
    parts = []
    for table, specs in RANGES.items():
        df = w.table(table)
        flags = F.array(*[F.when(~F.coalesce(F.col(c).between(lo, hi), F.lit(True)),
                                 F.struct(F.lit(c).alias("column_name"),
                                          F.col(c).cast("string").alias("value")))
                          for c, lo, hi in specs])
        parts.append(df.select(F.lit(table).alias("table_name"), "id",
                               F.explode(flags).alias("f"))
                     .where(F.col("f").isNotNull())
                     .select("table_name", "id", "f.column_name", "f.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(spark, root):
    from paddock.operators import quality as Qc
    from paddock.operators.staging import ITEM_TYPES
    from paddock.plans.data_tests import SURFACE_VALUES
    items = T.crawl_items(spark, root).select(
        F.get_json_object("item_json", "$.type").alias("item_type"))
    a = Qc.accepted_values(items, "item_type", ITEM_TYPES).select(
        F.lit("item_type").alias("check_name"), "value", "occurrences")
    b = Qc.accepted_values(warehouse(spark, root).stg_race_cards, "surface_type",
                           SURFACE_VALUES).select(F.lit("surface_type").alias("check_name"),
                                                  "value", "occurrences")
    return a.unionByName(b)


def check_at_least_one(spark, root):
    from paddock.operators import quality as Qc
    return Qc.at_least_one(warehouse(spark, root).stg_race_entries, "speed_figure",
                           ["track_name", "race_date", "race_number"])


def check_cardinality_equality(spark, root):
    from paddock.operators import quality as Qc
    w = warehouse(spark, root)
    return Qc.cardinality_equality(w.stg_race_entries, "track_name", w.stg_hrn_speed_results,
                                   "track_name")


def check_equal_rowcount(spark, root):
    from paddock.operators import quality as Qc
    w = warehouse(spark, root)
    return Qc.equal_rowcount(w.stg_race_entries, w.stg_hrn_speed_results,
                             ["track_name", "race_date", "race_number"])


def check_fewer_rows_than(spark, root):
    from paddock.operators import quality as Qc
    w = warehouse(spark, root)
    return Qc.fewer_rows_than(w.stg_race_results, w.stg_race_entries,
                              ["track_name", "race_date", "race_number"])


def check_expressions(spark, root):
    from paddock.plans.data_tests import SUITE
    s = warehouse(spark, root).fct_news_with_sentiment
    exprs = [(col, args) for model, col, kind, args in SUITE
             if kind == "expression_is_true" and model == "fct_news_with_sentiment"]
    flags = F.array(*[F.when(~F.coalesce(F.expr(e), F.lit(True)), F.lit(name))
                      for name, e in exprs])
    return (s.select("news_key", F.explode(flags).alias("expression"))
            .where(F.col("expression").isNotNull()))


def check_not_accepted_values(spark, root, values=("SCR", "")):
    from paddock.operators import quality as Qc
    return Qc.not_accepted_values(warehouse(spark, root).stg_race_entries, "odds", values)


def check_not_constant(spark, root):
    from paddock.operators import quality as Qc
    return Qc.not_constant(warehouse(spark, root).stg_race_cards, "surface_type", ["track_name"])


def check_not_empty_string(spark, root):
    from paddock.operators import quality as Qc
    w = warehouse(spark, root)
    a = Qc.not_empty_string(w.stg_race_payouts, "track_name").select(
        F.lit("stg_race_payouts").alias("table_name"), "id",
        F.lit("track_name").alias("column_name"))
    b = Qc.not_empty_string(w.stg_hrn_speed_results, "horse_name").select(
        F.lit("stg_hrn_speed_results").alias("table_name"), "id",
        F.lit("horse_name").alias("column_name"))
    return a.unionByName(b)


def check_not_null(spark, root, columns=("id", "track_name", "race_date", "horse_name")):
    from paddock.operators import quality as Qc
    return Qc.not_null(warehouse(spark, root).stg_race_entries, list(columns))


def check_not_null_proportion(spark, root, at_least: float = 0.99, at_most: float = 1.0):
    from paddock.operators import quality as Qc
    items = T.crawl_items(spark, root).dropDuplicates(["item_id"])
    return Qc.not_null_proportion(items, "crawl_run_id", at_least, at_most, ["spider_name"])


def check_recency(spark, root, as_of=None, interval=None):
    import datetime as dt
    from paddock.operators import quality as Qc
    return Qc.recency(T.envelope(spark, root), "created_at", ["item_type"], as_of,
                      interval or dt.timedelta(days=1))


def check_relationships(spark, root):
    from paddock.operators import quality as Qc
    from paddock.plans.data_tests import RELATIONSHIPS
    w = warehouse(spark, root)
    from paddock.operators.common import union_all
    return union_all(
        Qc.relationships(w.table(model), col, w.table(to), field)
        .groupBy(F.col(col).alias("orphan_key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(f"{model}.{col} -> {to}.{field}").alias("relationship"),
                "orphan_key", "occurrences")
        for model, col, to, field in RELATIONSHIPS)


def check_run_overlaps(spark, root):
    from paddock.operators import quality as Qc
    runs = T.crawl_runs(spark, root).where(F.col("finished_at").isNotNull())
    return Qc.mutually_exclusive_ranges(runs, "started_at", "finished_at", ["spider_name"],
                                        ["started_at", "id"]).select("id", "spider_name",
                                                                     "reason")


def check_sequential_race_numbers(spark, root):
    from paddock.operators import quality as Qc
    races = warehouse(spark, root).fct_races.select("track_name", "race_date",
                                                    "race_number").distinct()
    return Qc.sequential_values(races, "race_number", ["track_name", "race_date"]).select(
        "track_name", "race_date", "race_number",
        F.col("previous_value").alias("previous_number"))


def check_unique_combination(spark, root):
    from paddock.operators import quality as Qc
    return Qc.unique_combination(warehouse(spark, root).stg_race_entries,
                                 ["track_name", "race_date", "race_number", "horse_name"])


UNIQUE_KEYS = [("dim_trainers", "trainer_key"), ("dim_jockeys", "jockey_key"),
               ("dim_owners", "owner_key"), ("dim_tracks", "track_key"),
               ("dim_horses", "horse_key"), ("fct_races", "race_key"),
               ("fct_race_entries", "entry_key"), ("fct_race_results", "result_key"),
               ("fct_race_payouts", "payout_key"),
               ("fct_horse_speed_figures", "speed_figure_key"), ("fct_news", "news_key")]


def check_unique_keys(spark, root):
    from paddock.operators import quality as Qc
    w = warehouse(spark, root)
    tables = [(t, c, w.table(t)) for t, c in UNIQUE_KEYS]
    tables.append(("raw_scraped_data", "data_hash", w.raw))
    from paddock.operators.common import union_all
    return union_all(
        Qc.unique(df, c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                F.col("value").cast("string").alias("value"), "occurrences")
        for t, c, df in tables)


# -------------------------------------------------------------- reshaping

def daily_item_type_pivot(spark, root):
    from paddock.operators.reshape import pivot
    from paddock.operators.staging import ITEM_TYPES
    order = ["race_entry", "race_card", "race_result", "race_payout", "hrn_speed_result",
             "track_info", "news"]
    raw = T.envelope(spark, root).select(F.to_date("created_at").alias("day"), "item_type")
    out = pivot(raw, ["day"], "item_type", [t for t in order if t in ITEM_TYPES])
    return out.select("day", *[F.col(t).cast("bigint").alias(t) for t in order])


def unpivot_race_payouts(spark, root):
    from paddock.operators.reshape import unpivot
    cols = [f"{n}_payout" for n in ("win", "place", "show", "exacta", "trifecta", "superfecta")]
    p = warehouse(spark, root).stg_race_payouts.select("id", *cols)
    return unpivot(p, ["id"], "string")


def union_staging_tables(spark, root):
    from paddock.operators.reshape import union_tables
    w = warehouse(spark, root)
    names = ["stg_race_entries", "stg_race_cards", "stg_race_results", "stg_race_payouts",
             "stg_hrn_speed_results", "stg_track_info", "stg_news"]
    return union_tables({n: w.table(n) for n in names}).select("_source_relation", "id",
                                                              "data_hash")


def race_calendar_spine(spark, root):
    from paddock.operators.reshape import date_spine
    cards = warehouse(spark, root).stg_race_cards
    spine = date_spine(cards, F.min("race_date"), F.date_add(F.max("race_date"), 1))
    counts = cards.groupBy(F.col("race_date").alias("day")).agg(F.count(F.lit(1)).alias("cards"))
    return (spine.join(counts, "day", "left")
            .select("day", F.coalesce("cards", F.lit(0)).alias("cards")))


def top_values(spark, root, column: str = "jockey", limit: int = 10):
    from paddock.operators.reshape import top_values as top
    return top(warehouse(spark, root).stg_race_entries, column, limit)


def blank_to_null_columns(spark, root,
                          exclude=("missing_horse_name", "missing_track_name",
                                   "missing_race_date")):
    from paddock.operators.reshape import blank_to_null, select_except
    out = blank_to_null(select_except(warehouse(spark, root).stg_race_entries, exclude))
    return out.select("id", "horse_name", "sire", "trainer", "jockey", "odds")


def odds_buckets(spark, root, lo: float = 0.0, hi: float = 50.0, n: int = 10):
    from paddock.operators.reshape import bucketize
    e = warehouse(spark, root).stg_race_entries.where(F.col("odds_decimal").isNotNull())
    return (e.groupBy(bucketize(F.col("odds_decimal").cast("double"), lo, hi, n).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("entries")))


def payout_margins(spark, root):
    from paddock.operators.reshape import safe_add, safe_divide, safe_subtract
    p = warehouse(spark, root).stg_race_payouts
    return p.select("id",
                    safe_add("win_payout", "place_payout", "show_payout")
                    .cast("decimal(12,2)").alias("wps_total"),
                    safe_subtract("total_pool", "win_pool").cast("decimal(14,2)")
                    .alias("other_pool"),
                    safe_divide("win_pool", "total_pool").alias("win_share"))


# ------------------------------------------------------------- extraction


# --------------------------------------------------------------- streaming

def _await(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_ingest_items(spark, root):
    """Run the ingest stream over the delivered items; the stored rows after it."""
    from paddock.streaming import jobs as J
    out = J.scratch_folder(spark, "stream-ingest")
    items = J.read_items_stream(spark, f"{root.rstrip('/')}/crawl_items.parquet")
    _await(J.stream_ingest(items, T.envelope(spark, root), f"{out}/envelope",
                           f"{out}/quarantine", f"{out}/checkpoint"))
    return J.stored_envelope(spark, f"{out}/envelope").select("data_hash", "item_type",
                                                              "created_at")


def stream_stage_items(spark, root):
    """Run the staging stream over the envelope; (item_type, id, data_hash) staged."""
    from paddock.operators.staging import STAGING_TABLES
    from paddock.streaming import jobs as J
    out = J.scratch_folder(spark, "stream-stage")
    raw = J.read_items_stream(spark, f"{root.rstrip('/')}/raw_scraped_data.parquet")
    _await(J.stream_stage(raw, f"{out}/tables", f"{out}/checkpoint"))
    parts = [df.select(F.lit(STAGING_TABLES[t]).alias("item_type"), "id", "data_hash")
             for t, df in J.staged_tables(spark, f"{out}/tables").items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def stream_crawl_rates(spark, root, lateness: str = "1 hour"):
    """Run the crawl-rate streams over the events; rates per spider and window."""
    from paddock.streaming import jobs as J
    out = J.scratch_folder(spark, "stream-rates")
    events = J.read_items_stream(spark, f"{root.rstrip('/')}/crawl_events.parquet")
    _await(J.stream_rates(events, f"{out}/sink", f"{out}/checkpoint", lateness))
    return J.streamed_rates(spark, f"{out}/sink")


def stream_alerts(spark, root):
    """Stream the samples of both metric tables and read the alert states they lead to."""
    from paddock.streaming import alerts as A
    from paddock.streaming import jobs as J
    out = J.scratch_folder(spark, "stream-alerts")
    samples = [J.read_items_stream(spark, f"{root.rstrip('/')}/{name}.parquet")
               for name in ("metric_samples", "exporter_samples")]
    _await(A.stream_alerts(samples[0].unionByName(samples[1]), f"{out}/states", f"{out}/checkpoint"))
    return A.streamed_alerts(spark, f"{out}/states")


def export_items_feed(spark, root, item_type: str = "race_entry", fmt: str = "jsonl"):
    """Write one item type's feed to a fresh folder and read it back."""
    from paddock.plans.refresh import export_items, read_feed
    from paddock.streaming.jobs import scratch_folder
    path = scratch_folder(spark, f"feed-{item_type}")
    export_items(T.envelope(spark, root), item_type, path, fmt)
    return read_feed(spark, path, fmt)


# ------------------------------------------------------------ reference SQL
#
# DuckDB SQL over the stored tables (registered as views by name) stating
# what some jobs return at their default parameters; the tests compare each
# job with it.

# Host, path and page parameter of every crawled URL, with event counts.
URL_PARTS_SQL = r"""
with u as (select url, count(*) as events from crawl_events where url is not null group by url),
s as (select url, events,
             case when regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://')
                  then substr(url, position('://' in url) + 3) else url end as rest from u),
h as (select *, split_part(split_part(rest, '/', 1), '?', 1) as host from s),
p as (select *, substr(rest, length(host) + 1) as tail from h)
select url, host,
       split_part(case when starts_with(tail, '/') then substr(tail, 2) else tail end, '?', 1) as path,
       nullif(substr(list_filter(string_split(substr(url, position('?' in url) + 1), '&'),
                                 lambda x: starts_with(x, 'page='))[1], 6), '') as page,
       events
from p
"""

# Finished crawl runs that are inverted or overlap the next run of their spider.
RUN_OVERLAPS_SQL = r"""
with r as (select id, spider_name, started_at, finished_at,
                  lead(started_at) over (partition by spider_name order by started_at, id) as next_start
           from crawl_runs where finished_at is not null)
select id, spider_name, 'inverted' as reason from r where finished_at < started_at
union all
select id, spider_name, 'overlap' from r where next_start is not null and finished_at > next_start
"""

# Item types whose newest stored row is over a day older than the default clock.
STALE_ITEM_TYPES_SQL = r"""
select item_type, max(created_at) as newest from raw_scraped_data group by item_type
having max(created_at) < timestamp '2026-01-01 00:00:00' - interval 1 day
"""

# Spiders whose de-duplicated items carry a run id less than 99 % of the time.
RUN_ID_SHARE_SQL = r"""
with d as (select distinct on (item_id) * from crawl_items)
select spider_name, count(crawl_run_id)::double / count(*) as proportion from d
group by spider_name
having count(crawl_run_id)::double / count(*) < 0.99 or count(crawl_run_id)::double / count(*) > 1
"""

# The ten most frequent jockeys of staged entries.
TOP_JOCKEYS_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select jockey as value, count(*) as occurrences from stg where jockey is not null group by jockey order by occurrences desc, value asc limit 10
""")

# Staged entries per odds bucket (0 to 50 in 10 buckets, with under and overflow).
ODDS_BUCKETS_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select case when odds_decimal < 0 then 0 when odds_decimal >= 50 then 11
       else cast(floor(odds_decimal / 50 * 10) as int) + 1 end as bucket, count(*) as entries
from stg where odds_decimal is not null group by 1
""")

# Race-entry natural keys staged more than once.
REPEATED_ENTRY_KEYS_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select track_name, race_date, race_number, horse_name, count(*) as occurrences from stg group by all having count(*) > 1
""")

# Forbidden odds texts among staged entries.
FORBIDDEN_ODDS_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select trim(odds) as value, count(*) as occurrences from stg where trim(odds) in ('SCR', '') group by 1
""")

# Races in which no staged entry has a speed figure.
RACES_WITHOUT_FIGURES_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select track_name, race_date, race_number, count(*) as rows from stg group by all having count(speed_figure) = 0
""")

# Races whose staged results are not fewer than their staged entries.
RESULTS_NOT_FEWER_SQL = (r"""with a as (select track_name, race_date, race_number, count(*) as n from (""" + _RESULTS + r""") group by all),
b as (select track_name, race_date, race_number, count(*) as n from (""" + _ENTRIES + r""") group by all)
select coalesce(a.track_name, b.track_name) as track_name, coalesce(a.race_date, b.race_date) as race_date,
       coalesce(a.race_number, b.race_number) as race_number, coalesce(a.n, 0) as count_a, coalesce(b.n, 0) as count_b
from a full join b on a.track_name is not distinct from b.track_name and a.race_date is not distinct from b.race_date
  and a.race_number is not distinct from b.race_number
where coalesce(a.n, 0) >= coalesce(b.n, 0)
""")

# Item types of delivered items and surfaces of staged cards outside their
# allowed lists.
UNACCEPTED_VALUES_SQL = r"""
with items as (select json_extract_string(item_json, '$.type') as t from crawl_items
               where json_valid(item_json)),
cards as (
  select trim(raw_data->>'track_name', ' ') as track_name,
         coalesce(case when regexp_full_match(trim(raw_data->>'race_date', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(raw_data->>'race_date', ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(raw_data->>'race_date', ' '), '%B %d, %Y')::date) as race_date,
         case when regexp_full_match(trim(raw_data->>'race_number', ' '), '[0-9]+')
              then try_cast(trim(raw_data->>'race_number', ' ') as integer) end as race_number,
         case when upper(raw_data->>'race_distance') like '%DIRT%' then 'Dirt'
              when upper(raw_data->>'race_distance') like '%TURF%' then 'Turf'
              when upper(raw_data->>'race_distance') like '%SYNTHETIC%' then 'Synthetic'
              when upper(raw_data->>'race_distance') like '%ALL WEATHER%' then 'All Weather'
              else 'Unknown' end as surface_type
  from raw_scraped_data where item_type = 'race_card')
select 'item_type' as check_name, t as value, count(*) as occurrences from items
where t is not null
  and t not in ('race_entry', 'track_info', 'race_card', 'race_result', 'race_payout', 'news', 'hrn_speed_result')
group by t
union all
select 'surface_type', surface_type, count(*) from cards
where coalesce(track_name, '') <> '' and race_date is not null and race_number is not null
  and surface_type not in ('Dirt', 'Turf', 'Synthetic', 'All Weather', 'Unknown')
group by surface_type
"""

# Race keys of staged speed rows (items with a horse name), staged like entries.
_SPEED_KEYS = r"""select trim(raw_data->>'track_name', ' ') as track_name,
         coalesce(case when regexp_full_match(trim(raw_data->>'race_date', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(raw_data->>'race_date', ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(raw_data->>'race_date', ' '), '%B %d, %Y')::date) as race_date,
         case when regexp_full_match(trim(raw_data->>'race_number', ' '), '[0-9]+')
              then try_cast(trim(raw_data->>'race_number', ' ') as integer) end as race_number
  from raw_scraped_data
  where item_type = 'hrn_speed_result' and raw_data->>'horse_name' is not null
"""

# Staged entries with a NULL in a required column.
MISSING_ENTRY_FIELDS_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select id, column_name from (
  select id, 'id' as column_name, id is null as bad from stg
  union all select id, 'track_name', track_name is null from stg
  union all select id, 'race_date', race_date is null from stg
  union all select id, 'horse_name', horse_name is null from stg)
where bad
""")

# Races whose staged entry and speed-row counts differ.
UNEQUAL_RACE_COUNTS_SQL = (r"""with a as (select track_name, race_date, race_number, count(*) as n from (""" + _ENTRIES + r""") group by all),
b as (select track_name, race_date, race_number, count(*) as n from (""" + _SPEED_KEYS + r""") group by all)
select coalesce(a.track_name, b.track_name) as track_name, coalesce(a.race_date, b.race_date) as race_date,
       coalesce(a.race_number, b.race_number) as race_number, coalesce(a.n, 0) as count_a, coalesce(b.n, 0) as count_b
from a full join b on a.track_name is not distinct from b.track_name and a.race_date is not distinct from b.race_date
  and a.race_number is not distinct from b.race_number
where coalesce(a.n, 0) <> coalesce(b.n, 0)
""")

# Track frequencies found among staged entries or speed rows but not both.
TRACK_FREQUENCY_DIFF_SQL = (r"""with a as (select track_name, count(*) as occurrences from (""" + _ENTRIES + r""") group by track_name),
b as (select track_name, count(*) as occurrences from (""" + _SPEED_KEYS + r""") group by track_name)
select 'a' as side, * from (select * from a except select * from b)
union all
select 'b', * from (select * from b except select * from a)
""")

# Staged payout rows with a blank track name and speed rows with a blank horse
# name (blank after trimming spaces).
BLANK_NAMES_SQL = r"""
select 'stg_race_payouts' as table_name, id, 'track_name' as column_name from raw_scraped_data
where item_type = 'race_payout' and trim(raw_data->>'track_name', ' ') = ''
  and coalesce(case when regexp_full_match(trim(raw_data->>'race_date', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(raw_data->>'race_date', ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(raw_data->>'race_date', ' '), '%B %d, %Y')::date) is not null and case when regexp_full_match(trim(raw_data->>'race_number', ' '), '[0-9]+')
              then try_cast(trim(raw_data->>'race_number', ' ') as integer) end is not null
union all
select 'stg_hrn_speed_results', id, 'horse_name' from raw_scraped_data
where item_type = 'hrn_speed_result' and trim(raw_data->>'horse_name', ' ') = ''
"""

# Race keys of staged race cards (track, date and number all present).
_STAGED_CARD_KEYS = r"""select * from (select trim(raw_data->>'track_name', ' ') as track_name,
         coalesce(case when regexp_full_match(trim(raw_data->>'race_date', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(raw_data->>'race_date', ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(raw_data->>'race_date', ' '), '%B %d, %Y')::date) as race_date,
         case when regexp_full_match(trim(raw_data->>'race_number', ' '), '[0-9]+')
              then try_cast(trim(raw_data->>'race_number', ' ') as integer) end as race_number
  from raw_scraped_data where item_type = 'race_card') where coalesce(track_name, '') <> '' and race_date is not null and race_number is not null
"""

# Races whose number is not the previous race number plus one within a track-day.
RACE_NUMBER_GAPS_SQL = (r"""with r as (select distinct track_name, race_date, race_number from (""" + _STAGED_CARD_KEYS + r""")),
s as (select *, lag(race_number) over (partition by track_name, race_date order by race_number) as previous_number from r)
select track_name, race_date, race_number, previous_number from s
where previous_number is not null and race_number <> previous_number + 1
""")

# Every day from the first to the last staged race date with its staged cards.
CARDS_PER_DAY_SQL = (r"""with c as (""" + _STAGED_CARD_KEYS + r"""),
d as (select cast(unnest(generate_series(min(race_date), max(race_date), interval 1 day)) as date) as day from c)
select day, (select count(*) from c where c.race_date = d.day) as cards from d
""")

# Tracks whose staged cards carry a single surface.
SINGLE_SURFACE_TRACKS_SQL = r"""
with c as (
  select trim(raw_data->>'track_name', ' ') as track_name,
         coalesce(case when regexp_full_match(trim(raw_data->>'race_date', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       then try_strptime(trim(raw_data->>'race_date', ' '), '%Y-%m-%d')::date end,
                  try_strptime(trim(raw_data->>'race_date', ' '), '%B %d, %Y')::date) as race_date,
         case when regexp_full_match(trim(raw_data->>'race_number', ' '), '[0-9]+')
              then try_cast(trim(raw_data->>'race_number', ' ') as integer) end as race_number,
         case when upper(raw_data->>'race_distance') like '%DIRT%' then 'Dirt'
              when upper(raw_data->>'race_distance') like '%TURF%' then 'Turf'
              when upper(raw_data->>'race_distance') like '%SYNTHETIC%' then 'Synthetic'
              when upper(raw_data->>'race_distance') like '%ALL WEATHER%' then 'All Weather'
              else 'Unknown' end as surface_type
  from raw_scraped_data where item_type = 'race_card'),
s as (select * from c where coalesce(track_name, '') <> '' and race_date is not null and race_number is not null)
select track_name, min(surface_type) as surface_type from s
group by track_name having count(distinct surface_type) = 1
"""

# Staged entries' text columns with empty strings turned into NULL.
BLANKS_AS_NULL_SQL = (r"""with stg as (""" + _ENTRIES + r""")
select id, nullif(horse_name, '') as horse_name, nullif(sire, '') as sire,
       nullif(trainer, '') as trainer, nullif(jockey, '') as jockey, nullif(odds, '') as odds
from stg
""")

# Entry rows, mean purse and mean post position per surface, over the latest
# card of each race joined with the latest entry of each runner.
SURFACE_SUMMARY_SQL = (r"""with e as (""" + _ENTRIES + r"""),
ef as (select * from e qualify row_number() over (
         partition by track_name, race_date, race_number, horse_name
         order by scraped_dt desc, data_hash desc) = 1),
c as (select trim(raw_data->>'track_name', ' ') as track_name,
             coalesce(case when regexp_full_match(trim(raw_data->>'race_date', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           then try_strptime(trim(raw_data->>'race_date', ' '), '%Y-%m-%d')::date end,
                      try_strptime(trim(raw_data->>'race_date', ' '), '%B %d, %Y')::date) as race_date,
             case when regexp_full_match(trim(raw_data->>'race_number', ' '), '[0-9]+')
                  then try_cast(trim(raw_data->>'race_number', ' ') as integer) end as race_number,
             case when upper(raw_data->>'race_distance') like '%DIRT%' then 'Dirt'
                  when upper(raw_data->>'race_distance') like '%TURF%' then 'Turf'
                  when upper(raw_data->>'race_distance') like '%SYNTHETIC%' then 'Synthetic'
                  when upper(raw_data->>'race_distance') like '%ALL WEATHER%' then 'All Weather'
                  else 'Unknown' end as surface_type,
             case when regexp_matches(raw_data->>'race_purse', '\$[0-9,]')
                  then try_cast(regexp_replace(raw_data->>'race_purse', '[^0-9]', '', 'g') as double) end as purse,
             created_at, data_hash
      from raw_scraped_data where item_type = 'race_card'),
cs as (select * from c where coalesce(track_name, '') <> '' and race_date is not null and race_number is not null
       qualify row_number() over (partition by track_name, race_date, race_number
                                  order by created_at desc, data_hash desc) = 1)
select cs.surface_type, count(*) as total_races, avg(cs.purse) as avg_purse,
       avg(ef.post_position::double) as avg_field_size
from cs join ef on cs.track_name = ef.track_name and cs.race_date = ef.race_date
               and cs.race_number = ef.race_number
group by cs.surface_type
""")

# Races dated before the day before the default clock (2026-01-01) that have
# entries but no results, with their entry count.
RACES_MISSING_RESULTS_SQL = (r"""with e as (""" + _ENTRIES + r"""), r as (""" + _RESULTS + r"""),
c as (select distinct track_name, race_date, race_number from (""" + _STAGED_CARD_KEYS + r"""))
select md5(concat_ws('-', c.track_name, strftime(c.race_date, '%Y-%m-%d'), c.race_number::varchar)) as race_key,
       c.track_name, c.race_date, c.race_number, count(distinct e.horse_name) as entry_count
from c join e on e.track_name = c.track_name and e.race_date = c.race_date and e.race_number = c.race_number
where c.race_date < date '2026-01-01' - interval 1 day
  and not exists (select 1 from r where r.track_name = c.track_name and r.race_date = c.race_date
                                    and r.race_number = c.race_number)
group by c.track_name, c.race_date, c.race_number
""")
