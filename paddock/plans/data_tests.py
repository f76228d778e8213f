"""The declared data-test suite and its runner.

The suite is data: (model, column, test kind, arguments).  The runner folds
all row-level tests of a table (not-null, accepted values, ranges,
expressions) into one aggregate over one scan, and runs key and reference
tests as one aggregation or anti join each.  The result has one row per
test with the number of failing rows; a test naming a column the table
lacks is reported as failed with a NULL count instead of aborting the run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import quality as Q
from paddock.operators.staging import ITEM_TYPES

log = logging.getLogger(__name__)

SURFACE_VALUES = ["Dirt", "Turf", "Synthetic", "All Weather", "Unknown"]


def _nn(model, *cols):
    return [(model, c, "not_null", None) for c in cols]


def _uq(model, *cols):
    return [(model, c, "unique", None) for c in cols]


def _rng(model, col, lo, hi):
    return [(model, col, "accepted_range", (lo, hi))]


def _rel(model, col, to, field):
    return [(model, col, "relationships", (to, field))]


def _expr(model, name, expression):
    return [(model, name, "expression_is_true", expression)]


# The declared suite, table by table.
SUITE = (
    _nn("raw_scraped_data", "id") + _uq("raw_scraped_data", "id")
    + _nn("raw_scraped_data", "spider_name", "source_url", "raw_data", "crawl_run_id",
          "data_hash") + _uq("raw_scraped_data", "data_hash")
    + _nn("raw_scraped_data", "item_type")
    + [("raw_scraped_data", "item_type", "accepted_values", ITEM_TYPES)]
    + _nn("raw_scraped_data", "created_at")
    + _nn("crawl_runs", "id") + _uq("crawl_runs", "id")
    + _nn("stg_race_entries", "id") + _uq("stg_race_entries", "id")
    + _nn("stg_race_entries", "track_name", "race_date", "horse_name")
    + _rng("stg_race_entries", "post_position", 1, 20)
    + _rng("stg_race_entries", "speed_figure", 0, 150)
    + _rng("stg_race_entries", "odds_decimal", 0, 100)
    + _nn("stg_race_cards", "track_name", "race_date", "race_number")
    + _rng("stg_race_cards", "race_number", 1, 15)
    + _rng("stg_race_cards", "distance_furlongs", 2, 20)
    + [("stg_race_cards", "surface_type", "accepted_values", SURFACE_VALUES)]
    + _nn("stg_race_results", "finish_position")
    + _rng("stg_race_results", "finish_position", 1, 20)
    + _rng("stg_race_results", "win_payout", 2, 1000)
    + _rng("stg_race_results", "place_payout", 2, 500)
    + _rng("stg_race_results", "show_payout", 2, 200)
    + _nn("stg_news", "id") + _uq("stg_news", "id") + _nn("stg_news", "title")
    + _nn("stg_race_payouts", "id") + _uq("stg_race_payouts", "id")
    + _nn("stg_race_payouts", "track_name", "race_date", "race_number")
    + _rng("stg_race_payouts", "race_number", 1, 15)
    + _rng("stg_race_payouts", "win_payout", 2, 10000)
    + _nn("stg_hrn_speed_results", "id") + _uq("stg_hrn_speed_results", "id")
    + _nn("stg_hrn_speed_results", "horse_name")
    + _rng("stg_hrn_speed_results", "hrn_speed_figure", 0, 150)
    + _rng("stg_hrn_speed_results", "power_ranking", 1, 500)
    + _nn("dim_tracks", "track_key") + _uq("dim_tracks", "track_key")
    + _nn("dim_tracks", "track_name") + _uq("dim_tracks", "track_name")
    + _nn("dim_horses", "horse_key") + _uq("dim_horses", "horse_key")
    + _nn("dim_horses", "horse_name")
    + _nn("dim_trainers", "trainer_key") + _uq("dim_trainers", "trainer_key")
    + _nn("dim_trainers", "trainer_name")
    + _nn("dim_jockeys", "jockey_key") + _uq("dim_jockeys", "jockey_key")
    + _nn("dim_jockeys", "jockey_name")
    + _nn("fct_races", "race_key") + _uq("fct_races", "race_key")
    + _nn("fct_races", "track_key") + _rel("fct_races", "track_key", "dim_tracks", "track_key")
    + _nn("fct_race_entries", "entry_key") + _uq("fct_race_entries", "entry_key")
    + _rel("fct_race_entries", "race_key", "fct_races", "race_key")
    + _rel("fct_race_entries", "horse_key", "dim_horses", "horse_key")
    + _nn("fct_race_results", "result_key") + _uq("fct_race_results", "result_key")
    + _rel("fct_race_results", "race_key", "fct_races", "race_key")
    + _rel("fct_race_results", "horse_key", "dim_horses", "horse_key")
    + _nn("fct_race_payouts", "payout_key") + _uq("fct_race_payouts", "payout_key")
    + _rel("fct_race_payouts", "race_key", "fct_races", "race_key")
    + _rel("fct_race_payouts", "track_key", "dim_tracks", "track_key")
    + _nn("fct_news", "news_key") + _uq("fct_news", "news_key") + _nn("fct_news", "title")
    + _nn("fct_horse_speed_figures", "speed_figure_key")
    + _uq("fct_horse_speed_figures", "speed_figure_key")
    + _rel("fct_horse_speed_figures", "horse_key", "dim_horses", "horse_key")
    + _expr("fct_news_with_sentiment", "word_count_non_negative", "word_count >= 0")
    + _expr("fct_news_with_sentiment", "basic_sentiment_valid_range",
            "basic_sentiment_score >= -1 AND basic_sentiment_score <= 1")
    + _expr("fct_news_with_sentiment", "racing_sentiment_valid_range",
            "racing_sentiment_score >= -1 AND racing_sentiment_score <= 1")
    + _expr("fct_news_with_sentiment", "text_quality_score_valid_range",
            "text_quality_score >= 0 AND text_quality_score <= 1")
    + _uq("fct_news_with_sentiment", "news_key") + _nn("fct_news_with_sentiment", "news_key")
    + _nn("fct_news_with_sentiment", "title")
    + _uq("fct_news_entities", "news_key") + _nn("fct_news_entities", "news_key")
)

# Foreign keys the relationship check reports orphans for: the race, horse,
# trainer and jockey keys of entries, the race and horse keys of results, the
# track key of races and the race key of payouts.
RELATIONSHIPS = [
    ("fct_race_entries", "race_key", "fct_races", "race_key"),
    ("fct_race_entries", "horse_key", "dim_horses", "horse_key"),
    ("fct_race_entries", "trainer_key", "dim_trainers", "trainer_key"),
    ("fct_race_entries", "jockey_key", "dim_jockeys", "jockey_key"),
    ("fct_race_results", "race_key", "fct_races", "race_key"),
    ("fct_race_results", "horse_key", "dim_horses", "horse_key"),
    ("fct_races", "track_key", "dim_tracks", "track_key"),
    ("fct_race_payouts", "race_key", "fct_races", "race_key"),
]


def test_name(model: str, column: str, kind: str, args) -> str:
    if kind == "expression_is_true":
        return f"{column}_{model}"
    if kind == "relationships":
        return f"relationships_{model}_{column}__{args[1]}__{args[0]}"
    return f"{kind}_{model}_{column}"


def _row_condition(kind: str, column: str, args):
    """Failing-row condition of a row-level test, or None for other kinds."""
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(args))
    if kind == "accepted_range":
        lo, hi = args
        return F.coalesce((c < lo) | (c > hi), F.lit(False))
    if kind == "expression_is_true":
        return ~F.coalesce(F.expr(args), F.lit(True))
    return None


def failing_rows(tables: dict, model: str, column: str, kind: str, args) -> DataFrame:
    """The rows (or values) that fail one test."""
    df = tables[model]
    cond = _row_condition(kind, column, args)
    if cond is not None:
        if kind == "accepted_values":
            return Q.accepted_values(df, column, args)
        return df.where(cond)
    if kind == "unique":
        return Q.unique(df, column)
    if kind == "relationships":
        to, field = args
        return Q.relationships(df, column, tables[to], field)
    raise ValueError(f"unknown test kind {kind}")


def _missing(df: DataFrame, column: str, kind: str, args) -> bool:
    if kind == "expression_is_true":
        try:
            df.select(F.expr(args))
            return False
        except Exception:
            return True
    return column not in df.columns


def run_suite(spark, tables: dict, suite=SUITE, extra: dict | None = None,
              failures_path: str | None = None) -> DataFrame:
    """Run the suite over `tables` (name -> DataFrame); one row per test.

    Every test is resolved first: tests naming an absent table or column are
    logged before any job runs and reported failed with a NULL count.  The
    failing rows of all tests form one table of (`test_name`, `detail`), where
    `detail` is the failing row (or value and count, or orphan key) as JSON.
    Each table is read at most twice, however many tests name it: row-level tests
    flag rows of one scan; key, accepted-value and reference tests take their
    values from another and share one aggregation.  When `failures_path` is given the
    failing rows are written there once, partitioned by test, and the counts
    are read back from that stored copy.  `extra` maps further test names to
    (model, DataFrame of failing rows).
    """
    known, missing, planned = [], [], []
    for model, column, kind, args in suite:
        name = test_name(model, column, kind, args)
        df = tables.get(model)
        if df is None or _missing(df, column, kind, args):
            missing.append((name, model))
        else:
            known.append((name, model))
            planned.append((name, model, column, kind, args))
    if missing:
        log.warning("data tests naming an absent table or column, reported as failed: %s",
                    ", ".join(name for name, _ in missing))
    by_model, by_value = {}, {}

    def count_values(model, name, column, counted, referenced=False):
        value = F.struct(F.lit(name).alias("test_name"), F.col(column).cast("string").alias("value"),
                         F.lit(referenced).alias("referenced"))
        by_value.setdefault(model, []).append(F.when(counted, value))

    for name, model, column, kind, args in planned:
        if kind in ("not_null", "accepted_range", "expression_is_true"):
            by_model.setdefault(model, []).append((name, _row_condition(kind, column, args)))
        elif kind == "accepted_values":
            count_values(model, name, column, _row_condition(kind, column, args))
        elif kind in ("unique", "relationships"):
            count_values(model, name, column, F.col(column).isNotNull())
            if kind == "relationships":
                to, field = args
                count_values(to, name, field, F.col(field).isNotNull(), referenced=True)
    parts = []
    for model, checks in by_model.items():
        df = tables[model]
        # Only rows failing some test are serialised.
        any_bad = F.lit(False)
        for _, cond in checks:
            any_bad = any_bad | cond
        names = F.array(*[F.when(cond, F.lit(n)) for n, cond in checks])
        parts.append(df.where(any_bad)
                     .select(F.explode(names).alias("test_name"),
                             F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("detail"))
                     .where(F.col("test_name").isNotNull()))
    if by_value:
        values = _union(tables[model].select(F.inline(F.array(*found))).where("test_name is not null")
                        for model, found in by_value.items())
        unique, orphan = [F.col("test_name").isin([name for name, _, _, k, _ in planned if k == kind])
                          for kind in ("unique", "relationships")]
        counts = values.groupBy("test_name", "value").agg(
            F.count_if(~F.col("referenced")).alias("n_records"), F.bool_or("referenced").alias("referenced"))
        failed = counts.where(~F.col("referenced") & (F.col("n_records") > F.when(unique, 1).otherwise(0))).select(
            "test_name", F.when(orphan, F.to_json(F.struct(F.col("value").alias("from_field"))))
            .otherwise(F.to_json(F.struct("value", "n_records"))).alias("detail"),
            F.when(orphan, F.col("n_records")).otherwise(1).alias("rows"))
        # Every orphan is a row of its own.  A key can have any number, so rows are made in blocks.
        blocks = failed.select("*", F.expr("explode(sequence(1L, rows, 10000L)) as first"))
        parts.append(blocks.select("test_name", "detail", F.expr(
            "explode(sequence(first, least(first + 9999, rows)))")).select("test_name", "detail"))
    for name, (model, rows) in (extra or {}).items():
        known.append((name, model))
        parts.append(rows.select(F.lit(name).alias("test_name"),
                                 F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
                                 .alias("detail")))
    failures = _union(parts) if parts else spark.createDataFrame(
        [], "test_name string, detail string")
    if failures_path:
        failures.write.mode("overwrite").partitionBy("test_name").parquet(failures_path)
        failures = spark.read.schema("detail string, test_name string").parquet(failures_path)
    counts = failures.groupBy("test_name").agg(F.count(F.lit(1)).alias("failures"))
    listing = spark.createDataFrame(known, "test_name string, model string")
    found = listing.join(counts, "test_name", "left").select(
        "test_name", "model", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    if missing:
        found = found.unionByName(spark.createDataFrame(
            [(n, m, None) for n, m in missing], "test_name string, model string, failures bigint"))
    return found.select("test_name", "model", "failures",
                        F.coalesce(F.col("failures") == 0, F.lit(False)).alias("passed"))


def _union(dfs):
    from paddock.operators.common import union_all
    return union_all(dfs)
