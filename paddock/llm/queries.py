"""Corpus jobs over a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import in_fold
from paddock.llm.conversations import repair_conversations
from paddock.llm.decontamination import find_leaks
from paddock.llm.exact_dedup import exact_duplicates
from paddock.llm.importance import importance_ranks
from paddock.llm.language import identify_languages, learn_languages
from paddock.llm.licence_scan import scan_licences
from paddock.llm.mixing import mix_sources
from paddock.llm.near_dedup import near_duplicates
from paddock.llm.personal_data import RULES, all_spans, count_kind, find_personal_data
from paddock.llm.quality import learn_quality, score_quality, with_statistics
from paddock.llm.secret_scan import BASE_RULES, find_secrets
from paddock.llm.storage import written
from paddock.llm.text import span_list
from paddock.llm.toxicity import score_severity, train_severity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of every group of equal texts: the one with the largest id."""
    return exact_duplicates(_table(spark, root, "documents"), keep="largest")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take of each document so that the sources meet their weights."""
    return mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and those that it states in a line of its own."""
    return scan_licences(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the rules' spans, and all spans."""
    spans = find_personal_data(_table(spark, root, "documents"))
    return spans.select("doc_id", *[count_kind(F.col("rules"), k).alias(f"n_{k}") for k in RULES],
                        F.sha2(span_list(F.col("rules")), 256).alias("base_sha256"),
                        all_spans(F.col("rules"), F.col("added")).alias("spans"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the base rules' spans, and all spans."""
    spans = find_secrets(_table(spark, root, "documents"))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return spans.select("doc_id", *[count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = train_severity(docs, _table(spark, root, "labels"))
    return score_severity(docs, model, keep_text=False)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, learned without a fifth of them."""
    docs = _table(spark, root, "documents")
    model = learn_languages(docs.where(~in_fold(5, 0)))
    docs = docs.select("doc_id", in_fold(5, 0).alias("held_out"), "text")
    return identify_languages(docs, model, keep_text=False)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 per cent or more."""
    return near_duplicates(_table(spark, root, "documents"), percent=85)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item: one row for each document and item."""
    found = find_leaks(_table(spark, root, "documents").select("doc_id", "text"),
                       _table(spark, root, "benchmark"), keep_text=False)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def target_draw(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles the benchmark, and the twentieth drawn by that."""
    return importance_ranks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learned without a third of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", in_fold(3, 1).alias("held_out"), "text")
    rows = written(with_statistics(docs), "text-statistics")
    model = learn_quality(rows.where("not held_out"), _table(spark, root, "labels"))
    return score_quality(rows, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversation_audits(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What each conversation of `ids` (conv_id) needs to be in order, and a digest of the outcome.

    Conversations without turns have nothing wrong and an empty outcome.
    """
    report, repaired = repair_conversations(turns)
    line = F.struct("place", F.concat_ws(":", "role", "text").alias("line"))
    outcome = repaired.groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(
        F.sort_array(F.collect_list(line)), lambda x: x["line"]), "\n"), 256).alias("sha256"))
    ids, report, outcome = (t.withColumnRenamed("conv_id", name) for t, name in (
        (ids.select("conv_id").distinct(), "conv_id"), (report, "of"), (outcome, "whose")))
    found = (ids.join(report, F.col("conv_id").eqNullSafe(F.col("of")), "left")
             .join(outcome, F.col("conv_id").eqNullSafe(F.col("whose")), "left"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
