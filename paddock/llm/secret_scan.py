"""Secrets, found through an inverted index of trigrams.

Each rule's regular expression is turned into literals that a match must hold,
and those into trigrams.  Posting lists of these trigrams are intersected to find
the documents that a rule has to search; rules without such literals search all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import found, match_spans
from paddock.llm.trigrams import literal_clauses, trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if `value_group` of it has `least` characters."""

    kind: str
    pattern: str
    least: int = 0
    value_group: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, value_group=1),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
# Documented formats of common services' keys.
KEY_FORMATS = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]


def trigram_postings(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """Posting lists of the `wanted` trigrams over lower-cased texts: trigram, doc_id."""
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    lists = F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(F.col("low"), t))
    return docs.select("doc_id", text.alias("low")).select("doc_id", F.explode(lists).alias("trigram"))


def candidate_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The indexed rules that may match each doc_id: doc_id and the array `rules`."""
    terms = [(r.kind, c, literal, t, len(trigrams(literal)))
             for r in rules for c, clause in enumerate(literal_clauses(r.pattern))
             for literal in clause for t in trigrams(literal)]
    clauses = [(r.kind, len(literal_clauses(r.pattern))) for r in rules]
    spark = docs.sparkSession
    # Both tables have a few rows for each rule.
    query = F.broadcast(spark.createDataFrame(
        terms, "kind string, clause int, literal string, trigram string, needed int"))
    sizes = F.broadcast(spark.createDataFrame(clauses, "kind string, clauses int"))
    postings = trigram_postings(docs, sorted({t[3] for t in terms}))
    whole = (postings.join(query, "trigram").groupBy("doc_id", "kind", "clause", "literal")
             .agg(F.count_distinct("trigram").alias("held"), F.first("needed").alias("needed"))
             .where("held = needed"))
    return (whole.groupBy("doc_id", "kind").agg(F.count_distinct("clause").alias("met"))
            .join(sizes, "kind").where("met = clauses")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("rules")))


def _counts(rule: Rule) -> Callable[[Column], Column]:
    value = lambda s: F.regexp_extract(s["found"], rule.pattern, rule.value_group)
    return lambda s: F.length(value(s)) >= rule.least if rule.value_group else F.length(s["found"]) >= rule.least


def _placed(rule: Rule, order: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                              F.lit(rule.kind).alias("kind"), s["end"].alias("end"))


def find_secrets(docs: DataFrame, rules: list[Rule] = BASE_RULES + KEY_FORMATS) -> DataFrame:
    """Find secrets in each row of `docs` (doc_id, text).

    Returns one row per input row: doc_id and secrets, an array of (start, order,
    kind, end) sorted by start and the rules' order; positions count code points,
    `end` is exclusive.  Each rule's matches are leftmost and do not overlap; those
    of different rules may.  Null and empty texts hold none.  Other columns of
    `docs` are ignored.
    """
    docs = docs.select("doc_id", "text")
    indexed = [r for r in rules if literal_clauses(r.pattern)]
    text, none = F.coalesce(F.col("text"), F.lit("")), F.array().cast("array<string>")
    if indexed:
        likely = candidate_rules(docs, indexed).withColumnRenamed("doc_id", "of")
        docs = docs.join(likely, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    hits = docs.select("doc_id", text.alias("text"), *[
        (F.when(F.array_contains("rules", r.kind), found(text, r.pattern)).otherwise(none)
         if r in indexed else found(text, r.pattern)).alias(f"hits_{i}") for i, r in enumerate(rules)])
    return hits.select("doc_id", F.array_sort(F.concat(*[F.transform(
        F.filter(match_spans(F.col("text"), r.pattern, F.col(f"hits_{i}")), _counts(r)), _placed(r, i))
        for i, r in enumerate(rules)])).alias("secrets"))
