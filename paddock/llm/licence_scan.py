"""Licences found by looking up canonical digests of texts among known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.licence_texts import EQUIVALENT_SPELLINGS, LICENCE_TEXTS

# A line that states a copyright, and no sentence that merely wraps before the word.  A holder's
# name is told by a year at the line's end or by its capital letter.
_NO_NAME = r"(?!(?i:licen[cs]e|notice|holder|owner|law|act|treat|office|statement|interest|and|or)[a-z]*\b)"
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright[\x20\t:]*(?:\(c\)|©|&copy;|[0-9]{4}|[<\[{])|\(c\)[\x20\t]*[0-9]{4}|©"
                  r"|all rights reserved[^\p{L}\n]*$|copyright[\x20\t]+" + _NO_NAME + r"[^\n]{1,100}[\x20\t,][0-9]{4}[^\p{L}\n]*$)"
                  r"|Copyright[\x20\t]+" + _NO_NAME + r"\p{Lu}).*$")
# A short sentence that names a licence: what is licensed, and how, does not count.
NOTICE = (r"^(?:(?:(?:this|the|all) (?:\w+ ){1,4}?(?:is|are) )?(?:made )?"
          r"(?:licensed|released|distributed|published|provided|available|shared) under"
          r"(?: terms of| the terms of| the terms and conditions of)?|spdx license identifier|license)(?: an?| the)? "
          r"(.{1,100}?)(?: or later| or newer| or (?:at your option )?any later version| only| http .{1,100})?$")


def canonical_lines(text: Column) -> Column:
    """The lines of a text that carry words, in the form in which licences are compared.

    Case, punctuation and spacing do not count, equivalent spellings become one,
    and lines that only state a copyright are left out.
    """
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    for other, usual in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def _key(text: Column) -> Column:
    """What known texts and the parts of documents are looked up by."""
    return F.sha2(F.regexp_replace(text, NOTICE, "under $1"), 256)


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """Name the licence of each row of `docs` (doc_id, text).

    Returns one row per input row: doc_id, text_digest (SHA-256 of the canonical
    text, hex), license_id (the licence whose text the whole document is, or
    null) and notices (sorted identifiers of licences whose text is a whole line
    of it, or which such a line names as its terms).  `known` lists identifiers and texts; of equal texts the smallest
    identifier counts.  Null and empty texts have
    no licence.  Other columns of `docs` are ignored.
    """
    texts = docs.sparkSession.createDataFrame(known, "license_id string, text string")
    texts = texts.select("license_id", canonical_lines(F.col("text")).alias("lines"))
    # One short row per entry of the caller's list, so it can go to every executor.
    digests = F.broadcast(texts.groupBy(_key(F.array_join("lines", " ")).alias("digest"))
                          .agg(F.min("license_id").alias("license_id")))
    parts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        canonical_lines(F.col("text")).alias("lines"))
    parts = parts.select("doc_id", "row", digest(F.col("lines")).alias("text_digest"), "lines")
    parts = parts.select("doc_id", "row", "text_digest", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _key(F.array_join("lines", " ")).alias("digest"))),
        F.transform(F.array_distinct("lines"), lambda line: F.struct(
            F.lit(False).alias("whole"), _key(line).alias("digest"))))).alias("part"))
    parts = parts.select("doc_id", "row", "text_digest", "part.*").join(digests, "digest", "left")
    # All parts of a row are in one partition, so they are combined before the shuffle.
    return (parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_digest").alias("text_digest"),
        F.max(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"))
        .drop("row"))
