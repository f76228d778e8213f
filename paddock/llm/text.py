"""Column rules that several corpus jobs share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; every other letter stays as it is, and null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def found(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def match_spans(text: Column, pattern: str, matches: Column) -> Column:
    """Where `matches` (see `found`) lie: an array of (start, end, found).

    Positions count code points from 0; `end` is exclusive.  The pattern must not
    match an empty string.  Texts without a match are not split.
    """
    empty = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    state = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        return F.struct(
            F.coalesce(end, start).cast("bigint").alias("at"),
            F.when(part["found"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(
                F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"),
                         part["found"].alias("found"))))).alias("spans"))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, state, step)["spans"]).otherwise(empty)


def span_list(spans: Column) -> Column:
    """Spans (kind, start, end) in their order as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
