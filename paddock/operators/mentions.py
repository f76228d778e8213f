"""Which known names a text mentions.

A text is cut into words and the gaps between them.  Every stretch of as many
words as some name has is looked up among the names in one equality join, so
neither the number of names nor that of texts is bounded by one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

WORD, GAP = r"[\p{L}\p{Nd}]+", r"[^\p{L}\p{Nd}]*"


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _stretches(pieces: Column, lengths: list[int]) -> Column:
    """All stretches of `lengths` words: their place, wording and the gaps around them.

    `pieces` are words and gaps in turn; `at` numbers both from 1.
    """
    first = F.when(F.get(pieces, F.lit(0)).rlike(WORD), 1).otherwise(2)

    def stretch(at, words):
        after = at + 2 * words - 1
        # Null where fewer words are left.  `slice` would copy the whole text each time.
        core = F.concat(*[F.get(pieces, at + k) for k in range(-1, 2 * words - 2)])
        return F.struct(at.alias("at"), after.alias("after_at"), (after == F.size(pieces)).alias("gap_ends_text"),
                        core.alias("core"), F.get(pieces, at - 2).alias("before"),
                        F.get(pieces, after - 1).alias("after"))

    return F.flatten(F.transform(F.sequence(first, F.size(pieces), F.lit(2)),
                                 lambda at: F.array(*[stretch(at, n) for n in lengths])))


def name_mentions(texts: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """How often each text (`key`, content) mentions each of the `names` (kind, name).

    A name counts where no letter or digit stands directly before or after it; places
    that overlap an earlier one of the same name don't count.  Case and the kind and
    length of white space don't matter; `name` is returned in lower case.  Names without
    a letter, texts without content and pairs without a mention give no row.
    """
    names = names.select("kind", _plain(F.col("name")).alias("name")).where(F.col("name").rlike(r"\p{L}")).distinct()
    names = stored(names.select(
        "kind", "name", F.regexp_extract("name", f"^{GAP}", 0).alias("lead"),
        F.regexp_extract("name", f"{GAP}$", 0).alias("tail"),
        F.regexp_extract("name", f"(?s)^{GAP}(.*?){GAP}$", 1).alias("core"),
        F.size(F.regexp_extract_all("name", F.lit(WORD), 0)).alias("words")), "names")
    # One number for each length that names have.
    lengths = sorted(r.words for r in names.select("words").distinct().collect())
    if not lengths:
        lengths = [1]
    pieces = F.regexp_extract_all(_plain(F.col("content")), F.lit(f"{WORD}|[^\\p{{L}}\\p{{Nd}}]+"), 0)
    texts = texts.where(F.col("content").rlike(WORD)).select(key, pieces.alias("pieces"))
    places = texts.select(key, F.inline(_stretches(F.col("pieces"), lengths)))

    lead, tail, before, after = (F.length(c) for c in ("lead", "tail", "before", "after"))
    starts = (lead == 0) | (F.endswith("before", "lead") & ((before > lead) | (F.col("at") == 2)))
    ends = (tail == 0) | (F.startswith("after", "tail") & ((after > tail) | F.col("gap_ends_text")))
    # A place within a gap is a fraction, equal for a name that ends and one that starts there.
    start = F.when(lead == 0, F.col("at")).otherwise(F.col("at") - 1 + (before - lead) / before)
    end = F.when(tail == 0, F.col("after_at")).otherwise(F.col("after_at") + tail / after)
    found = places.join(names, "core").where(starts & ends).select(
        key, "kind", "name", F.struct(start.cast("double").alias("start"), end.cast("double").alias("end")).alias("place"))
    count = F.aggregate(
        F.array_sort(F.collect_list("place")),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("end")),
        lambda seen, p: F.when(p["start"] >= seen["end"],
                               F.struct((seen["n"] + 1).alias("n"), p["end"].alias("end"))).otherwise(seen),
        lambda seen: seen["n"])
    return found.groupBy(key, "kind", "name").agg(count.alias("mentions"))
