"""Mixing sources to target weights by capped water-filling.

Sources share a number of words by weight.  A source whose share is above what
`max_epochs` passes over it give is clamped there, and the excess goes to the
others by weight until none is above its cap.  Each document is then repeated a
whole number of times, and seeded sampling spends the rest of the source's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import written
from paddock.llm.text import count_words

# Documents of a source are ordered by a seeded hash and summed by ranges of it
# first, so only the range in which the share runs out is summed row by row.
HASH_RANGES = 4096


def rank_sources(sizes: DataFrame) -> DataFrame:
    """The sources of `sizes` with their total size and rank by code point, null last.

    Sources are sorted in ranges over the cluster and ranked within each range.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.col("source").asc_nulls_last()
    ranges = written(totals.repartitionByRange(order)
                     .withColumn("range", F.spark_partition_id()), "source-ranges")
    before = ranges.groupBy("range").count().select(  # one row per range
        "range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    return ranges.join(before, "range").select(
        "source", "source_size",
        (F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1)
        .alias("rank"))


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add `target` to `sources` (source_size, weight): shares of `total` words.

    No target exceeds `max_epochs` times its source's size; if all are clamped,
    the shares add up to less than `total`.
    """
    cap, level = F.col("source_size") * float(max_epochs), 0.0
    while True:
        full = cap <= F.col("weight") * level
        capped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                     F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - (capped or 0.0)) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = raised


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Say how many words a mix takes from each row of `docs` (doc_id, text, source).

    Sources in code-point order (null last) get `weights` in turn and share
    `share` times all words.  Returns one row per input row: doc_id, source, size
    (words in the text, 0 for null), source_size, target (words the mix wants of
    the source) and taken (words it takes of this row, repeats counted).  A
    source's `taken` add up to its target, rounded down: all its documents are taken
    whole as often as the target allows, and a seeded order spends the rest, of
    which the last document gives only its opening words.  The same input and
    seed give the same result.  Other columns of `docs` are ignored.
    """
    sizes = written(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
                    .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")), "word-counts")
    ranked = rank_sources(sizes).withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.col("rank") % len(weights) + 1).cast("int")))
    ranked = written(ranked, "source-weights")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    sources = fill_targets(ranked, total, max_epochs).withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0)})
    sources = sources.withColumn(
        "rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))

    docs_in = sizes.withColumn("range", F.shiftrightunsigned("draw", 52))
    ranges = docs_in.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("before", F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range")) - F.col("range_size"))
    ranges = ranges.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    ranges = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"), "source_size",
                           "target", "epochs", "range_size", (F.col("rest") - F.col("before")).alias("left"))
    ranges = written(ranges, "source-hash-ranges")
    placed = docs_in.join(ranges, F.col("source").eqNullSafe(F.col("of"))
                          & (F.col("range") == F.col("at"))).drop("of", "at")
    edge = (F.col("left") > 0) & (F.col("left") < F.col("range_size"))
    earlier = F.sum("size").over(Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    inside = placed.where(edge).withColumn("part", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("left") - F.coalesce(earlier, F.lit(0)))))
    outside = placed.where(~edge).withColumn(
        "part", F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    return inside.unionByName(outside).select(
        "doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def repeat_mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` as often as `mix_sources` takes them, with `copy` counted from 1.

    No text is cut: the document at which a source's share runs out is taken whole
    once more if at least half of it is wanted, else not.  Rows that share a doc_id get
    the largest number of copies among them.
    """
    copies = (mix_sources(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("_mix_id"))
              .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_mix_copies")))
    own = docs.drop("copy").join(copies, F.col("doc_id").eqNullSafe(F.col("_mix_id"))).where("_mix_copies > 0")
    return own.select(*[c for c in docs.columns if c != "copy"],
                      F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("copy"))
