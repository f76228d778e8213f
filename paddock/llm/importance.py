"""Resampling of a corpus towards a target corpus by importance weights.

Both corpora are seen as bags of hashed runs of one to three words.  What a document's
features occur more often in the target than in the corpus gives its weight, and a
seeded draw favours high weights.

Lines repeat far more than documents do, so the corpus is counted by segments: texts
are cut at newlines, the features of each distinct line are found once and multiplied
by how often the line occurs, and runs of words that cross a newline are added.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import with_text_columns
from paddock.llm.storage import written
from paddock.llm.words import chunks, text_bytes

BUCKETS = 10_000
LONGEST_RUN = 3

# Words are taken in blocks of this many, which bounds memory for very long texts.
BLOCK_WORDS = 1 << 18

_ALL_ONES = np.uint32(0xFFFFFFFF)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, letters and every byte of a character beyond ASCII make words.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_steps() -> np.ndarray:
    """What a CRC-32 register becomes after a byte, by the register's last byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0))
    return steps


_STEPS = _crc_steps()
_SHORT = 64


def _zero_runs() -> np.ndarray:
    """Registers after 0 to `_SHORT` zero bytes, for each value of each of their four bytes."""
    table = np.empty((_SHORT + 1, 4, 256), dtype=np.uint32)
    table[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(_SHORT):
        table[n + 1] = _STEPS[table[n] & 255] ^ (table[n] >> np.uint32(8))
    return table.reshape(-1)


_ZEROS = _zero_runs()


def _after_zeros(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after so many zero bytes more, which is linear in the register."""
    while True:
        at = np.minimum(lengths, _SHORT) * 1024
        registers = (_ZEROS[at + (registers & 255)] ^ _ZEROS[at + 256 + ((registers >> np.uint32(8)) & 255)]
                     ^ _ZEROS[at + 512 + ((registers >> np.uint32(16)) & 255)]
                     ^ _ZEROS[at + 768 + (registers >> np.uint32(24))])
        if not len(lengths) or lengths.max() <= _SHORT:
            return registers
        lengths = np.maximum(lengths - _SHORT, 0)


def _word_registers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 register after each word, begun at zero."""
    registers = np.zeros(len(starts), dtype=np.uint32)
    for i in np.flatnonzero(lengths > _SHORT):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        registers[i] = zlib.crc32(word, 0xFFFFFFFF) ^ 0xFFFFFFFF
    open_words = np.flatnonzero(lengths <= _SHORT)
    for k in range(_SHORT):
        open_words = open_words[lengths[open_words] > k]
        if not len(open_words):
            break
        own = registers[open_words]
        registers[open_words] = _STEPS[(own ^ data[starts[open_words] + k]) & 255] ^ (own >> np.uint32(8))
    return registers


def word_runs(texts: pa.Array, crossing: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of each text, some words at a time: row numbers and buckets, side by side.

    Features are all runs of up to three words, joined by one space; the bucket is the
    run's CRC-32 modulo `BUCKETS`.  With `crossing`, only runs that span a newline are given.
    """
    # A newline after each text keeps its last word apart from the next text.
    data, offsets = text_bytes(pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())))
    data = _LOWER[data]
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.searchsorted(np.flatnonzero(data == 10), starts) if crossing else rows
    for first in range(0, len(starts), BLOCK_WORDS):
        block = slice(first, first + BLOCK_WORDS + LONGEST_RUN - 1)
        yield from _runs_of(data, starts[block], lengths[block], rows[block], lines[block], crossing)


def _runs_of(data, starts, lengths, rows, lines, crossing):
    begins = min(len(starts), BLOCK_WORDS)
    wanted = []
    for size in range(1, LONGEST_RUN + 1):
        last = np.arange(min(begins, len(starts) - size + 1)) + size - 1
        inside = rows[last] == rows[last - size + 1]
        if crossing:
            inside &= lines[last] != lines[last - size + 1]
        wanted.append(np.flatnonzero(inside))
    if crossing:    # only words next to a newline matter
        near = np.unique(np.concatenate([at + k for size, at in enumerate(wanted, 1) for k in range(size)]))
    else:
        near = np.arange(len(starts))
    own = np.zeros(len(starts), dtype=np.uint32)
    own[near] = _word_registers(data, starts[near], lengths[near])
    for size, at in enumerate(wanted, 1):
        if not len(at):
            continue
        state = _after_zeros(np.full(len(at), _ALL_ONES), lengths[at]) ^ own[at]
        for k in range(1, size):
            state = _STEPS[(state ^ np.uint32(32)) & 255] ^ (state >> np.uint32(8))
            state = _after_zeros(state, lengths[at + k]) ^ own[at + k]
        yield rows[at], ((state ^ _ALL_ONES) % np.uint32(BUCKETS)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts of `docs` fall into each bucket."""
    def count(crossing: bool):
        def run(batches):
            totals = np.zeros(BUCKETS, dtype=np.int64)
            for batch in batches:
                texts = batch.column(0)
                times = np.ones(len(texts)) if crossing else batch.column(1).to_numpy()
                sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
                for a, b in chunks(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])):
                    for rows, buckets in word_runs(texts[a:b], crossing):
                        totals += np.bincount(buckets, times[a:b][rows], BUCKETS).astype(np.int64)
            seen = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen])], names=["bucket", "n"])
        return run

    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    found = (lines.mapInArrow(count(crossing=False), "bucket long, n long")
             .unionByName(docs.where("contains(text, '\n')").select("text")
                          .mapInArrow(count(crossing=True), "bucket long, n long"))
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())      # one row for each bucket at most
    totals = np.zeros(BUCKETS, dtype=np.int64)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths each feature of a bucket raises the log-odds of the target."""
    ratio = ((target + 1.0) * (corpus.sum() + float(BUCKETS))) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _in_order(rows: DataFrame, *order) -> DataFrame:
    """`rows` with `place`, 1 for the first in this order; no task sorts more than a range of them."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows = written(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_at", 33)              # the number of the range; the rest counts its rows
    sizes = sorted_rows.groupBy(part.alias("_range")).count()
    before = sizes.select("_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    return (sorted_rows.withColumn("_range", part).join(F.broadcast(before), "_range")
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_at", "_range", "_before"))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """Weigh the rows of `docs` (doc_id, text) by likeness to `target` (text) and draw some.

    Returns one row per input row: doc_id, n_features, weight, score (the weight plus
    seeded Gumbel noise, so that the highest scores are a draw without replacement) and
    rank: 1, 2, 3... for the `percent` per cent of documents with the highest scores,
    smaller doc_id first among equals, null for all others.  Texts with fewer than
    `least_words` words are not drawn and do not count.  Null and empty texts have no
    features and weight 0.  Repeated rows are drawn one by one.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def compute(texts):
        features, weight = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for rows, buckets in word_runs(texts):
            features += np.bincount(rows, minlength=len(texts))
            weight += np.bincount(rows, gains[buckets], len(texts))
        return {"n_features": features, "weight": weight.astype(np.int64)}

    draw = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scores = with_text_columns(docs.select("doc_id", "text"), {"n_features": pa.int64(), "weight": pa.int64()},
                               compute, keep_text=False)
    scores = written(scores.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "importance")
    # n words have 3 * n - 3 features from two words on.
    long_enough = F.col("n_features") >= (3 * least_words - 3 if least_words > 1 else least_words)
    drawn = scores.where(long_enough).count() * percent // 100
    places = _in_order(scores.where(long_enough), F.desc("score"), F.asc("doc_id"))
    return places.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
                         ).unionByName(scores.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The documents that `importance_ranks` draws, with all their columns.

    Rows that share a doc_id are drawn together.
    """
    drawn = importance_ranks(docs, target, percent, seed=seed).where("rank is not null").select(F.col("doc_id").alias("_drawn_id"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn_id")), "left_semi")
