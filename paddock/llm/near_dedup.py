"""Near-duplicate texts by SuperMinHash, banding, verification and union-find.

Texts with equal shingle sets count once.  Signatures put similar texts into
common bands; what shares a band forms clusters, and in these full shingle sets are
compared, in blocks of bounded size.  Each block of a large cluster first gets the same
few leaders, which link most of its texts to one group; that group's texts then meet
all others, but not each other again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import with_text_columns
from paddock.llm.graph import connected, smallest_roots
from paddock.llm.storage import written
from paddock.llm.words import mix, shingles, words

# Texts that are just similar enough share no band with at most this chance.
MISSED = 4e-5
MOST_BANDS = 64

# A task compares two blocks of a cluster, each with about so many texts and shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 400, 2_000_000

# About so many texts of a large cluster, drawn by a hash, are compared with all others first.
LEADERS = 16

# Texts outside all clusters are told by a bit map of this many 64-bit words, at most
# a few megabytes at any corpus size, before any text is shuffled.
BIT_MAP_WORDS = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, and values in each, find texts of at least this similarity.

    Bands are as long as `MOST_BANDS` of them allow, since long ones bring fewer
    dissimilar texts together.  Both numbers are powers of two.
    """
    for size in (8, 4, 2, 1):
        alike = (min(percent, 99) / 100) ** size
        bands = 1 << math.ceil(math.log2(math.log(MISSED) / math.log1p(-alike)))
        if bands <= MOST_BANDS:
            break
    return bands, size


def signature(elements: np.ndarray, length: int = 256) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes; its length is a power of two.

    Each element visits all bins in an order of its own and leaves in its k-th bin
    a value between k and k + 1; bins keep their smallest value.  Once every bin is
    taken, later visits cannot change any, so the walk ends.
    """
    bins = np.full(length, np.iinfo(np.uint64).max, dtype=np.uint64)
    first = mix(elements ^ _ODD)
    step = (first >> np.uint64(32)) | np.uint64(1)    # odd, so it passes through all bins
    at, width = 0, max(1, 4 * length // len(elements))
    while at < length:
        ranks = np.arange(at, min(at + width, length), dtype=np.uint64)[:, None]
        places = ((first + ranks * step) % np.uint64(length)).astype(np.int64)
        values = (ranks << np.uint64(54)) | (mix(elements + (ranks + np.uint64(1)) * _ODD) >> np.uint64(10))
        np.minimum.at(bins, places.ravel(), values.ravel())
        at += len(ranks)
        if bins.max() < np.uint64(at) << np.uint64(54):
            break
    return bins


def band_keys(bins: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in bins.reshape(bands, -1).T:
        keys = mix(keys * _ODD + column)
    return keys.view(np.int64)


def text_shingles(texts: pa.Array) -> list[np.ndarray]:
    sets = []
    for part in words(texts):
        hashes = part.hashes()
        sets += [shingles(hashes[a:b]) for a, b in zip(part.rows, part.rows[1:])]
    return sets


def set_digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


_PROFILE = {"n_shingles": pa.int64(), "set_id": pa.binary(), "bands": pa.list_(pa.int64())}


def _profile(percent: int) -> Callable[[pa.Array], dict[str, list]]:
    bands, size = band_shape(percent)

    def compute(texts: pa.Array) -> dict[str, list]:
        sets = text_shingles(texts)
        return {"n_shingles": [len(s) for s in sets], "set_id": [set_digest(s) for s in sets],
                "bands": [band_keys(signature(s, bands * size), bands) if len(s) else [] for s in sets]}
    return compute


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that a chain of links connects it with.

    Two sets are linked if their intersection has at least `percent` per cent of
    their union.  Shared elements are counted for all pairs by matrix products.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        common += member @ member.T
    size = np.array([len(s) for s in sets])
    common = common.astype(np.int64)
    left, right = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))
    groups = np.arange(len(sets))
    nodes, roots = smallest_roots(left, right)
    groups[nodes] = roots
    return groups


def _may_be_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `ids` (first_id), and perhaps some others."""
    def place(name):
        return (F.pmod(F.xxhash64(name), F.lit(BIT_MAP_WORDS)).alias("word"),
                F.call_function("shiftleft", F.lit(1).cast("long"),
                                F.pmod(F.xxhash64(F.lit(1), name), F.lit(64)).cast("int")).alias("bit"))

    bits = ids.select(*place("first_id")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return (docs.select("*", *place("doc_id")).join(F.broadcast(bits), "word")
            .where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*docs.columns))


def _blocks() -> Column:
    """How many blocks a number of texts fills."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")


def _first_blocks(members: DataFrame) -> DataFrame:
    """Each text of a cluster in one block, and its leaders in all."""
    sizes = members.groupBy("root").agg(_blocks().alias("blocks"), F.count("*").alias("texts"))
    # Where texts are so long that few fill a block, no more than these lead.
    leaders = F.least(F.lit(LEADERS), F.ceil(F.col("texts") / F.col("blocks")))
    leads = F.pmod(F.xxhash64(F.lit(1), "first_id"), F.col("texts")) < leaders
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    block = F.explode(F.when(leads, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)))
    return (members.join(sizes, "root").select("first_id", "set_id", "root", block.alias("low"))
            .withColumn("high", F.col("low")))


def _other_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Block pairs for the texts of large clusters that may have links not yet found.

    `groups` (node, root) says what the first blocks have linked.  The texts of a cluster's
    largest group are connected already, so only the others are compared with all texts.
    """
    large = members.groupBy("root").agg(_blocks().alias("blocks")).where("blocks > 1").select("root")
    groups = groups.withColumnRenamed("root", "group_id")
    texts = (members.join(large, "root").join(groups, F.col("first_id") == F.col("node"), "left")
             .withColumn("group_id", F.coalesce("group_id", "first_id")))
    parts = texts.groupBy("root", "group_id").agg(F.count("*").alias("texts"))
    largest = parts.groupBy("root").agg(F.max(F.struct("texts", "group_id"))["group_id"].alias("largest"))
    texts = texts.join(largest, "root").withColumn("linked", F.col("group_id") == F.col("largest"))
    sizes = texts.groupBy("root", "linked").agg(_blocks().alias("blocks")).groupBy("root").agg(
        F.coalesce(F.sum(F.when(~F.col("linked"), F.col("blocks"))), F.lit(0)).cast("int").alias("others"),
        F.sum("blocks").cast("int").alias("blocks")).where("others > 0")
    # Blocks of other texts come first and meet all blocks; those of the largest group meet only these.
    own = F.when(F.col("linked"), F.col("others") + F.pmod(F.xxhash64("first_id"), F.col("blocks") - F.col("others"))
                 ).otherwise(F.pmod(F.xxhash64("first_id"), F.col("others"))).cast("int")
    met = F.sequence(F.lit(0), F.when(F.col("linked"), F.col("others")).otherwise(F.col("blocks")) - 1)
    return (texts.join(sizes, "root").withColumn("own", own).withColumn("other", F.explode(met))
            .select("first_id", "set_id", "root", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) by similar text.

    Texts are sets of five-word shingles (a shorter text is one shingle of all its
    words), linked when their intersection is at least `percent` per cent of their union.
    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to, its own included) and kept (whether that is its own).
    Null texts and texts without words have no shingles and are linked with nothing.
    A row without a doc_id joins the group of rows with equal shingles, if any, and
    is kept if there is none.  Repeated rows of a kept doc_id are all kept.  Other
    columns of `docs` are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = written(with_text_columns(docs, _PROFILE, _profile(percent), keep_text=False), "signatures")
    sets = written(rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        "shingle-sets")

    in_bands = sets.select("first_id", F.explode("bands").alias("band"))
    hubs = in_bands.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    clusters = connected(in_bands.join(hubs, "band").where("first_id <> hub").select("first_id", "hub"))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = written(clusters.join(sets.select("first_id", "set_id", "n"), F.col("node") == F.col("first_id"))
                      .select("root", "first_id", "set_id", "n"), "clusters")
    def compare(group: pa.Table) -> pa.Table:
        found = text_shingles(group["text"])
        # Other rows may bear the same doc_id; those of another text are left out.
        wanted = {}
        for first_id, set_id, own in zip(group["first_id"].to_pylist(), group["set_id"].to_pylist(), found):
            if len(own) and set_digest(own) == set_id:
                wanted[first_id] = own
        ids = np.array(sorted(wanted), dtype=np.int64)
        roots = ids[linked_groups([wanted[i] for i in ids.tolist()], percent)] if len(ids) > 1 else ids
        return pa.table({"node": ids[roots != ids], "root": roots[roots != ids]})

    def compared(placed: DataFrame) -> DataFrame:
        """Links within each block pair (root, low, high) of the texts placed there."""
        texts = _may_be_in(docs, placed.select("first_id"))
        return (placed.join(texts, F.col("first_id") == F.col("doc_id")).drop("doc_id")
                .groupBy("root", "low", "high").applyInArrow(compare, "node long, root long"))

    links = written(compared(_first_blocks(members)), "first-links")
    links = links.unionByName(compared(written(_other_blocks(members, connected(links)), "other-blocks")))
    groups = connected(links).withColumnRenamed("root", "component_id")
    grouped = sets.select("set_id", "first_id").join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("group_id"))
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("group_id")), F.col("doc_id"))
    return rows.drop("bands").join(grouped, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` without all but the first document of each group of similar texts.

    Rows that share a doc_id stay or go together; they stay if one of them does.
    """
    stays = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(stays, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
