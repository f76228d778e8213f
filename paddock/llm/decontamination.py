"""Benchmark items in documents, found by greedy string tiling.

Documents that share a run of words with an item are tiled against it: the longest
common run that is still free in both is marked, again and again, and an item
counts as leaked if the tiles cover enough of it, in whatever order they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import with_text_columns
from paddock.llm.words import mix, words

# The benchmark is taken in blocks of about this many bytes, each sent to all tasks.
BLOCK_BYTES = 16 << 20

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


class RunningHash:
    """Karp-Rabin hashes of all runs of a text's words, of any length."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes) + 1, _BASE, dtype=np.uint64)
        inverse = np.full(len(hashes) + 1, _INVERSE, dtype=np.uint64)
        powers[0] = inverse[0] = 1
        self._inverse = np.multiply.accumulate(inverse)
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(
            hashes * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)])

    def runs(self, length: int) -> np.ndarray:
        """The hash of the run of `length` words at each position."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:-length]) * self._inverse[:n])


def _free_runs(taken: np.ndarray, length: int) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(taken)])
    return np.flatnonzero(sums[length:] == sums[:-length])


def tile(document: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two lists of word hashes.

    Returns tiles of at least `least` words as (start in document, start in item,
    length), longest first.  Of equally long runs the first in the item, then in the
    document, is marked first.
    """
    texts = (RunningHash(document), RunningHash(item))
    taken = (np.zeros(len(document), dtype=bool), np.zeros(len(item), dtype=bool))

    def common(length: int):
        free = [_free_runs(t, length) for t in taken]
        found = [text.runs(length)[at] for text, at in zip(texts, free)]
        shared = np.isin(found[1], found[0])
        return free, found, shared if shared.any() else None

    tiles, most = [], min(len(document), len(item))
    while True:
        low, high = least - 1, most       # a common run of some length holds all shorter ones
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle)[2] is not None else (low, middle - 1)
        if low < least:
            return tiles
        most = low
        free, found, shared = common(low)
        order = np.argsort(found[0], kind="stable")
        keys, places = found[0][order], free[0][order]
        for at, key in zip(free[1][shared], found[1][shared]):
            if taken[1][at:at + low].any():
                continue
            for k in range(np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")):
                start = places[k]
                if not taken[0][start:start + low].any():
                    taken[0][start:start + low] = taken[1][at:at + low] = True
                    tiles.append((int(start), int(at), low))
                    break


def _item_hashes(texts: pa.Array) -> list[np.ndarray]:
    found = []
    for part in words(texts):
        hashes = part.hashes()
        found += [hashes[a:b] for a, b in zip(part.rows, part.rows[1:])]
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, least: int = 5,
               keep_text: bool = True) -> DataFrame:
    """`docs` with `leaks`: the items of `benchmark` (item_id, text) that each text contains.

    leaks is an array of (item_id, coverage, tiles) for items of which tiles of at
    least `least` words cover the given share; an item with fewer words must occur
    whole.  Items without words, and null and empty texts, have no leaks.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))
    names = [f"_leaks_{block}" for block in range(blocks)]
    found = docs
    for block, name in enumerate(names):
        table = (benchmark.where("text is not null").distinct()
                 .where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
                 .select(F.col("item_id").cast("long"), "text").toArrow())
        ids, items = table["item_id"].to_pylist(), _item_hashes(table["text"])
        found = with_text_columns(found, {name: kind}, _search(name, ids, items, coverage, least),
                                  keep_text or name != names[-1])
    return found.select(*[c for c in found.columns if c not in ("leaks", *names)], F.concat(*names).alias("leaks"))


def _telling_seeds(runs: list[np.ndarray], sizes: list[int], coverage: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of `width` words to look for in documents, sorted, and the item of each.

    Tiles that cover enough of an item hold some number of its runs at least.  So an item
    can do without its most common runs, one less than that number, and will still be
    found by another.  That way a phrase that many items share brings none of them up.
    """
    values, place, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    first, kept, owners = 0, [], []
    for item, (own, size) in enumerate(zip(runs, sizes)):
        covered = int(np.ceil(coverage * size - 1e-9))
        held = max(1, covered - (width - 1) * (covered // width))
        order = np.argsort(count[place[first:first + len(own)]], kind="stable")
        kept.append(own[order[:max(1, len(own) - held + 1)]])
        owners.append(np.full(len(kept[-1]), item))
        first += len(own)
    keys, owners = np.concatenate(kept), np.concatenate(owners)
    order = np.argsort(keys, kind="stable")
    return keys[order], owners[order]


def _most_covered(runs: np.ndarray, found: np.ndarray, size: int, width: int) -> float:
    """The share of an item's words that lie in runs found in a document, which tiles can't exceed."""
    edges = np.zeros(size + 1, dtype=np.int64)
    at = np.flatnonzero(np.isin(runs, found))
    np.add.at(edges, at, 1)
    np.add.at(edges, at + width, -1)
    return (np.cumsum(edges[:-1]) > 0).mean()


def _search(name: str, ids: list[int], items: list[np.ndarray], coverage: float, least: int):
    # Seeds: runs of `least` words of every item, or the whole of a shorter one.
    widths = [min(least, len(item)) for item in items]
    runs = [RunningHash(item).runs(width) if width else item for item, width in zip(items, widths)]
    seeds = {}
    for width in sorted(set(widths) - {0}):
        own = [i for i, w in enumerate(widths) if w == width]
        keys, owners = _telling_seeds([runs[i] for i in own], [len(items[i]) for i in own], coverage, width)
        seeds[width] = keys, np.array(own)[owners]

    def compute(texts):
        leaks = [[] for _ in range(len(texts))]
        for part in words(texts):
            hashes = part.hashes()
            for width, (keys, owners) in seeds.items():
                inside = RunningHash(hashes).runs(width)
                hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, inside), len(keys) - 1)] == inside)
                rows = np.searchsorted(part.rows, hits, side="right") - 1
                whole = hits + width <= part.rows[rows + 1]
                for row in np.unique(rows[whole]).tolist():
                    first, last = part.rows[row], part.rows[row + 1]
                    own = inside[first:last - width + 1]
                    at = np.unique(inside[hits[whole & (rows == row)]])
                    likely = {int(i) for a, b in zip(np.searchsorted(keys, at), np.searchsorted(keys, at, side="right"))
                              for i in owners[a:b]}
                    for i in sorted(likely):
                        if _most_covered(runs[i], own, len(items[i]), width) < coverage:
                            continue
                        tiles = tile(hashes[first:last], items[i], width)
                        share = sum(t[2] for t in tiles) / len(items[i])
                        if share >= coverage:
                            leaks[part.first_row + row].append({"item_id": ids[i], "coverage": share, "tiles": len(tiles)})
        return {name: leaks}

    return compute
