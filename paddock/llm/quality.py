"""Quality of documents from statistics of their text, by kernel ridge regression.

A few dozen statistics describe a text.  Random Fourier features turn them into a space
where a linear fit approximates one with a Gaussian kernel.  Each task sums the normal
equations of its own rows, so the fit takes any number of labels.  Isotonic regression
on rows that the fit did not see turns its values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import with_text_columns
from paddock.llm.words import text_bytes, words

FEATURES = 256

# Fitted values are calibrated on a grid of this many steps a unit, from -1 to 2.
GRID = 1000

# Kinds of bytes whose shares of a text are statistics.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\v", b"\n", b".", b",",
          b"!", b"?", b":;", b"'\"-()", b"|", b"#$%&*@^~+=_", b"<>[]{}/\\`"]
_KIND = np.full(256, len(_KINDS) + 1, dtype=np.int64)       # other control characters
_KIND[128:] = len(_KINDS)
for _number, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _number
N_KINDS = len(_KINDS) + 2
N_STATISTICS = N_KINDS + 7


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; those of null and empty texts are all 0."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    rows = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(rows * N_KINDS + _KIND[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    result = np.zeros((n, N_STATISTICS))
    result[:, :N_KINDS] = np.sqrt(kinds / np.maximum(sizes, 1)[:, None])     # small shares count too
    result[:, N_KINDS] = np.log1p(sizes)
    for part in words(texts):
        count = np.diff(part.rows)
        own = np.repeat(np.arange(len(count)), count)
        size, hashes = part.ends - part.starts, part.hashes()
        order = np.lexsort((hashes, own))
        fresh = np.ones(len(own), dtype=bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (own[order][1:] != own[order][:-1])
        repeated = np.zeros(len(own), dtype=bool)
        repeated[1:] = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])

        def mean(values, by=own):
            return np.bincount(by, values, len(count)) / np.maximum(count, 1)

        length = mean(size)
        at = slice(part.first_row, part.first_row + len(count))
        result[at, N_KINDS + 1:] = np.stack([
            np.log1p(count), np.log1p(length), np.sqrt(np.maximum(mean(size.astype(float) ** 2) - length ** 2, 0)) / 8,
            mean(fresh, own[order]), np.sqrt(mean(repeated)), mean(size == 1)], axis=1)
    return result


def with_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with `statistics` (an array of numbers) in place of `text`."""
    kind = pa.list_(pa.float64())
    return with_text_columns(docs, {"statistics": kind}, lambda texts: {
        "statistics": pa.FixedSizeListArray.from_arrays(
            pa.array(text_statistics(texts).ravel()), N_STATISTICS).cast(kind)}, keep_text=False)


@dataclass
class QualityModel:
    centre: np.ndarray       # mean and spread of each statistic
    spread: np.ndarray
    weights: np.ndarray      # of the random features, the constant last
    values: np.ndarray       # ascending fitted values and what they mean as probabilities
    chances: np.ndarray
    seed: int = 7

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random features whose products approximate a Gaussian kernel as wide as typical distances."""
        draw = np.random.default_rng(self.seed)
        waves = draw.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.centre) / self.spread, -10, 10)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ waves + shifts), np.ones((len(statistics), 1))])

    def fitted(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(statistics), self.values, self.chances)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def _summed(rows: DataFrame, shape: tuple[int, int], sums) -> np.ndarray:
    """The sum of the matrices that `sums` makes of all batches; each task adds up its own."""
    def run(batches):
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += sums(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "value"])

    found = rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape[0] * shape[1])
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)


def isotonic(values: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing chances closest to the shares good / count of ascending values."""
    blocks: list[list[float]] = []
    for g, n in zip(good, count):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([g / n for g, n, _ in blocks], [int(size) for *_, size in blocks])


def learn_quality(rows: DataFrame, labels: DataFrame, ridge: float = 1e-4) -> QualityModel:
    """Fit a model on `rows` (doc_id, statistics) that `labels` (doc_id, quality: 0 or 1) covers.

    All labels count; a fifth of them, told by a hash of doc_id, only calibrate.  Null
    labels are left out, and of several labels of a document the largest counts.
    Without any label the model gives every text a chance of 0.5.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).cast("double").alias("good"))
    rows = rows.select("doc_id", "statistics").join(labels, "doc_id").select(
        "statistics", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates"))

    def moments(batch):
        own = _matrix(batch)
        return np.stack([np.ones(N_STATISTICS) * len(own), own.sum(axis=0), (own ** 2).sum(axis=0)])

    n, total, squares = _summed(rows, (3, N_STATISTICS), moments)
    n = np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))
    model = QualityModel(total / n, np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def equations(batch):
        own = model.features(_matrix(batch))
        return own.T @ np.column_stack([own, batch.column("good").to_numpy()])

    sums = _summed(rows.where("not calibrates"), (FEATURES + 1, FEATURES + 2), equations)
    if not sums[-1, -2]:
        return model
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * sums[-1, -2] * np.eye(FEATURES + 1), sums[:, -1])

    def grid(batch):
        at = np.rint((model.fitted(_matrix(batch)) + 1) * GRID).astype(np.int64)
        good = batch.column("good").to_numpy()
        return np.stack([np.bincount(at, good, 3 * GRID + 1), np.bincount(at, minlength=3 * GRID + 1)])

    good, count = _summed(rows.where("calibrates"), (2, 3 * GRID + 1), grid)
    seen = np.flatnonzero(count)
    if len(seen):
        model.values, model.chances = seen / GRID - 1, isotonic(seen, good[seen], count[seen])
    else:
        model.values, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """`rows` with `score`, the chance that a text is good, in place of `statistics`.

    Null and empty texts are scored like any other, by their statistics.  A column that
    already bears the name is replaced.
    """
    rows = rows.drop("score")
    kept = rows.drop("statistics")
    names = kept.columns

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(model.chance(_matrix(batch)))],
                                             names=[*names, "score"])

    return rows.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
