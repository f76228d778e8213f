"""Severity of toxic language by cumulative-link ordinal regression.

A document's severity score is the sum of the weights of its distinct words; one
set of weights serves all grades, and ordered thresholds on the score separate
them: P(grade > k) = 1 / (1 + exp(threshold_k - score)).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import with_text_columns
from paddock.llm.words import text_bytes, words

BUCKETS = 1 << 18

log = logging.getLogger(__name__)


@dataclass
class SeverityModel:
    weights: np.ndarray       # one for each hashed word
    thresholds: np.ndarray    # ascending, one less than there are grades
    cut: float                # probability of any toxicity from which a document counts as toxic

    def scores(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(rows, self.weights[features], minlength=n_rows)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and each k but the last grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


# Punctuation parts words as a space does, so that an insult before a comma is the same word.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text: row numbers and features, side by side."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data]))
    found = [np.empty(0, dtype=np.int64)]
    for part in words(plain):
        rows = part.first_row + np.repeat(np.arange(len(part.rows) - 1), np.diff(part.rows))
        found.append(np.unique(rows * BUCKETS + (part.hashes() % np.uint64(BUCKETS)).astype(np.int64)))
    pairs = np.concatenate(found)
    return pairs // BUCKETS, pairs % BUCKETS


def severity_grades(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades for documents labelled only toxic or not: 0 clean, 1 toxic, 2 strongly so.

    Words at least ten times as frequent in toxic documents mark them; toxic
    documents with more different marks than the median one are grade 2.
    """
    inside = np.bincount(features[toxic[rows]], minlength=BUCKETS) / max(1, toxic.sum())
    outside = np.bincount(features[~toxic[rows]], minlength=BUCKETS) / max(1, (~toxic).sum())
    marks = (inside > 0.01) & (inside >= 10 * outside)
    count = np.bincount(rows, marks[features], minlength=len(toxic))
    middle = np.median(count[toxic]) if toxic.any() else 0
    return toxic + (toxic & (count > middle)).astype(np.int64)


def fit_grades(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, steps: int = 300,
               rate: float = 0.05, decay: float = 1e-4, least_documents: int = 3,
               least_sigma: float = 4.5) -> SeverityModel:
    """Fit weights and thresholds by adaptive gradient steps over all given documents.

    Words have a weight if `least_documents` hold them and the mean grade of these is
    `least_sigma` standard errors away from the mean of all.
    """
    levels = max(1, int(grades.max(initial=0)))
    count = np.bincount(features, minlength=BUCKETS)
    apart = np.abs(np.bincount(features, grades[rows], minlength=BUCKETS) - count * grades.mean())
    keep = ((count >= least_documents) & (apart >= least_sigma * grades.std() * np.sqrt(count)))[features]
    # Only the words that have a weight are worked with, by numbers of their own.
    known, features = np.unique(features[keep], return_inverse=True)
    rows, n = rows[keep], max(1, len(grades))
    beyond = grades[:, None] > np.arange(levels)
    share = np.clip(beyond.mean(axis=0) if len(grades) else np.zeros(levels), 1e-4, 1 - 1e-4)
    model = SeverityModel(np.zeros(len(known)), np.log((1 - share) / share), 0.5)
    squares, squares_t = np.full(len(known), 1e-8), np.full(levels, 1e-8)
    for _ in range(steps):
        # Each threshold is a binary question; the answers share the weights.
        error = model.above(model.scores(rows, features, len(grades))) - beyond
        slope = np.bincount(features, error.sum(axis=1)[rows], minlength=len(known)) / n + decay * model.weights
        squares = 0.9 * squares + 0.1 * slope ** 2
        model.weights -= rate * slope / np.sqrt(squares)
        slope = -error.mean(axis=0) if len(grades) else np.zeros(levels)
        squares_t = 0.9 * squares_t + 0.1 * slope ** 2
        model.thresholds = np.maximum.accumulate(model.thresholds - rate * slope / np.sqrt(squares_t))
    weights = np.zeros(BUCKETS)
    weights[known] = model.weights
    model.weights = weights
    return model


def _best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """A score above which calling documents toxic has nearly the best F1.

    It is the middle of all scores for which F1 is within 1 per cent of the best, so that
    groups of copies just below the best one stay clear of it.  Only positive scores count,
    since 0 is the score of a text without any evidence.  Without a toxic document among
    them the cut is infinite.
    """
    order = np.argsort(-scores, kind="stable")[:(scores > 0).sum()]
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    # Equal scores can't be told apart, so a cut lies only where the score falls.
    falling = np.append(scores[order], 0.0)
    f1[falling[:-1] == falling[1:]] = 0
    if not len(order) or not f1.max():
        return np.inf
    good = np.flatnonzero(f1 >= 0.99 * f1.max())
    return float((falling[good[0]] + falling[good[-1] + 1]) / 2)


def train_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, folds: int = 4) -> SeverityModel:
    """Fit a model on labelled documents: `labels` holds doc_id and toxic (0 or 1).

    At most `sample_rows` labels, picked by a hash of doc_id, are used; their
    documents' hashed words fit in memory.  Rows with a null label do not count, and of
    several labels of a document the largest does.  Models that each lack one of `folds`
    parts of the labels score that part, and these scores of all labelled documents set
    the cut.  If they tell no toxic document, because there are too few, nothing is called
    toxic and a warning is logged.  The rows' order and partitions don't matter.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def features(batches):
        for batch in batches:
            rows, found = word_features(batch.column("text"))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            data = found.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("toxic"), pa.array(
                    [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["place", "toxic", "words"])

    table = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.xxhash64("doc_id").alias("place"), F.col("toxic").cast("int").alias("toxic"), "text")
             .mapInArrow(features, "place long, toxic int, words binary").toArrow()
             .sort_by([("place", "ascending"), ("words", "ascending")]))
    toxic = table["toxic"].to_numpy() > 0
    lists = [np.frombuffer(x, dtype=np.int32) for x in table["words"].to_pylist()]
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    found = np.concatenate([np.empty(0, dtype=np.int32), *lists])

    def fit(chosen: np.ndarray) -> SeverityModel:
        own, place = chosen[rows], np.cumsum(chosen) - 1
        part = place[rows[own]], found[own]
        return fit_grades(*part, severity_grades(*part, toxic[chosen]))

    cut = np.inf
    if toxic.any() and not toxic.all():
        scores, fold = np.zeros(len(lists)), (table["place"].to_numpy() >> 8) % folds
        for k in range(folds):
            scores = np.where(fold == k, fit(fold != k).scores(rows, found, len(lists)), scores)
        cut = _best_cut(scores, toxic)
    if np.isinf(cut):
        log.warning("%d toxic labels of %d are too few to tell toxic documents", toxic.sum(), len(toxic))
        return SeverityModel(np.zeros(BUCKETS), np.array([50.0]), 0.5)
    model = fit(np.ones(len(lists), dtype=bool))
    model.cut = float(model.above(np.array([cut]))[0, 0])
    return model


def score_severity(docs: DataFrame, model: SeverityModel, keep_text: bool = True) -> DataFrame:
    """`docs` with `severity` (the expected grade), `toxic_chance` and `toxic`.

    Whole texts count.  Null and empty texts, and those without known words, get
    the severity of a document without any evidence.
    """
    def compute(texts):
        rows, features = word_features(texts)
        above = model.above(model.scores(rows, features, len(texts)))
        return {"severity": above.sum(axis=1), "toxic_chance": above[:, 0],
                "toxic": above[:, 0] >= model.cut}

    return with_text_columns(docs, {"severity": pa.float64(), "toxic_chance": pa.float64(),
                                    "toxic": pa.bool_()}, compute, keep_text)
