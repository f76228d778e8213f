"""Text quality on made-up texts, with a held-out check."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paddock.llm.quality import isotonic, learn_quality, score_quality, text_statistics, with_statistics


def _texts(n, seed):
    """Made-up prose, and the same words shouted, repeated, or strewn with symbols."""
    draw = random.Random(seed)
    for i in range(n):
        words = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(1, 9))) for _ in range(draw.randrange(5, 90))]
        prose = " ".join(w + ("." if draw.random() < 0.1 else "") for w in words).capitalize() + "."
        yield prose, 1
        yield [prose.upper().replace(" ", "!! "), " ".join(w for w in words for _ in range(9)), " $$$ ".join(words)][i % 3], 0


def test_held_out_texts_are_told_apart(spark, frame):
    made = list(_texts(400, 9))
    rows = with_statistics(frame([(i, text, "s", "en") for i, (text, _) in enumerate(made)]))
    labels = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(made)] + [(0, None), (0, 0)], "doc_id long, quality int")
    model = learn_quality(rows.where("doc_id < 500"), labels)
    scores = {r.doc_id: r.score for r in score_quality(rows, model).collect()}
    right = [(scores[i] >= 0.5) == good for i, (_, good) in enumerate(made) if i >= 500]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in scores.values())
    other = learn_quality(rows.where("doc_id < 500").repartition(7), labels)       # the layout doesn't matter
    assert np.allclose([r.score for r in score_quality(rows.orderBy("doc_id"), other).collect()],
                       [scores[i] for i in sorted(scores)], atol=1e-6)


def test_statistics_do_not_depend_on_neighbours():
    texts = [t for t, _ in _texts(20, 3)] + [None, "", " ", "é", "word " * 60_000]
    together = text_statistics(pa.array(texts))
    assert np.allclose(together, np.vstack([text_statistics(pa.array([t], pa.string())) for t in texts]))
    assert not together[-5:-3].any()


def test_isotonic_fit_is_the_closest_rising_one():
    good, count = np.array([0, 3, 1, 0, 4, 4.0]), np.array([2, 4, 4, 1, 4, 5.0])
    fit = isotonic(np.arange(6), good, count)
    assert (np.diff(fit) >= 0).all() and np.allclose(fit, [0, 4 / 9, 4 / 9, 4 / 9, 8 / 9, 8 / 9])


def test_quality_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (None, 1), (6, None)], "doc_id long, quality int")
    rows = with_statistics(odd)
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        got = score_quality(rows, learn_quality(rows, known))
        assert got.count() == odd.count() and got.where(~F.col("score").between(0, 1)).count() == 0
    assert score_quality(rows.where("false"), learn_quality(rows, labels)).count() == 0
